"""Deterministic pseudorandom column expressions.

Each value is a hash of the seed, a stream name and the row key. It does not depend on row order
or partitioning, so a retried task produces the same values. Streams with different names are
independent.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def random_bits(key: Column | str, stream: str, seed: int = SEED) -> Column:
    """Return a pseudorandom 64-bit integer for use as a random sort key."""
    return F.xxhash64(F.lit(f"{seed}:{stream}"), key)


def uniform(key: Column | str, stream: str, seed: int = SEED) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_bits(key, stream, seed), 12) + 0.5) / float(
        2**52
    )


def uniform_index(
    key: Column | str, size: Column | int, stream: str, seed: int = SEED
) -> Column:
    """Sample uniformly from the integers 0 to ``size`` - 1."""
    return F.floor(uniform(key, stream, seed) * size)


def standard_normal(key: Column | str, stream: str, seed: int = SEED) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.ln(uniform(key, f"{stream}:radius", seed)))
    return radius * F.cos(math.tau * uniform(key, f"{stream}:angle", seed))
