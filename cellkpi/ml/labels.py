"""Class counts, label encoding, and stratified splitting and sampling with exact class quotas."""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellkpi.functions.draws import SEED, random_bits
from cellkpi.functions.literals import constant, texts
from cellkpi.operators.ordering import number_rows
from cellkpi.runtime.local import collect_bounded
from cellkpi.runtime.workspace import checkpoint

MAX_CLASSES = 1_000
BAND_BITS = 9


def class_sizes(df: DataFrame, label: str) -> dict[str, int]:
    """Return the row count of each class, in alphabetical order. Labels must not be null."""
    return dict(
        sorted(collect_bounded(df.groupBy(label).count(), MAX_CLASSES, "classes"))
    )


def minority_classes(sizes: Mapping[str, int]) -> list[str]:
    """Return the classes with fewer rows than the majority class."""
    return [name for name, size in sizes.items() if size < max(sizes.values())]


def class_index(label: str, classes: Sequence[str]) -> Column:
    """Return the zero-based index of the row's label in ``classes``."""
    return F.array_position(texts(classes), F.col(label)) - 1


def lookup_by_class(label: str, values_by_class: Mapping[str, int]) -> Column:
    """Look up the value for the row's class, returning null if it has none."""
    return F.try_element_at(
        constant(dict(values_by_class), "map<string,bigint>"), F.col(label)
    )


def encode_labels(df: DataFrame, label: str) -> DataFrame:
    """Add ``label_index``, the class's index in alphabetical order, and its ``class_size``."""
    sizes = class_sizes(df, label)
    return df.withColumns(
        {
            "label_index": class_index(label, list(sizes)),
            "class_size": lookup_by_class(label, sizes),
        }
    )


def holdout_quotas(sizes: Mapping[str, int], share: float) -> dict[str, int]:
    """Allocate ``share`` of all rows, rounded up, to classes by the largest remainder method."""
    total = sum(sizes.values())
    holdout_size = math.ceil(total * Fraction(str(share)))
    quotas = {name: holdout_size * size // total for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(holdout_size * sizes[name] % total), name)
    )
    for name in by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def stratified_split(
    df: DataFrame, label: str, key: str, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add each class's ``test_quota`` and a ``split_name`` marking exactly that many rows as test."""
    quotas, is_test = _select_by_quota(
        df,
        label,
        key,
        random_bits(key, "split", seed),
        partial(holdout_quotas, share=test_fraction),
    )
    return df.withColumns(
        {
            "test_quota": lookup_by_class(label, quotas),
            "split_name": F.when(is_test, "test").otherwise("train"),
        }
    )


def stratified_sample(
    df: DataFrame, label: str, key: str, max_rows: int, seed: int = SEED
) -> DataFrame:
    """Downsample each class to an equal share of ``max_rows``. Smaller classes keep all rows."""

    def compute_quotas(sizes: Mapping[str, int]) -> dict[str, int]:
        return {name: min(size, max_rows // len(sizes)) for name, size in sizes.items()}

    return df.filter(
        _select_by_quota(
            df, label, key, random_bits(key, "sample", seed), compute_quotas
        )[1]
    )


def _select_by_quota(
    df: DataFrame,
    label: str,
    key: str,
    row_hash: Column,
    quota_fn: Callable[[Counter], dict],
) -> tuple[dict[str, int], Column]:
    """Return per-class quotas and a predicate selecting that many rows by lowest ``row_hash``.

    A histogram of the hashes identifies the bucket in which each quota is reached, and only that
    bucket is sorted to find the cutoff. The predicate compares against the cutoff, so the full
    dataset is never shuffled.
    """
    bucket = F.shiftright(row_hash, 64 - BAND_BITS)
    counts = collect_bounded(
        df.groupBy(label, bucket).count(), MAX_CLASSES << BAND_BITS, "bands"
    )
    sizes = Counter()
    for name, _, size in counts:
        sizes[name] += size
    quotas = quota_fn(sizes)

    cutoff_buckets, cutoff_ranks = _find_quota_cutoffs(sorted(counts), quotas)
    boundary_df = df.filter(bucket == lookup_by_class(label, cutoff_buckets)).select(
        label, row_hash.alias("_lot"), key
    )
    ranked_df = number_rows(checkpoint(boundary_df), boundary_df.columns, "_place")
    cutoff_rows = ranked_df.filter(F.col("_place").isin(cutoff_ranks)).collect()

    cutoff_hash = lookup_by_class(
        label, {row[label]: row["_lot"] for row in cutoff_rows}
    )
    cutoff_key = lookup_by_class(label, {row[label]: row[key] for row in cutoff_rows})
    return quotas, (row_hash < cutoff_hash) | (
        (row_hash == cutoff_hash) & (F.col(key) <= cutoff_key)
    )


def _find_quota_cutoffs(
    bucket_counts: Sequence[tuple[str, int, int]], quotas: Mapping[str, int]
) -> tuple[dict[str, int], list[int]]:
    """Return the bucket of each class's last selected row and its rank across all those buckets."""
    remaining = dict(quotas)
    buckets = {}
    ranks = []
    offset = 0
    for name, bucket, size in bucket_counts:
        if 0 < remaining[name] <= size:
            buckets[name] = bucket
            ranks.append(offset + remaining[name])
            offset += size
        remaining[name] -= size
    return buckets, ranks
