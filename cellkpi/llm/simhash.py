"""SimHash near-duplicate detection, using deletion variants to generate candidates.

Each fingerprint is split into ``max_distance // 2 + 1`` segments. Two fingerprints within Hamming
distance ``max_distance`` differ by at most one bit in some segment, so they share a variant of it
with one wildcard bit. The wildcard is encoded as 0: a segment's variants are the segment itself and
each value with one set bit cleared. One equi-join of variants to segments finds every candidate.

Fingerprints that share a segment are grouped into blocks of bounded size. Each joined pair of
blocks is verified and reduced to spanning edges within its task, so a large cluster of near
duplicates is distributed across tasks and its full set of pairs is never materialized.
"""

from collections.abc import Iterator, Sequence
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cellkpi.functions.literals import constant
from cellkpi.llm.components import EDGE_SCHEMA, find_component_roots, spanning_edges
from cellkpi.llm.documents import map_texts, row_key, unused_column_name
from cellkpi.operators.joins import lookup_join
from cellkpi.runtime.workspace import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

FINGERPRINTS_PER_BLOCK = 4_096
VISITORS_AT_ONCE = 64

# Joined blocks with at most this many candidate pairs are checked in the join itself.
PAIRS_IN_JOIN = 64

_MAX_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``row_key``, ``fingerprint``, ``group_key`` (the
    group's minimum fingerprint) and ``component_id`` (its minimum id). Null, empty and blank texts
    have fingerprint 0 and so form one group. Rows with duplicate ids are grouped by their own text.
    ``component_id`` is null only if every id in the group is null.
    """
    keyed = docs.select("doc_id", "text", row_key(docs).alias("row_key"))
    fingerprints = stage(
        compute_fingerprints(keyed, shingle_words, keep=["doc_id", "row_key"])
    )
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        )
    )
    roots = find_component_roots(
        links(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = stage(
        distinct_fingerprints.join(roots, "fingerprint", "left").select(
            "fingerprint",
            "first",
            "n",
            F.coalesce("root", "fingerprint").alias("group_key"),
        )
    )
    group_stats = members.groupBy("group_key").agg(
        F.min("first").alias("name"), F.sum("n").alias("n")
    )
    duplicate_groups = stage(
        group_stats.filter("n > 1").select(
            "group_key", "name", F.lit(True).alias("shared")
        )
    )
    group_lookup = lookup_join(
        members, duplicate_groups, ["group_key"], spread_by="fingerprint"
    ).filter("shared")
    group_lookup = stage(group_lookup.select("fingerprint", "group_key", "name"))
    return lookup_join(
        fingerprints, group_lookup, ["fingerprint"], spread_by="row_key"
    ).select(
        "doc_id",
        "row_key",
        "fingerprint",
        F.coalesce("group_key", "fingerprint").alias("group_key"),
        F.coalesce("name", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the minimum id per near-duplicate group, preserving all columns."""
    groups = simhash_groups(docs, shingle_words, max_distance)
    min_id_rows = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    representatives = min_id_rows.groupBy("group_key").agg(
        F.min("row_key").cast("string").alias("row_key")
    )
    key_col = unused_column_name(docs)
    # A string join key needs no implicit cast, so the window can reuse the join's shuffle.
    keyed = docs.withColumn(key_col, row_key(docs).cast("string"))
    matched_docs = keyed.join(
        representatives, keyed[key_col] == representatives["row_key"], "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(F.lit(0)))
    return (
        matched_docs.withColumn(key_col, row_number)
        .filter(F.col(key_col) == 1)
        .drop(key_col)
    )


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and each text's ``fingerprint`` as a signed 64-bit integer."""

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [
            np.frombuffer(
                b"".join(map(_fingerprint, encoded, repeat(shingle_words))), "<i8"
            )
        ]

    return map_texts(docs, fingerprint_batch, "fingerprint long", keep)


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Compute the SimHash: the bits set in more than half of the text's word shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _MAX_SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def links(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance``."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    boundaries = np.linspace(0, 64, max_distance // 2 + 2).astype(np.int64)
    segment_bits = [
        np.left_shift(1, np.arange(low, high)).tolist()
        for low, high in pairwise(boundaries)
    ]
    segment_masks = constant([sum(segment) for segment in segment_bits], "array<long>")
    join_keys = ["segment", "value"]

    segments = distinct_fingerprints.select(
        "fingerprint", F.posexplode(segment_masks).alias("segment", "value")
    )
    segments = segments.withColumn(
        "value", F.col("value").bitwiseAND(F.col("fingerprint"))
    )
    blocks_per_key = segments.groupBy(join_keys).agg(
        F.ceil(F.count("*") / FINGERPRINTS_PER_BLOCK).alias("n")
    )
    skewed_keys = stage(blocks_per_key.filter("n > 1"))
    block_count = F.coalesce("n", F.lit(1))
    blocks = stage(
        lookup_join(segments, skewed_keys, join_keys, spread_by="fingerprint")
        .groupBy(
            *join_keys, F.pmod(F.xxhash64("fingerprint"), block_count).alias("block")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    deletion_masks = constant(
        [[0, *segment] for segment in segment_bits], "array<array<long>>"
    )
    variants = (
        blocks.withColumn("deleted", F.explode(F.get(deletion_masks, "segment")))
        .filter(F.col("value").bitwiseAND(F.col("deleted")) == F.col("deleted"))
        .select(
            "segment",
            F.col("value").bitwiseXOR(F.col("deleted")).alias("value"),
            F.when(F.col("deleted") == 0, F.col("block"))
            .otherwise(0)
            .alias("first_block"),
            F.col("members").alias("visitors"),
        )
    )
    probes = lookup_join(variants, skewed_keys, join_keys, spread_by="visitors").select(
        *join_keys,
        F.explode(F.sequence("first_block", block_count - 1)).alias("block"),
        "visitors",
    )

    def has_near_duplicate(probe: Column) -> Column:
        return F.exists(
            "members",
            lambda member: F.bit_count(probe.bitwiseXOR(member)).between(
                1, max_distance
            ),
        )

    exceeds_pair_limit = F.size("visitors") * F.size("members") > PAIRS_IN_JOIN
    return (
        probes.join(blocks.hint("shuffle_hash"), [*join_keys, "block"])
        .filter(exceeds_pair_limit | F.exists("visitors", has_near_duplicate))
        .select("visitors", "members")
        .mapInArrow(
            lambda batches: spanning_edges(
                _verify_candidate_pairs(batches, max_distance)
            ),
            EDGE_SCHEMA,
        )
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for probes, members in zip(batch["visitors"], batch["members"]):
            right = members.values.to_numpy()
            for start in range(0, len(probes), VISITORS_AT_ONCE):
                left = probes.values[start : start + VISITORS_AT_ONCE].to_numpy()
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                left_indices, right_indices = np.divmod(
                    np.flatnonzero(distances <= max_distance), len(right)
                )
                if len(left_indices):
                    yield np.stack([left[left_indices], right[right_indices]])
