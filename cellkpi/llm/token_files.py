"""ORC storage for token ids, with one row per document, sorted by ``doc_id``.

ORC stores the ids of a stripe in one run-length-encoded integer stream. Stripes are read in
parallel, and lookups skip files, stripes and row groups using min/max statistics and Bloom filters.
"""

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.llm.documents import map_texts
from cellkpi.llm.tokenizing import Encoder, make_worker_loader
from cellkpi.operators.ordering import running_total

SCHEMA = "doc_id long, row_order long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class OrcLayout:
    """ORC stripe size, row index stride, Bloom filter false positive rate and compression codec."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1_000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict:
        """Return the ORC writer options. Format 0.12 enables run-length encoding v2."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_ids(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new directory of ORC files.

    Files and their rows are sorted by ascending ``doc_id``, with nulls first and ties broken by a
    hash of the text; ``row_order`` increases in that order. Every input row is written, including
    duplicates. A null or empty text yields only ``end_id``, and empty input writes a directory with
    no rows.
    """
    get_encoder = make_worker_loader(docs.sparkSession, tokenizer_file, Encoder)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = get_encoder().encode(texts, end_id)
        return [pa.ListArray.from_arrays(offsets, ids)]

    sorted_df = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    tokens_df = map_texts(sorted_df, encode_batch, "ids array<int>", ["doc_id"]).select(
        "doc_id",
        F.monotonically_increasing_id().alias("row_order"),
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
    )
    tokens_df.write.options(**layout.options()).orc(path)


def read_token_ids(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read stored token ids, optionally filtered to ``doc_ids`` using the ORC indexes."""
    df = spark.read.schema(SCHEMA).orc(path)
    return df if doc_ids is None else df.filter(F.col("doc_id").isin(list(doc_ids)))


def with_start_offsets(df: DataFrame) -> DataFrame:
    """Add ``start``, the number of token ids stored before each row. Drop ``ids`` before calling."""
    end_offsets_df = running_total(df, ["row_order"], "n_tokens", "start")
    return end_offsets_df.withColumn("start", F.col("start") - F.col("n_tokens"))
