"""Per-user handover rates, updated incrementally from a stream of calls.

A segment summarizes a sequence of calls by its counts and its first and last call. Segments that
do not overlap in time can be merged from these summaries alone, so in-order calls just extend the
stored user and user-day segments. When a late call falls inside a stored segment, only that
user-day is recomputed from the batches that contain it, and the user's totals are rebuilt from
their daily segments.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellkpi.operators.aggregates import aggregate_as_literals
from cellkpi.operators.calls import parse_valid_call_times
from cellkpi.operators.handovers import CALL_ORDER, is_handover
from cellkpi.operators.joins import lookup_join
from cellkpi.operators.ordering import with_previous
from cellkpi.runtime.workspace import Output, checkpoint
from cellkpi.schemas import CALLS
from cellkpi.sources.tables import read_table
from cellkpi.sources.upserts import UpsertTable
from cellkpi.streaming.job import BACKFILL_BATCHES, StreamJob

USER_DAY_KEY = ("user_id", "day")

_CALL_STRUCT_DDL = "struct<ts timestamp_ntz, src_ord long, source_tower_id long>"
_SEGMENT_DDL = f"call_count long, handovers long, first {_CALL_STRUCT_DDL}, last {_CALL_STRUCT_DDL}, first_batch long"


class HandoverRates(StreamJob):
    """Maintains each user's call count, handover count, handover rate and latest call."""

    name = "handover_rates"
    keys = ("user_id",)
    identity = "src_ord"
    columns = f"user_id long, {_SEGMENT_DDL}"

    def __init__(self, output: Output) -> None:
        super().__init__(output)
        self.days = UpsertTable(
            output.below("user_days"), f"day date, {self.columns}", USER_DAY_KEY
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        calls_df = parse_valid_call_times(stream_df.filter(F.isnotnull("user_id")))
        return calls_df.select(
            "user_id", F.to_date("ts").alias("day"), *CALL_ORDER, "source_tower_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Sort by day so that recomputation can skip other days using Parquet statistics.
        calls_df = batch_df.sortWithinPartitions("day").withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
        segments_df = checkpoint(
            _build_daily_segments(self.output.table(f"calls/{batch_id}", calls_df))
        )
        _upsert_segments(
            self.days,
            segments_df,
            batch_id,
            lambda late_df: _build_daily_segments(self.stored_calls(late_df, batch_id)),
        )
        _upsert_segments(
            self.table,
            segments_df,
            batch_id,
            lambda late_df: _merge_segments(self.days.read_for(late_df), self.keys),
        )

    def stored_calls(self, user_days_df: DataFrame, batch_id: int) -> DataFrame:
        """Read the calls of the given user-days, from their earliest batch through ``batch_id``."""
        (first_batch,) = user_days_df.agg(F.min("first_batch")).first()
        paths = [
            self.output.path(f"calls/{i}") for i in range(first_batch, batch_id + 1)
        ]
        in_date_range = F.col("day").between(
            *aggregate_as_literals(user_days_df, F.min("day"), F.max("day"))
        )
        calls_df = self.output.spark.read.parquet(*paths).filter(in_date_range)
        keys_df = user_days_df.select(*USER_DAY_KEY, F.lit(True).alias("wanted"))
        return checkpoint(
            lookup_join(calls_df, keys_df, USER_DAY_KEY, spread_by="src_ord").filter(
                "wanted"
            )
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "user_id",
            "call_count",
            "handovers",
            (F.col("handovers") / F.col("call_count")).alias("handover_rate"),
            F.col("last.ts").alias("last_ts"),
            F.col("last.source_tower_id").alias("last_tower_id"),
        )


def stream_handover_rates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the stored calls into per-user handover rates, ordering late calls by event time."""
    job = HandoverRates(Output.of(spark, target, "handover_rates"))
    required_cols = ("src_ord", "ts_text", "user_id", "source_tower_id")
    return job.backfill(
        read_table(spark, source, CALLS).select(*required_cols),
        F.col("src_ord"),
        batches,
    )


def _upsert_segments(
    table: UpsertTable,
    segments_df: DataFrame,
    batch_id: int,
    recompute: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge new and stored segments by key, calling ``recompute`` for keys where they overlap."""
    stored_df = table.read_for(segments_df, before=batch_id)
    merged_df = checkpoint(
        _merge_segments(
            stored_df.unionByName(segments_df.select(*stored_df.columns)), table.keys
        )
    )
    updates_df = merged_df.filter(~F.col("overlaps"))
    late_df = merged_df.filter(F.col("overlaps"))
    if not late_df.isEmpty():
        updates_df = updates_df.unionByName(
            recompute(late_df), allowMissingColumns=True
        )
    table.upsert(batch_id, updates_df)


def _segment_aggregates(
    call_count: Column, handovers: Column, first: Column, last: Column, batch_col: str
) -> list:
    return [
        F.sum(call_count).alias("call_count"),
        F.sum(handovers).alias("handovers"),
        F.min(first).alias("first"),
        F.max(last).alias("last"),
        F.min(batch_col).alias("first_batch"),
    ]


def _build_daily_segments(calls_df: DataFrame) -> DataFrame:
    """Aggregate calls into one segment per user-day, counting its first call as a handover."""
    call = F.struct(*CALL_ORDER, "source_tower_id")
    handover = is_handover(F.col("source_tower_id"), F.col("previous.source_tower_id"))
    lagged_df = with_previous(calls_df, USER_DAY_KEY, CALL_ORDER, ["source_tower_id"])
    return lagged_df.groupBy(*USER_DAY_KEY).agg(
        *_segment_aggregates(F.lit(1), handover, call, call, "batch")
    )


def _merge_segments(segments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's segments into one. The result is valid only where ``overlaps`` is false.

    A segment that starts on the tower where the previous one ended contributes one less handover.
    """
    first = F.col("first")
    last = F.col("last")
    previous_call = F.col("before")
    handovers = (
        F.col("handovers")
        - 1
        + is_handover(first.source_tower_id, previous_call.source_tower_id)
    )
    overlaps = (F.count_if(previous_call > first) > 0).alias("overlaps")
    return (
        segments_df.withColumn(
            "before", F.lag(last).over(Window.partitionBy(*keys).orderBy(first))
        )
        .groupBy(*keys)
        .agg(
            *_segment_aggregates(
                F.col("call_count"), handovers, first, last, "first_batch"
            ),
            overlaps,
        )
    )
