"""Daily KPIs per tower, updated incrementally by merging batches of readings into a stored table.

There are too many (tower, day) keys for the streaming state store, so the table itself is the
state: it stores sums and counts, and each batch rewrites only the keys it has readings for. A
second table holds a bitmap of merged reading IDs, so redelivered readings are counted only once,
regardless of their source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.operators.aggregates import partial_mean_columns, merge_partial_means
from cellkpi.runtime.concurrency import run_concurrently
from cellkpi.runtime.partitions import split_into_batches
from cellkpi.runtime.workspace import Output, checkpoint
from cellkpi.schemas import READINGS
from cellkpi.sources.tables import read_table
from cellkpi.sources.upserts import UpsertTable
from cellkpi.streaming.job import BACKFILL_BATCHES, StreamJob

KPI_MEANS = {
    "avg_rsrp": "rsrp_proxy",
    "avg_sinr": "sinr_proxy",
    "avg_prb": "prb_utilization",
}


class DailyTowerKpis(StreamJob):
    """Maintains the reading count and mean RSRP, SINR and PRB utilization per tower and day."""

    name = "daily_tower_kpis"
    keys = ("tower_id", "full_date")
    columns = "tower_id long, full_date date, readings long, " + ", ".join(
        f"{measure}_sum double, {measure}_count long" for measure in KPI_MEANS.values()
    )

    def __init__(self, output: Output) -> None:
        super().__init__(output)
        self.merged = UpsertTable(
            output.below("merged_ids"), "word long, bits long", ("word",)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge unprocessed readings. Table versions are independent of ``batch_id``.

        A version's bitmap is written first and takes effect only once its aggregates are committed.
        """
        version = self.table.next_batch()
        spark = batch_df.sparkSession
        incoming_df = checkpoint(
            batch_df.select(
                "tower_id",
                F.to_date("ts").alias("full_date"),
                *KPI_MEANS.values(),
                F.shiftright("reading_id", 6).alias("word"),
                F.expr("shiftleft(1L, int(reading_id & 63))").alias("bit"),
            )
        )
        joined_df = incoming_df.join(
            self.merged.read_for(incoming_df, before=version), "word", "left"
        )
        seen_bits = F.zeroifnull("bits")
        grouped_new_readings = joined_df.filter(
            seen_bits.bitwiseAND(F.col("bit")) == 0
        ).groupBy(*self.keys)
        bitmap_df = joined_df.groupBy("word").agg(
            F.bit_or(seen_bits.bitwiseOR(F.col("bit"))).alias("bits")
        )
        daily_df = grouped_new_readings.agg(
            F.count("*").alias("readings"), *partial_mean_columns(KPI_MEANS.values())
        )
        increments_df, _ = run_concurrently(
            spark,
            lambda: checkpoint(daily_df),
            lambda: self.merged.upsert(version, bitmap_df),
        )
        grouped_partials = (
            self.table.read_for(increments_df)
            .unionByName(increments_df)
            .groupBy(*self.keys)
        )
        agg_exprs = F.sum("readings").alias("readings"), *merge_partial_means(
            KPI_MEANS.values()
        )
        self.table.upsert(version, grouped_partials.agg(*agg_exprs))

    def result(self) -> DataFrame:
        means = [
            F.try_divide(f"{measure}_sum", f"{measure}_count").alias(name)
            for name, measure in KPI_MEANS.items()
        ]
        return self.table.read().select(*self.keys, "readings", *means)


def merge_daily_tower_kpis(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Merge the stored readings into daily tower KPIs in batches, including late arrivals.

    Readings already merged into the target are skipped, regardless of ID order.
    """
    job = DailyTowerKpis(Output.of(spark, target, "daily_tower_kpis"))
    readings_df = read_table(spark, source, READINGS)
    for batch_id, batch_df in enumerate(
        split_into_batches(readings_df, F.col("reading_id"), batches)
    ):
        job.store(batch_df, batch_id)
    return job.result()
