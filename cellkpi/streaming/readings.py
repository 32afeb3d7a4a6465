"""Streaming jobs that incrementally maintain aggregate tables from readings.

These aggregations use no watermark, because readings can arrive days late and none may be dropped.
State is one small row per output row and does not grow with the number of readings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.functions.timestamps import start_of_hour
from cellkpi.ml.trees import TreeEnsemble, predict_cause
from cellkpi.operators.aggregates import mean_columns, percent_of_group
from cellkpi.operators.dashboard import with_control_limits, is_outside_limits
from cellkpi.runtime.workspace import Output
from cellkpi.schemas import CAUSE_COLUMN, CAUSE_MODEL, MEASURES, OPERATORS, READINGS
from cellkpi.sources.tables import read_table, read_tables
from cellkpi.streaming.job import BACKFILL_BATCHES, StreamJob


class HourlyKpis(StreamJob):
    """Aggregates reading count, mean PRB utilization and mean SINR per operator and hour."""

    name = "hourly_kpis"
    keys = ("operator_id", "hour_start")
    columns = "operator_id long, hour_start timestamp_ntz, readings long, avg_prb double, avg_sinr double"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _aggregate_hourly_means(
            stream_df, avg_prb="prb_utilization", avg_sinr="sinr_proxy"
        )


class SinrAlerts(StreamJob):
    """Tracks the hours whose running mean SINR is outside the operator's control ``limits``."""

    name = "alerts"
    keys = ("operator_id", "hour_start")
    columns = (
        "operator_id long, hour_start timestamp_ntz, readings long, avg_sinr double, "
        "lower_limit double, upper_limit double"
    )

    def __init__(self, output: Output, limits: DataFrame) -> None:
        super().__init__(output)
        self.limits = limits

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _aggregate_hourly_sinr(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        hourly_sinr = batch_df.join(self.limits, "operator_id", "left")
        self.table.upsert(
            batch_id, hourly_sinr, remove=~is_outside_limits(F.col("avg_sinr"))
        )


class CircleCauses(StreamJob):
    """Computes cause counts and percentages per circle and operator, overwritten on each batch."""

    name = "circle_causes"
    keys = ("circle", "operator_name", CAUSE_COLUMN)
    columns = (
        "circle string, operator_name string, degradation_cause string, cause_count long, "
        "pct_of_issues double, last_ts timestamp_ntz"
    )
    output_mode = "complete"

    def __init__(self, output: Output, operators: DataFrame) -> None:
        super().__init__(output)
        self.operators = operators

    def transform(self, stream_df: DataFrame) -> DataFrame:
        grouped = stream_df.groupBy("operator_id", CAUSE_COLUMN)
        return grouped.agg(F.count("*").alias("readings"), F.max("ts").alias("ts"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        cause_pct = percent_of_group("cause_count", ["circle", "operator_name"])
        counts = (
            batch_df.join(self.operators, "operator_id")
            .groupBy(*self.keys)
            .agg(F.sum("readings").alias("cause_count"), F.max("ts").alias("last_ts"))
        )
        self.table.replace(batch_id, counts.withColumn("pct_of_issues", cause_pct))


class TowerStatus(StreamJob):
    """Tracks each tower's latest reading and the cause that ``model`` predicts for it."""

    name = "tower_status"
    keys = ("tower_id",)
    columns = (
        "tower_id long, readings long, last_reading_id long, last_ts timestamp_ntz, "
        "predicted_cause string, last_rsrp double, last_sinr double"
    )

    def __init__(self, output: Output, model: TreeEnsemble) -> None:
        super().__init__(output)
        self.model = model

    def transform(self, stream_df: DataFrame) -> DataFrame:
        status = F.struct(
            F.col("ts").alias("last_ts"),
            F.col("reading_id").alias("last_reading_id"),
            "predicted_cause",
            F.col("rsrp_proxy").alias("last_rsrp"),
            F.col("sinr_proxy").alias("last_sinr"),
        )
        return (
            predict_cause(self.model, stream_df)
            .groupBy("tower_id")
            .agg(F.count("*").alias("readings"), F.max(status).alias("latest"))
            .select("tower_id", "readings", "latest.*")
        )


def compute_sinr_limits(readings: DataFrame) -> DataFrame:
    """Return the three-sigma ``lower_limit`` and ``upper_limit`` of each operator's hourly SINR."""
    control_chart = with_control_limits(
        _aggregate_hourly_sinr(readings), "avg_sinr", ["operator_id"]
    )
    return control_chart.select("operator_id", "lower_limit", "upper_limit").distinct()


def stream_hourly_kpis(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    num_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill hourly PRB utilization and SINR per operator from the stored readings."""
    job = HourlyKpis(Output.of(spark, target, "hourly_kpis"))
    readings = read_table(spark, source, READINGS)
    return _backfill(job, readings, num_batches, "prb_utilization", "sinr_proxy")


def stream_sinr_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    num_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Compute control limits if missing, stream the stored readings, and return active alerts."""
    output = Output.of(spark, target, "sinr_alerts")
    readings = read_table(spark, source, READINGS)
    if not output.has("limits"):
        output.table("limits", compute_sinr_limits(readings))
    return _backfill(
        SinrAlerts(output, output.read("limits")), readings, num_batches, "sinr_proxy"
    )


def stream_circle_causes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    num_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill the dashboard's cause counts per circle and operator from the stored readings."""
    readings, operators = read_tables(spark, source, READINGS, OPERATORS)
    job = CircleCauses(Output.of(spark, target, "circle_causes"), operators)
    return _backfill(job, readings, num_batches, CAUSE_COLUMN)


def stream_tower_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    num_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill each tower's latest reading and predicted cause from the stored readings."""
    readings, trees = read_tables(spark, source, READINGS, CAUSE_MODEL)
    job = TowerStatus(
        Output.of(spark, target, "tower_status"), TreeEnsemble.load(trees)
    )
    return _backfill(job, readings, num_batches, "tower_id", *MEASURES)


def _backfill(
    job: StreamJob, readings: DataFrame, num_batches: int, *extra_cols: str
) -> DataFrame:
    input_df = readings.select("reading_id", "ts", "operator_id", *extra_cols)
    return job.backfill(input_df, F.col("reading_id"), num_batches)


def _aggregate_hourly_means(readings: DataFrame, **cols_by_alias: str) -> DataFrame:
    grouped = readings.groupBy("operator_id", start_of_hour("ts").alias("hour_start"))
    return grouped.agg(F.count("*").alias("readings"), *mean_columns(cols_by_alias))


def _aggregate_hourly_sinr(readings: DataFrame) -> DataFrame:
    return _aggregate_hourly_means(
        readings.filter(F.isnotnull("sinr_proxy")), avg_sinr="sinr_proxy"
    )
