"""Exactly-once ingestion of call files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.functions.timestamps import parse_timestamp
from cellkpi.operators.deliveries import (
    get_accepted_calls,
    parse_records,
    get_rejected_lines,
)
from cellkpi.operators.joins import lookup_join
from cellkpi.runtime.workspace import Output, checkpoint
from cellkpi.sources.csv_files import number_lines
from cellkpi.sources.tables import read_call_lines
from cellkpi.streaming.job import BACKFILL_BATCHES, StreamJob

BAD_TIME = "bad_time"

# Each batch of files gets its own range of line IDs, so IDs are unique across batches.
LINES_PER_BATCH = 2**40


class CallIngestJob(StreamJob):
    """Routes the records of incoming files to ``calls`` or ``quarantine``, and logs each file.

    Expects ``line_id``, ``file_name`` and ``line_text`` columns. A file must not span batches.
    """

    name = "delivery_log"
    keys = ("file_name",)
    columns = (
        "file_name string, loaded_rows long, rejected_rows long, bad_time_rows long, "
        "first_ts timestamp_ntz, last_ts timestamp_ntz"
    )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        reject_reason = F.coalesce("reject_reason", F.when(F.isnull("ts"), BAD_TIME))
        parsed_df = parse_records(batch_df).withColumn("ts", parse_timestamp("ts_text"))
        records_df = checkpoint(parsed_df.withColumn("reject_reason", reject_reason))
        self.output.tables(
            {
                f"calls/batch={batch_id}": get_accepted_calls(records_df),
                f"quarantine/batch={batch_id}": get_rejected_lines(records_df),
            }
        )
        file_stats_df = records_df.groupBy("file_name").agg(
            F.count("ts").alias("loaded_rows"),
            F.count_if(F.col("reject_reason") != BAD_TIME).alias("rejected_rows"),
            F.count_if(F.col("reject_reason") == BAD_TIME).alias("bad_time_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        files_df = batch_df.select("file_name").distinct()
        self.table.upsert(
            batch_id, files_df.join(file_stats_df, "file_name", "left").fillna(0)
        )

    def undelivered(self, df: DataFrame, delivered_df: DataFrame) -> DataFrame:
        """Return the lines of undelivered files, matched by name as files arrive in any order."""
        seen_files_df = checkpoint(
            delivered_df.select("file_name", F.lit(True).alias("seen")).distinct()
        )
        joined_df = lookup_join(df, seen_files_df, ["file_name"], spread_by="line_id")
        return joined_df.filter(F.isnull("seen")).drop("seen")


class CallFolderIngestJob(CallIngestJob):
    """Ingests call files from a landing folder and its subfolders."""

    def __init__(self, output: Output, landing_path: str) -> None:
        super().__init__(output)
        self.landing = str(landing_path)

    def files(self) -> DataFrame:
        """Return the landing folder's text stream, to be passed to ``start``."""
        return self.output.spark.readStream.text(self.landing, recursiveFileLookup=True)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("value", "_metadata")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        line_id = F.col("line_id") + batch_id * LINES_PER_BATCH
        super().store(
            number_lines(batch_df, self.landing).withColumn("line_id", line_id),
            batch_id,
        )


def stream_call_deliveries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the delivered call files into the calls and quarantine tables, and log each file."""
    job = CallIngestJob(Output.of(spark, target, "call_deliveries"))
    return job.backfill(read_call_lines(spark, source), F.crc32("file_name"), batches)
