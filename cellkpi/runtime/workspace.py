"""Shared storage for reliable checkpoints, staging data and job output."""

import logging
import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cellkpi.runtime import folders
from cellkpi.runtime.concurrency import map_concurrently

MAX_LOGGED_ROWS = 40

# Resuming a job relies on the _SUCCESS marker, which some clusters disable.
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

log = logging.getLogger("cellkpi")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which all executors can reach.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cellkpi-"))
    return configured_dir or sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, preserving its partitioning."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet files.

    Prefer this to ``checkpoint`` for wide tables whose readers benefit from column pruning.
    """
    return scratch(rows.sparkSession).table("rows", rows)


def scratch(spark: SparkSession) -> "Output":
    """Create a scratch directory in shared storage that is deleted when the application exits."""
    parent = folders.join(get_checkpoint_dir(spark), "cellkpi", "scratch")
    return Output(spark, folders.create_temp_dir(spark, parent, uuid.uuid4().hex))


@dataclass(frozen=True)
class Output:
    """Output directory for a job's tables, reports and models."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, spark: SparkSession, target: str | None, job_name: str) -> "Output":
        """Return an output at ``target``, defaulting to a new run directory in shared storage."""
        if target is None:
            run_id = (
                f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
            )
            target = folders.join(
                get_checkpoint_dir(spark), "cellkpi", job_name, run_id
            )
            log.info("writing to %s", target)
        return cls(spark, str(target))

    @classmethod
    def earlier(cls, spark: SparkSession, job_name: str) -> list["Output"]:
        """Return the outputs of previous runs in the job's default location, newest first."""
        parent = folders.join(get_checkpoint_dir(spark), "cellkpi", job_name)
        run_ids = reversed(folders.children(spark, parent))
        return [cls(spark, folders.join(parent, run_id)) for run_id in run_ids]

    def apart_from(self, source: str) -> "Output":
        """Return this output, raising if its path is ``source`` to avoid overwriting the input."""
        if folders.same(self.spark, self.folder, str(source)):
            raise ValueError(f"The target must not be the source folder {source}.")
        return self

    def path(self, *parts: str) -> str:
        """Return a path under the output directory."""
        return folders.join(self.folder, *parts)

    def below(self, name: str) -> "Output":
        """Return an ``Output`` for the named subdirectory."""
        return Output(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the table was written successfully."""
        return folders.is_complete(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from the output directory."""
        return self.spark.read.parquet(self.path(name))

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table in overwrite mode and read it back."""
        rows.write.option(_SUCCESS_MARKER_SETTING, True).parquet(
            self.path(name), mode="overwrite"
        )
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Write multiple tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.table(name, tables[name]), tables
        )

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a report table and log a preview of its first rows."""
        report_df = self.table(name, rows)
        if log.isEnabledFor(logging.INFO):
            preview = (
                report_df.limit(MAX_LOGGED_ROWS)
                .toPandas()
                .to_string(index=False, max_colwidth=160)
            )
            log.info("%s\n%s", name, preview)
        return report_df

    def reports(self, **tables: DataFrame) -> None:
        """Write multiple reports concurrently."""
        map_concurrently(
            self.spark, lambda name: self.report(name, tables[name]), tables
        )
