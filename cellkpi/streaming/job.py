"""Base class for streaming jobs, with checkpoint recovery and backfill from a table."""

from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellkpi.runtime.partitions import (
    split_into_batches,
    shuffling_into,
    choose_task_count,
)
from cellkpi.runtime.workspace import Output, stage
from cellkpi.sources.upserts import UpsertTable

BACKFILL_BATCHES = 3
ROWS_PER_PARTITION = (1_000, 20_000_000)


class StreamJob:
    """A job that maintains the table ``name``, with ``columns`` and ``keys``, in an output folder.

    The streaming checkpoint is stored in the same folder. On restart, Spark replays the uncommitted
    batch with the same ID. ``store`` writes under that ID, so each row is applied exactly once.
    ``identity`` names the column that uniquely identifies each input row.
    """

    name: str
    columns: str
    keys: tuple[str, ...]
    identity = "reading_id"
    output_mode = "update"

    def __init__(self, output: Output) -> None:
        self.output = output
        self.table = UpsertTable(output.below(self.name), self.columns, self.keys)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run as part of the streaming query."""
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""
        self.table.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return the job's table as of the last committed batch."""
        return self.table.read()

    def start(
        self,
        stream_df: DataFrame,
        num_partitions: int | None = None,
        **trigger: str | bool,
    ) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        ``num_partitions`` overrides the session's shuffle partition count. Spark cannot coalesce
        state store partitions, and each one writes a few files per batch.
        """
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.output.path("checkpoint"))
            .foreachBatch(self.store)
        )
        # A query copies the session's configuration when it starts.
        with shuffling_into(stream_df.sparkSession, num_partitions):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def backfill(
        self, df: DataFrame, order_by: Column, batches: int = BACKFILL_BATCHES
    ) -> DataFrame:
        """Stream a stored table through the job in batches by ``order_by``, and return the result.

        The query runs only between writes to the inbox, so it reads each batch in full, however
        many files it spans. Rerunning after an interruption, or after the table has grown,
        delivers only the missing rows.
        """
        inbox = self.output.below("inbox")
        delivered_batches = list(
            takewhile(inbox.has, (f"batch-{batch_id}" for batch_id in count()))
        )
        if delivered_batches:
            df = self.undelivered(
                df, inbox.spark.read.parquet(*map(inbox.path, delivered_batches))
            )
        reader = inbox.spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        num_partitions = choose_task_count(
            inbox.spark, df.count() // batches, ROWS_PER_PARTITION
        )
        for batch_id, batch_df in enumerate(
            split_into_batches(df, order_by, batches), start=len(delivered_batches)
        ):
            inbox.table(f"batch-{batch_id}", batch_df)
            query = self.start(
                reader.parquet(inbox.folder), num_partitions, availableNow=True
            )
            query.awaitTermination()
        return self.result()

    def undelivered(self, df: DataFrame, delivered_df: DataFrame) -> DataFrame:
        """Return the rows whose ``identity`` is not in ``delivered_df``, regardless of order."""
        return stage(
            df.join(delivered_df, self.identity, "left_anti").select(*df.columns)
        )
