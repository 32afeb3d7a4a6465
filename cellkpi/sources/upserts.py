"""A merge-on-read table on plain Parquet that applies numbered batches of upserts exactly once.

Each batch writes only its changed rows to a folder named after its batch ID, and reads return the
latest row per key. Replaying a batch overwrites its folder, and readers skip incomplete folders.
To limit read amplification, every fourth batch also compacts the previous three, every sixteenth
the previous fifteen, and so on, so a row is rewritten only a logarithmic number of times.
Superseded folders are no longer read, and the table's owner is responsible for expiring them.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellkpi.operators.aggregates import aggregate_as_literals
from cellkpi.runtime import folders
from cellkpi.runtime.local import create_local_dataframe
from cellkpi.runtime.workspace import Output


class _Version(NamedTuple):
    """A folder containing the changes from batches ``first`` through ``last``."""

    last: int
    first: int

    @property
    def name(self) -> str:
        return f"{self.last:012d}.from.{self.first}"


@dataclass(frozen=True)
class UpsertTable:
    """A keyed table in ``output``'s folder, with the DDL string ``columns`` as its schema."""

    output: Output
    columns: str
    keys: tuple[str, ...]
    merge_every: int = 4

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch ID ``before``."""
        versions = self._versions(before)
        stored_df = self._stored(versions)
        latest_df = self._newest(stored_df) if len(versions) > 1 else stored_df
        return latest_df.filter(~F.col("_removed")).drop("_batch", "_removed")

    def read_for(self, keys_df: DataFrame, before: float = math.inf) -> DataFrame:
        """Return the rows whose keys are in ``keys_df``, skipping files outside the key range."""
        join_keys = [key for key in self.keys if key in keys_df.columns]
        bounds = aggregate_as_literals(
            keys_df, *[agg_fn(key) for key in join_keys for agg_fn in (F.min, F.max)]
        )
        df = self.read(before)
        for key, lower_bound, upper_bound in zip(join_keys, bounds[::2], bounds[1::2]):
            df = df.filter(F.col(key).between(lower_bound, upper_bound))
        return df.join(keys_df, join_keys, "left_semi")

    def next_batch(self) -> int:
        """Return the ID following the latest committed batch, or 0 if there is none."""
        return max((version.last for version in self._versions()), default=-1) + 1

    def upsert(
        self, batch_id: int, df: DataFrame, remove: Column | bool = False
    ) -> None:
        """Upsert ``df``, deleting keys where ``remove`` is true. Expects one row per key."""
        span = 1
        while (batch_id + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        changes_df, first_batch = (
            self._marked(batch_id, df, remove),
            batch_id + 1 - span,
        )
        if versions_to_compact := [
            version
            for version in self._versions(batch_id)
            if version.last >= first_batch
        ]:
            changes_df = self._newest(
                self._stored(versions_to_compact).unionByName(changes_df)
            )
            first_batch = min(first_batch, versions_to_compact[-1].first)
        output_df = changes_df if first_batch else changes_df.filter(~F.col("_removed"))
        self.output.table(_Version(batch_id, first_batch).name, output_df)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self.output.table(_Version(batch_id, 0).name, self._marked(batch_id, df, False))

    @property
    def _schema(self) -> StructType:
        return StructType.fromDDL(f"{self.columns}, _batch long, _removed boolean")

    def _versions(self, before: float = math.inf) -> list[_Version]:
        """List the committed versions covering batch IDs below ``before``, newest first."""
        versions = []
        for name in reversed(folders.children(self.output.spark, self.output.folder)):
            last_batch, separator, first_batch = name.partition(".from.")
            if separator and int(last_batch) < before and self.output.has(name):
                versions.append(_Version(int(last_batch), int(first_batch)))
                before = int(first_batch)
        return versions

    def _stored(self, versions: list[_Version]) -> DataFrame:
        spark = self.output.spark
        if not versions:
            return create_local_dataframe(spark, [], self._schema)
        paths = [self.output.path(version.name) for version in versions]
        return spark.read.schema(self._schema).parquet(*paths)

    def _marked(
        self, batch_id: int, df: DataFrame, is_deleted: Column | bool
    ) -> DataFrame:
        metadata_cols = {
            "_batch": F.lit(batch_id).cast("long"),
            "_removed": F.lit(is_deleted),
        }
        return df.withColumns(metadata_cols).select(*self._schema.names)

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
        )
        return df.withColumn("_age", row_number).filter("_age = 1").drop("_age")
