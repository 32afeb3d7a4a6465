"""The reporting warehouse, backed by Parquet folders or a JDBC database."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession

from cellkpi.runtime.concurrency import map_concurrently
from cellkpi.runtime.workspace import Output
from cellkpi.schemas import STAR_TABLES, Table

# PostgreSQL connection settings and their defaults. The password has no default.
DATABASE_SETTINGS = {
    "DB_USER": "postgres",
    "DB_PASSWORD": "",
    "DB_HOST": "localhost",
    "DB_PORT": "5432",
    "DB_NAME": "cellkpi",
}

JDBC_BATCH_SIZE = 10_000


class Warehouse(Protocol):
    """A storage backend that reads and overwrites whole tables."""

    @property
    def location(self) -> str:
        """The folder path or JDBC URL."""

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""

    def read(self, table: Table) -> DataFrame:
        """Read the table as a DataFrame."""


@dataclass(frozen=True)
class FolderWarehouse:
    """A warehouse with one Parquet folder per table."""

    output: Output

    @property
    def location(self) -> str:
        return self.output.folder

    def replace(self, table: Table, df: DataFrame) -> None:
        self.output.table(table.name, df)

    def read(self, table: Table) -> DataFrame:
        return self.output.read(table.name)


@dataclass(frozen=True)
class DatabaseWarehouse:
    """A JDBC warehouse that uses at most ``connections`` connections per table read or write."""

    spark: SparkSession
    location: str
    user: str
    password: str = field(repr=False)
    connections: int = 16

    def __post_init__(self) -> None:
        if not self.password:
            raise ValueError("A database warehouse needs a password: set DB_PASSWORD.")

    def replace(self, table: Table, df: DataFrame) -> None:
        writer = df.write.options(
            batchsize=JDBC_BATCH_SIZE, numPartitions=self.connections
        )
        writer.jdbc(self.location, table.name, "overwrite", self._login)
        # Tasks commit independently, so retrying a task lost after its commit inserts duplicates.
        expected_count, (loaded_count,) = df.count(), self._ask(
            f"SELECT COUNT(*) AS n FROM {table.name}"
        )
        if loaded_count != expected_count:
            raise RuntimeError(
                f"{table.name} holds {loaded_count} rows, not {expected_count}. Load it again."
            )

    def read(self, table: Table) -> DataFrame:
        partition_col = table.schema.names[0]
        lower, upper = self._ask(
            f'SELECT MIN("{partition_col}") AS a, MAX("{partition_col}") AS b FROM {table.name}'
        )
        return self.spark.read.option("fetchsize", JDBC_BATCH_SIZE).jdbc(
            self.location,
            table.name,
            column=partition_col,
            lowerBound=lower or 0,
            upperBound=upper or 0,
            numPartitions=self.connections,
            properties=self._login,
        )

    @property
    def _login(self) -> dict[str, str]:
        return {"user": self.user, "password": self.password}

    def _ask(self, query: str) -> Row:
        return self.spark.read.jdbc(
            self.location, f"({query}) q", properties=self._login
        ).first()


def get_configured_warehouse(
    output: Output, environ: Mapping[str, str] = os.environ
) -> Warehouse:
    """Use PostgreSQL if any of the ``DB_*`` variables is set, else Parquet under ``output``."""
    if not any(environ.get(name) for name in DATABASE_SETTINGS):
        return FolderWarehouse(output)
    settings = {
        name: environ.get(name) or default
        for name, default in DATABASE_SETTINGS.items()
    }
    url = "jdbc:postgresql://{DB_HOST}:{DB_PORT}/{DB_NAME}".format(**settings)
    return DatabaseWarehouse(
        output.spark, url, settings["DB_USER"], settings["DB_PASSWORD"]
    )


def publish_star(
    spark: SparkSession, star_dfs: Mapping[Table, DataFrame], warehouse: Warehouse
) -> None:
    """Overwrite the warehouse's tables with those in ``star_dfs``, concurrently."""
    map_concurrently(
        spark, lambda table: warehouse.replace(table, star_dfs[table]), star_dfs
    )


def register_star_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the five star schema tables as temporary views for SQL queries."""
    star_dfs = {table.name: warehouse.read(table) for table in STAR_TABLES}
    for name, df in star_dfs.items():
        df.createOrReplaceTempView(name)
    return star_dfs
