"""Jobs that publish the star schema to a warehouse or export it as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.operators.joins import union_by_name
from cellkpi.operators.profiling import check_key_coverage, summarize_loaded_table
from cellkpi.runtime.workspace import Output
from cellkpi.schemas import DIMENSIONS, READINGS, STAR_TABLES
from cellkpi.sources.csv_files import read_csv, write_csv
from cellkpi.sources.tables import read_table, read_tables
from cellkpi.sources.warehouse import (
    Warehouse,
    get_configured_warehouse,
    publish_star,
    register_star_views,
)


def load_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite the five warehouse tables, register them as SQL views and return a load summary.

    Defaults to the database configured by the ``DB_*`` variables, or else the target directory.
    """
    if warehouse is None:
        warehouse = get_configured_warehouse(
            Output.of(spark, target, "warehouse").apart_from(source)
        )
    publish_star(
        spark,
        dict(zip(STAR_TABLES, read_tables(spark, source, *STAR_TABLES))),
        warehouse,
    )
    return union_by_name(
        summarize_loaded_table(df, key=df.columns[0]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in register_star_views(warehouse).items()
    )


def check_warehouse_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count orphaned readings and unreferenced dimension rows for each foreign key."""
    readings, *dimensions = read_tables(spark, source, READINGS, *DIMENSIONS.values())
    return union_by_name(
        check_key_coverage(readings, dim, key)
        for key, dim in zip(DIMENSIONS, dimensions)
    )


def readings_csv_round_trip(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the fact table as CSV with headers and read it back as a downstream stage would."""
    output = Output.of(spark, target, "readings_csv").apart_from(source)
    csv_path = output.path(f"{READINGS.name}.csv")
    write_csv(read_table(spark, source, READINGS), csv_path)
    return read_csv(spark, csv_path, READINGS.schema)
