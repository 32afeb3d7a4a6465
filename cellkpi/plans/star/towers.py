"""Jobs that process the tower files and the operator lookup table."""

from pyspark.sql import DataFrame, SparkSession

from cellkpi.operators import towers
from cellkpi.runtime.workspace import Output, stage
from cellkpi.schemas import OPERATOR_CODES, TOWER_FILES, TOWERS
from cellkpi.sources.tables import read_table, read_tables


def read_listings(spark: SparkSession, source: str) -> DataFrame:
    """Read and union all tower files in the source directory."""
    dfs = read_tables(spark, source, *TOWER_FILES)
    return towers.union_listings(
        {table.name: df for table, df in zip(TOWER_FILES, dfs)}
    )


def union_tower_files(spark: SparkSession, source: str) -> DataFrame:
    """Union the tower files by column name without cleaning or filtering rows."""
    detail_columns = ("lon", "lat", "range_m", "samples", "avg_signal", "updated_at")
    return read_listings(spark, source).select(
        "source_name", "src_ord", *towers.CELL_KEY, *detail_columns
    )


def check_operator_codes(spark: SparkSession, source: str) -> DataFrame:
    """Check the operator lookup for missing, duplicate, conflicting or unused network codes."""
    codes = read_table(spark, source, OPERATOR_CODES)
    return towers.validate_operator_codes(read_listings(spark, source), codes)


def coverage_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Report listing counts, cell counts and median range per operator, circle and radio type."""
    return towers.summarize_coverage(
        read_listings(spark, source), read_table(spark, source, OPERATOR_CODES)
    )


def upsert_towers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the tower files into the existing dimension, preserving IDs referenced by readings.

    The merged ``dim_tower`` is written to the target and the source is not modified, so rerunning
    an interrupted job starts from the same towers and assigns the same IDs.
    """
    output = Output.of(spark, target, "merged_towers").apart_from(source)
    existing_towers, codes = read_tables(spark, source, TOWERS, OPERATOR_CODES)
    merged = stage(
        towers.merge_listings(existing_towers, read_listings(spark, source), codes)
    )
    output.table(TOWERS.name, merged.drop("change_type"))
    return merged
