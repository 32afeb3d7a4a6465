"""Table profiling helpers. Each makes a single pass over the data, regardless of column count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellkpi.functions.literals import named
from cellkpi.functions.missing import is_missing, nan_to_null


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type and missing count, with the table's row and column counts."""
    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString().removesuffix("_ntz")).alias(
                "column_type"
            ),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).cast("long").alias("column_count"),
            F.count_if(is_missing(named(field.name), field.dataType)).alias(
                "missing_count"
            ),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min and max of numeric columns, ignoring nulls and NaNs."""
    stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.avg(name).alias("mean_value"),
            F.stddev_samp(name).alias("stddev_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    values = df.select([nan_to_null(name).alias(name) for name in columns])
    return values.agg(F.array(*stats).alias("stats")).select(F.inline("stats"))


def preview(df: DataFrame, num_rows: int = 3) -> DataFrame:
    """Return the first rows as JSON strings, by ``src_ord`` if present, else in storage order."""
    if "src_ord" in df.columns:
        head = df.orderBy("src_ord").limit(num_rows)
    else:
        head = df.limit(num_rows).withColumn("src_ord", F.monotonically_increasing_id())
    row_struct = F.struct(*[named(name) for name in df.columns if name != "src_ord"])
    return head.select(
        F.row_number().over(Window.orderBy("src_ord")).cast("long").alias("row_no"),
        F.to_json(row_struct, {"ignoreNullFields": "false"}).alias("row_json"),
    )


def summarize_loaded_table(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of a loaded table: row, column and null counts, and key range."""
    non_null_count = sum(F.count(named(name)) for name in df.columns)
    return df.agg(
        F.count("*").alias("rows_loaded"),
        F.lit(len(df.columns)).cast("long").alias("column_count"),
        (F.count("*") * len(df.columns) - non_null_count).alias("null_cells"),
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
    )


def check_key_coverage(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of matched and orphaned fact rows and unused dimension rows."""
    fact_counts = fact.groupBy(key).agg(F.count("*").alias("readings"))
    joined = fact_counts.join(
        dimension.select(key, F.lit(True).alias("listed")), key, "full"
    )
    in_dimension = F.col("listed").isNotNull()
    return joined.agg(
        F.lit(key).alias("key_column"),
        F.zeroifnull(F.sum(F.when(in_dimension, F.col("readings")))).alias(
            "matched_readings"
        ),
        F.zeroifnull(F.sum(F.when(~in_dimension, F.col("readings")))).alias(
            "orphan_readings"
        ),
        F.count_if(~in_dimension).alias("orphan_ids"),
        F.count_if(in_dimension).alias("dimension_rows"),
        F.count_if(F.col("readings").isNull()).alias("unused_rows"),
    )
