"""Tower inventory: union tower files, look up operators and upsert the tower dimension."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellkpi.functions.missing import nan_to_null
from cellkpi.operators.aggregates import exact_median, aggregate_as_subquery
from cellkpi.operators.joins import lookup_join, union_by_name
from cellkpi.operators.ordering import number_rows
from cellkpi.runtime.workspace import checkpoint

UNKNOWN = "Unknown"

NETWORK_KEY = ("mcc", "mnc")
CELL_KEY = ("radio", *NETWORK_KEY, "lac", "cid")
SITE_COLUMNS = ("longitude", "latitude", "range_m")
OPERATOR_KEY = ("operator_name", "circle")
LISTING_ORDER = ("file_no", "src_ord")


def union_listings(files: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tower files, tagging each row with its ``source_name`` and ``file_no``."""
    return union_by_name(
        df.withColumns({"source_name": F.lit(name), "file_no": F.lit(file_no)})
        for file_no, (name, df) in enumerate(files.items())
    )


def with_operators(listings: DataFrame, operator_codes: DataFrame) -> DataFrame:
    """Add cleaned coordinates, operator and circle, using the first lookup row per network code."""
    first_values = [F.min_by(name, "src_ord").alias(name) for name in OPERATOR_KEY]
    operator_lookup = operator_codes.groupBy(*NETWORK_KEY).agg(*first_values)
    cleaned = listings.withColumns(
        {"longitude": nan_to_null("lon"), "latitude": nan_to_null("lat")}
    )
    return lookup_join(
        cleaned, operator_lookup, NETWORK_KEY, spread_by="src_ord"
    ).fillna(UNKNOWN, list(OPERATOR_KEY))


def dim_tower(listings: DataFrame, operator_codes: DataFrame) -> DataFrame:
    """Build one tower per listing, with IDs from 1 in file order. Cells are not deduplicated."""
    towers = with_operators(
        number_rows(listings, LISTING_ORDER, "tower_id"), operator_codes
    )
    return towers.select(*CELL_KEY, *SITE_COLUMNS, "tower_id", *OPERATOR_KEY)


def summarize_operator_codes(operator_codes: DataFrame) -> DataFrame:
    """Count lookup rows and distinct operators per network code."""
    return operator_codes.groupBy(*NETWORK_KEY).agg(
        F.count("*").alias("lookup_rows"),
        F.count_distinct(F.struct(*OPERATOR_KEY)).alias("operators"),
    )


def validate_operator_codes(
    listings: DataFrame, operator_codes: DataFrame
) -> DataFrame:
    """Return a validation finding for each network code in the listings or the lookup table."""
    listing_counts = listings.groupBy(*NETWORK_KEY).agg(
        F.count("*").alias("tower_rows")
    )
    count_cols = ("tower_rows", "lookup_rows", "operators")
    finding = (
        F.when(F.col("lookup_rows") == 0, "unlisted")
        .when(F.col("operators") > 1, "conflicting")
        .when(F.col("lookup_rows") > 1, "repeated")
        .when(F.col("tower_rows") == 0, "unused")
        .otherwise("ok")
    )
    return (
        union_by_name([listing_counts, summarize_operator_codes(operator_codes)])
        .groupBy(*NETWORK_KEY)
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in count_cols])
        .select(*NETWORK_KEY, "tower_rows", "lookup_rows", finding.alias("finding"))
    )


def summarize_coverage(listings: DataFrame, operator_codes: DataFrame) -> DataFrame:
    """Return listing count, distinct cells and median range per operator, circle and radio type."""
    keys = [*OPERATOR_KEY, "radio"]
    towers = with_operators(listings, operator_codes)
    counts = towers.groupBy(*keys).agg(
        F.count("*").alias("tower_rows"),
        F.count_distinct(F.struct(*CELL_KEY)).alias("distinct_cells"),
    )
    stats = union_by_name(
        [counts, exact_median(towers, keys, "range_m", "median_range_m")]
    )
    return stats.groupBy(*keys).agg(
        *[
            F.max(name).alias(name)
            for name in ("tower_rows", "distinct_cells", "median_range_m")
        ]
    )


def merge_listings(
    existing_towers: DataFrame, listings: DataFrame, operator_codes: DataFrame
) -> DataFrame:
    """Upsert each cell's latest listing into the existing towers and add a ``change_type``.

    Existing towers keep their IDs, and new cells get sequential IDs after the current maximum.
    """
    value_cols = (*SITE_COLUMNS, *OPERATOR_KEY)
    dedup_window = Window.partitionBy(*CELL_KEY).orderBy(
        F.desc_nulls_last("updated_at"), *[F.desc(name) for name in LISTING_ORDER]
    )
    # Spark also applies this filter before the shuffle, so heavily duplicated cells stay cheap.
    latest_listings = listings.withColumn(
        "age", F.row_number().over(dedup_window)
    ).filter("age = 1")
    incoming = checkpoint(
        with_operators(latest_listings, operator_codes).select(
            *CELL_KEY, *value_cols, *LISTING_ORDER
        )
    )

    updates = incoming.select(*CELL_KEY, F.struct(*value_cols).alias("offer"))
    merged_values = F.coalesce("offer", F.struct(*value_cols))
    merged_towers = lookup_join(
        existing_towers, updates, CELL_KEY, spread_by="tower_id"
    ).select(
        "tower_id",
        *CELL_KEY,
        *[merged_values[name].alias(name) for name in value_cols],
        F.when(merged_values == F.struct(*value_cols), "unchanged")
        .otherwise("updated")
        .alias("change_type"),
    )

    existing_keys = existing_towers.select(
        F.struct(*CELL_KEY).alias("known")
    ).distinct()
    new_cells = checkpoint(
        incoming.join(existing_keys, F.struct(*CELL_KEY) == F.col("known"), "left_anti")
    )
    max_tower_id = F.zeroifnull(
        aggregate_as_subquery(existing_towers, F.max("tower_id"))
    )
    inserted_towers = number_rows(new_cells, LISTING_ORDER, "number").select(
        (max_tower_id + F.col("number")).alias("tower_id"),
        *CELL_KEY,
        *value_cols,
        F.lit("inserted").alias("change_type"),
    )
    return merged_towers.unionByName(inserted_towers)
