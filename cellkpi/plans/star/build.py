"""Jobs that build and write the star schema from the raw sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.operators import star
from cellkpi.operators.aggregates import value_counts
from cellkpi.operators.calls import (
    clean,
    interference_shares,
    parse_valid_call_times,
    with_bandwidth,
    with_interference,
    with_tower,
)
from cellkpi.operators.joins import union_by_name
from cellkpi.operators.towers import summarize_operator_codes, dim_tower
from cellkpi.plans.star.towers import read_listings
from cellkpi.runtime.concurrency import run_concurrently
from cellkpi.runtime.partitions import ensure_parallelism
from cellkpi.runtime.workspace import Output, stage
from cellkpi.schemas import (
    CALLS,
    CALLS_WITH_TRACES,
    CAUSE_COLUMN,
    DATES,
    ENVIRONMENTS,
    OPERATOR_CODES,
    OPERATORS,
    READINGS,
    RF_SIGNALS,
    STAR_TABLES,
    TOWER_FILES,
    TOWERS,
)
from cellkpi.sources.tables import read_table, read_tables, count_unreadable_values


def build_dim_tower(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``dim_tower``: one row per listing with its surrogate key, operator and circle.

    Duplicate codes in the operator lookup are reported in ``repeated_codes``.
    """
    listings = read_listings(spark, source)
    codes = read_table(spark, source, OPERATOR_CODES)
    return _write_towers(Output.of(spark, target, "star"), listings, codes)


def build_dim_operator(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``dim_operator``: the distinct (operator, circle) pairs that have towers."""
    towers = dim_tower(
        read_listings(spark, source), read_table(spark, source, OPERATOR_CODES)
    )
    return Output.of(spark, target, "star").table(
        OPERATORS.name, star.dim_operator(towers)
    )


def build_dim_date(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``dim_date``: the distinct call dates."""
    dates = star.dim_date(parse_valid_call_times(read_table(spark, source, CALLS)))
    return Output.of(spark, target, "star").table(DATES.name, dates)


def build_dim_environment(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``dim_environment``: the distinct call environments, including null."""
    environments = star.dim_environment(
        parse_valid_call_times(read_table(spark, source, CALLS))
    )
    return Output.of(spark, target, "star").table(ENVIRONMENTS.name, environments)


def build_star_schema(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    guess_formats: bool = False,
) -> DataFrame:
    """Write the fact table and its four dimensions, and return the fact table.

    This is always a full rebuild because PRB utilization is normalized by the maximum call
    duration. The stored fact table also retains call timestamps for charts and forecasts.

    Existing ``tower_id``, ``bandwidth`` and ``interference_type`` values are preserved; missing
    ones are imputed by sampling. Calls whose timestamp matches no supported format are dropped
    unless ``guess_formats`` is set and the format can be inferred. Reports on row counts,
    interference shares, cause counts and unparseable values are written alongside the tables.
    """
    output = Output.of(spark, target, "star")
    non_tower_sources = (OPERATOR_CODES, CALLS_WITH_TRACES, RF_SIGNALS)
    listings = read_listings(spark, source)
    codes, raw_calls, rf_signals = read_tables(spark, source, *non_tower_sources)
    towers, calls, unreadable_counts = run_concurrently(
        spark,
        lambda: _write_towers(output, listings, codes),
        lambda: stage(clean(ensure_parallelism(raw_calls), guess_formats)),
        lambda: count_unreadable_values(
            spark, source, *TOWER_FILES, *non_tower_sources
        ),
    )

    def assign_towers() -> tuple[DataFrame, DataFrame]:
        operators = output.table(OPERATORS.name, star.dim_operator(towers))
        return operators, with_tower(star.select_natural_keys(calls), towers, operators)

    (
        (operators, call_keys),
        dates,
        environments,
        handover_rates,
        calls_with_bandwidth,
    ) = run_concurrently(
        spark,
        assign_towers,
        lambda: output.table(DATES.name, star.dim_date(calls)),
        lambda: output.table(ENVIRONMENTS.name, star.dim_environment(calls)),
        lambda: star.compute_user_handover_rates(calls),
        lambda: with_bandwidth(calls, rf_signals),
    )
    enriched_keys = star.with_ids_and_rates(
        call_keys, calls, dates, environments, handover_rates
    )
    readings = star.build_labelled_readings(
        calls_with_bandwidth, with_interference(enriched_keys, rf_signals)
    )
    fact = output.table(READINGS.name, readings.select(*READINGS.schema.names))
    table_sizes = union_by_name(
        df.agg(F.lit(table.name).alias("table_name"), F.count("*").alias("row_count"))
        for table, df in zip(
            STAR_TABLES, [towers, operators, dates, environments, fact]
        )
    )
    output.reports(
        table_sizes=table_sizes,
        interference_shares=interference_shares(rf_signals),
        cause_counts=value_counts(fact, CAUSE_COLUMN),
        unreadable_values=unreadable_counts,
    )
    return fact.select(*fact.drop("reading_id", "ts").columns, "reading_id")


def _write_towers(output: Output, listings: DataFrame, codes: DataFrame) -> DataFrame:
    towers, _ = run_concurrently(
        output.spark,
        lambda: output.table(TOWERS.name, dim_tower(listings, codes)),
        lambda: output.report(
            "repeated_codes", summarize_operator_codes(codes).filter("lookup_rows > 1")
        ),
    )
    return towers
