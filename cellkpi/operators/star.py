"""Build the small dimension tables and the fact table of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellkpi.functions.rules import degradation_cause
from cellkpi.functions.timestamps import day_name
from cellkpi.operators.aggregates import number_by_first_seen
from cellkpi.operators.calls import with_prb_utilization
from cellkpi.operators.handovers import handover_rates
from cellkpi.operators.joins import lookup_join
from cellkpi.operators.ordering import join_and_number
from cellkpi.operators.towers import OPERATOR_KEY
from cellkpi.runtime.workspace import checkpoint
from cellkpi.schemas import CAUSE_COLUMN

# The date dimension has a daily grain, with noon as each day's representative hour.
REPRESENTATIVE_HOUR = 12


def dim_operator(towers: DataFrame, order: str = "tower_id") -> DataFrame:
    """Build the dimension of (operator, circle) pairs with towers, numbered in first-seen order."""
    return number_by_first_seen(towers, OPERATOR_KEY, order, "operator_id")


def dim_date(calls: DataFrame) -> DataFrame:
    """Build the date dimension from timestamped calls, numbered in first-seen order."""
    dated_calls = calls.withColumn("full_date", F.to_date("ts"))
    return number_by_first_seen(
        dated_calls, ["full_date"], "src_ord", "date_id"
    ).withColumns(
        {
            "hour_of_day": F.lit(REPRESENTATIVE_HOUR).cast("long"),
            "day_of_week": day_name("full_date"),
        }
    )


def dim_environment(calls: DataFrame) -> DataFrame:
    """Build the environment dimension from timestamped calls, including null, in first-seen order."""
    return number_by_first_seen(calls, ["environment_type"], "src_ord", "env_id")


def compute_user_handover_rates(calls: DataFrame) -> DataFrame:
    """Compute and checkpoint each user's ``handover_rate`` from cleaned calls."""
    return checkpoint(handover_rates(calls).select("user_id", "handover_rate"))


def select_natural_keys(calls: DataFrame) -> DataFrame:
    """Select only the lookup keys from cleaned calls, so the joins do not shuffle measures."""
    optional_cols = [
        name for name in ("tower_id", "interference_type") if name in calls.columns
    ]
    full_date = F.to_date("ts").alias("full_date")
    return calls.select(
        "src_ord", "user_id", full_date, "environment_type", *optional_cols
    )


def with_ids_and_rates(
    keys: DataFrame,
    calls: DataFrame,
    dates: DataFrame,
    environments: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Replace the date and environment with surrogate keys, and the user with their handover rate.

    ``keys`` comes from ``select_natural_keys``. Calls without a user get a handover rate of 0.
    """
    date_lookup = dates.select("full_date", "date_id")
    lookups = {
        "full_date": date_lookup,
        "environment_type": environments,
        "user_id": rates,
    }
    for key, table in lookups.items():
        keys = lookup_join(
            keys, table, [key], "src_ord", keys_as_in=select_natural_keys(calls)
        ).drop(key)
    return keys.fillna({"handover_rate": 0.0})


def build_labelled_readings(calls: DataFrame, lookup_results: DataFrame) -> DataFrame:
    """Build numbered readings with PRB utilization, degradation cause and lookup columns.

    ``calls`` must be cleaned and include bandwidth. Measures are shuffled only once, for both
    numbering and the join. Rows end up in source order, enabling data skipping by id and time.
    """
    measures = with_prb_utilization(calls).drop(
        *[name for name in lookup_results.columns if name != "src_ord"]
    )
    numbered = join_and_number(measures, lookup_results, "src_ord", "reading_id")
    return numbered.withColumn(CAUSE_COLUMN, degradation_cause())
