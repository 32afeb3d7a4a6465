"""Impute missing values by sampling from a donor table that has no shared join key.

Existing values are preserved; if the column is absent, it is imputed for every row. Sampling is
deterministic and depends only on the seed and the row's unique ``key``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellkpi.functions.draws import SEED, standard_normal, uniform_index
from cellkpi.functions.missing import nan_to_null
from cellkpi.functions.numeric import clip, integer_divide
from cellkpi.operators.aggregates import aggregate_as_literals
from cellkpi.operators.joins import lookup_join
from cellkpi.operators.ordering import number_rows, running_total
from cellkpi.runtime.workspace import checkpoint

MIN_SAMPLING_BUCKETS = 1_024


def _fill(df: DataFrame, column: str, fill_value: Column) -> DataFrame:
    if column in df.columns:
        is_double = dict(df.dtypes)[column] == "double"
        fill_value = F.coalesce(
            nan_to_null(column) if is_double else F.col(column), fill_value
        )
    return df.withColumn(column, fill_value)


def impute_numeric(
    df: DataFrame,
    donor: DataFrame,
    column: str,
    key: str,
    bounds: tuple[float, float],
    seed: int = SEED,
) -> DataFrame:
    """Impute from a normal distribution fitted to the donor, clipping samples to ``bounds``.

    The donor's mean and sample standard deviation are added as ``donor_mean`` and ``donor_stddev``.
    """
    values = nan_to_null(column)
    mean, stddev = aggregate_as_literals(donor, F.avg(values), F.stddev_samp(values))
    sampled = df.withColumns(
        {
            "donor_mean": mean,
            "donor_stddev": stddev,
            "_drawn": mean + stddev * standard_normal(key, column, seed),
        }
    )
    return _fill(sampled, column, clip(F.col("_drawn"), *bounds)).drop("_drawn")


def impute_category(
    df: DataFrame, donor: DataFrame, column: str, key: str, seed: int = SEED
) -> DataFrame:
    """Impute by sampling the donor's categories, weighted by frequency.

    Each category covers an index interval as long as its donor row count, and each row samples an
    index. Indices are grouped into equal-width buckets, which turns the range join into an
    equi-join for any number of categories.
    """
    counts = checkpoint(donor.groupBy(F.col(column).alias("_value")).count())
    num_categories, total_count = counts.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    bucket_width = 1 + total_count // max(num_categories, MIN_SAMPLING_BUCKETS)
    first = F.col("_end") - F.col("count")
    last = F.col("_end") - 1
    buckets = F.sequence(
        integer_divide(first, bucket_width), integer_divide(last, bucket_width)
    )
    intervals = running_total(counts, ["_value"], "count", "_end").select(
        F.struct("_value", first.alias("first"), last.alias("last")).alias("_owner"),
        F.explode(buckets).alias("_block"),
    )
    index = uniform_index(key, total_count, column, seed)
    bucketed = df.withColumn("_block", integer_divide(index, bucket_width))
    candidates = lookup_join(bucketed, checkpoint(intervals), ["_block"], spread_by=key)
    interval = F.col("_owner")
    matched = candidates.filter(
        interval.isNull() | index.between(interval["first"], interval["last"])
    )
    return _fill(matched, column, interval["_value"]).drop("_block", "_owner")


def impute_foreign_key(
    df: DataFrame, dimension: DataFrame, column: str, key: str, seed: int = SEED
) -> DataFrame:
    """Impute by sampling the unique ids in the dimension's ``column`` uniformly with replacement.

    Each row samples an index into the sorted ids. A join is needed only if the ids have gaps.
    """
    num_ids, min_id, max_id = dimension.agg(
        F.count(column), F.min(column), F.max(column)
    ).first()
    index = uniform_index(key, num_ids, column, seed)
    if not num_ids or max_id - min_id + 1 == num_ids:
        return _fill(df, column, F.lit(min_id).cast("long") + index)
    ids = number_rows(
        dimension.select(F.col(column).alias("_id")), ["_id"], "_place", num_ids
    )
    sampled = lookup_join(
        df.withColumn("_place", index + 1), checkpoint(ids), ["_place"], key
    )
    return _fill(sampled, column, F.col("_id")).drop("_place", "_id")
