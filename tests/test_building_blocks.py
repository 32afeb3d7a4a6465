"""Test that skew-safe operators match built-in windows and joins, and distribute hot keys."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellkpi.operators.aggregates import estimate_distinct_count, exact_median
from cellkpi.operators.joins import broadcast_size_ratio, lookup_join
from cellkpi.operators.ordering import (
    join_and_number,
    number_rows,
    rank_rows,
    running_total,
    with_previous,
)
from cellkpi.runtime.local import collect_bounded, create_local_dataframe
from cellkpi.runtime.partitions import split_into_batches
from cellkpi.runtime.workspace import stage
from tests.support import assert_same_rows, collect_tuples

ROW_COUNT = 3_000


@pytest.fixture
def rows(spark, as_if_large):
    """Build skewed data: about half the rows share a name; timestamps are microseconds apart."""
    rng = Random(3)
    names = ["hot"] * 8 + ["", "Z", "a", "é", "\U0001f4f6", '"\\', "ﬁ", None]
    records = [
        (
            key * 2**50,
            rng.choice(names),
            datetime(2024, 3, 10, 2) + timedelta(microseconds=rng.randrange(5)),
            rng.choice([None, 0.0, -0.0, 1e-300, 2.5, 2.5, 2.5, 2.5, -7.0]),
            rng.randrange(4),
        )
        for key in rng.sample(range(-ROW_COUNT, ROW_COUNT), ROW_COUNT)
    ]
    schema = "id long, name string, ts timestamp_ntz, x double, weight long"
    return create_local_dataframe(spark, records, schema).repartition(5)


def largest_task_share(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partitions = (
        df.select(F.spark_partition_id(), *df.columns).toArrow()[0].value_counts()
    )
    return max(partition["counts"] for partition in partitions.to_pylist()) / ROW_COUNT


@pytest.mark.parametrize("order", [["id"], ["name", "ts", "id"], ["x", "id"]])
def test_number_rows(rows, order):
    expected = rows.withColumn("n", F.row_number().over(Window.orderBy(*order)))
    assert_same_rows(
        collect_tuples(number_rows(rows, order, "n")), collect_tuples(expected)
    )


def test_sort_partition_size_stays_bounded_with_few_cores(spark, cores):
    cores(2)
    numbered = number_rows(spark.range(3_000_000), ["id"], "n")
    by_task = numbered.withColumn("task", F.spark_partition_id()).groupBy("task")
    task_stats = by_task.agg(
        F.count("*"), F.count_if(F.col("n") != F.col("id") + 1)
    ).collect()
    _, sizes, misnumbered = zip(*task_stats)
    assert sum(sizes) == 3_000_000 and max(sizes) < 500_000 and not any(misnumbered)


def test_running_total(rows):
    expected = rows.withColumn(
        "total", F.sum("weight").over(Window.orderBy("name", "id"))
    )
    totals = running_total(rows, ["name", "id"], "weight", "total")
    assert_same_rows(collect_tuples(totals), collect_tuples(expected))


@pytest.mark.parametrize("order", [["x"], ["name", "ts"], ["id"]])
def test_rank_rows(rows, order):
    expected = rows.withColumn("rank", F.rank().over(Window.orderBy(*order)))
    assert_same_rows(
        collect_tuples(rank_rows(rows, order, "rank", "id")), collect_tuples(expected)
    )


def test_with_previous(rows):
    lag_col = F.lag(F.struct("x")).over(Window.partitionBy("name").orderBy("ts", "id"))
    result = with_previous(rows, ["name"], ["ts", "id"], ["x"])
    assert_same_rows(
        collect_tuples(result), collect_tuples(rows.withColumn("previous", lag_col))
    )


def test_join_and_number_shuffles_each_side_once_with_only_its_columns(rows):
    def get_exchange_columns(node) -> list[list[str]]:
        children = [node.children().apply(i) for i in range(node.children().size())]
        current = (
            [list(node.schema().fieldNames())] if node.nodeName() == "Exchange" else []
        )
        return current + [
            columns for child in children for columns in get_exchange_columns(child)
        ]

    rows = stage(rows)
    joined = join_and_number(
        rows.drop("x", "weight"), rows.select("id", "x", "weight"), "id", "n"
    )
    exchanges = get_exchange_columns(
        joined._jdf.queryExecution().executedPlan().initialPlan()
    )
    assert exchanges == [["id", "name", "ts", "_range"], ["id", "_more", "_range"]]
    expected = rows.withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert_same_rows(collect_tuples(joined), collect_tuples(expected))


@pytest.mark.parametrize(
    "keys, partners", [([1, 2], [1]), ([1, 1], [1, 1]), ([None], [None])]
)
def test_join_and_number_raises_on_unmatched_duplicate_or_null_keys(
    spark, keys, partners
):
    left_df, right_df = (
        create_local_dataframe(spark, zip(ids), "id long") for ids in (keys, partners)
    )
    with pytest.raises(Exception, match="no row to join"):
        join_and_number(
            left_df, right_df.withColumn("x", F.lit(0)), "id", "n"
        ).collect()


def test_salted_lookup_matches_null_and_keeps_unmatched_rows(spark, rows):
    codes = {"hot": 1, None: 2, "é": 3, "unused": 4}
    lookup_df = create_local_dataframe(spark, codes.items(), "name string, code long")
    expected = [(*row, codes.get(row[1])) for row in collect_tuples(rows)]
    assert_same_rows(
        collect_tuples(lookup_join(rows, lookup_df, ["name"], "id")), expected
    )


def test_hot_key_is_distributed_across_partitions(spark, rows, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "24")
    lookup_df = create_local_dataframe(spark, [("hot", 1)], "name string, code long")
    assert largest_task_share(rows.join(lookup_df, "name", "left")) > 0.45
    assert largest_task_share(lookup_join(rows, lookup_df, ["name"], "id")) < 0.2
    assert largest_task_share(with_previous(rows, ["name"], ["ts", "id"], ["x"])) < 0.2
    assert largest_task_share(number_rows(rows, ["name", "id"], "n")) < 0.2
    assert largest_task_share(rank_rows(rows, ["name"], "rank", "id")) < 0.2


def test_row_numbers_are_stable_across_task_retries(rows):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            task = TaskContext.get()
            if task.partitionId() == 1 and task.attemptNumber() == 0:
                raise RuntimeError("lost")

    def inject_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    expected = collect_tuples(number_rows(rows, ["name", "id"], "n"))
    retried = stage(
        inject_failure(number_rows(inject_failure(rows), ["name", "id"], "n"))
    )
    assert_same_rows(collect_tuples(retried), expected)


def test_broadcast_check_counts_bytes_not_rows(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert (
        broadcast_size_ratio(
            create_local_dataframe(spark, [("a",)] * 20, "text string")
        )
        < 1
    )
    assert (
        broadcast_size_ratio(
            create_local_dataframe(spark, [("a" * 2_000,)], "text string")
        )
        > 1
    )


@pytest.mark.parametrize(
    ("size", "join"),
    [(20, "BroadcastHashJoin"), (200, "ShuffledHashJoin"), (900, "SortMergeJoin")],
)
def test_lookup_table_size_determines_join_strategy(
    spark, configure, capsys, size, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    lookup_df = spark.range(size).withColumn("twice", 2 * F.col("id"))
    joined = lookup_join(spark.range(1_000), lookup_df, ["id"], spread_by="id")
    joined.explain()
    assert join in capsys.readouterr().out
    assert sorted(collect_tuples(joined)) == [
        (n, 2 * n if n < size else None) for n in range(1_000)
    ]


def test_exact_median(rows):
    expected = (
        rows.filter("x IS NOT NULL").groupBy("name", "ts", "weight").agg(F.median("x"))
    )
    medians = exact_median(rows, ["name", "ts", "weight"], "x", "median")
    assert_same_rows(collect_tuples(medians), collect_tuples(expected))


def test_distinct_estimate_is_accurate_and_ignores_order_and_duplicates(spark):
    users = spark.range(0, 60_000, 1, 1).withColumn(
        "tower", F.floor(F.log10(F.col("id") + 1))
    )
    variants = [users, users.union(users), users.orderBy(F.xxhash64("id")).coalesce(1)]
    first, *others = (
        dict(variant.groupBy("tower").agg(estimate_distinct_count("id")).collect())
        for variant in variants
    )
    assert first == pytest.approx({0: 9, 1: 90, 2: 900, 3: 9_000, 4: 50_001}, rel=0.03)
    assert others == [first, first]


def test_batches_contain_every_row_once_in_key_order(rows):
    batches = [
        [row.id for row in batch.collect()]
        for batch in split_into_batches(rows, F.col("id"), 4)
    ]
    assert len(batches) == 4
    assert [key for batch in batches for key in sorted(batch)] == sorted(
        r[0] for r in collect_tuples(rows)
    )


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 classes"):
        collect_bounded(spark.range(4), 3, "classes")
