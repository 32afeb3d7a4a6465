"""Tests for stratified splitting, nearest neighbor search against brute force, and oversampling."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellkpi.ml import kdtree, labels, neighbors
from cellkpi.plans.causes import training_data
from cellkpi.schemas import CAUSE_COLUMN, MEASURES, READINGS
from cellkpi.sources.tables import read_table
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    collect_tuples,
    write_readings,
)


def complete_readings(source: str) -> pd.DataFrame:
    """Return the readings with no missing measures, indexed by reading ID."""
    readings = pd.read_parquet(f"{source}/wh_readings.parquet").dropna(
        subset=list(MEASURES)
    )
    return readings.set_index("reading_id").sort_index()


def brute_force_neighbors(readings: pd.DataFrame) -> dict[int, dict[int, float]]:
    """Map each reading ID to the IDs and distances of its three nearest same-cause neighbors."""
    nearest = {}
    for _, group in readings.groupby(CAUSE_COLUMN):
        points = group[list(MEASURES)].to_numpy()
        for i, reading_id in enumerate(group.index):
            distances = np.linalg.norm(points - points[i], axis=1)
            order = np.argsort(distances, kind="stable")[:4]
            order = order[order != i][:3]
            nearest[reading_id] = dict(zip(group.index[order], distances[order]))
    return nearest


@pytest.fixture
def small_cells(monkeypatch):
    """Partition even small classes into many cells to exercise cross-cell neighbor search."""
    monkeypatch.setattr(neighbors, "ROWS_PER_CELL", (20, 40))
    monkeypatch.setattr(neighbors, "SAMPLES_PER_CELL", 10)


def test_holdout_quotas_use_largest_remainder_method():
    assert labels.holdout_quotas({"a": 457, "b": 5}, 0.2) == {"a": 92, "b": 1}
    assert labels.holdout_quotas({"a": 2, "b": 2, "c": 2}, 0.2) == {
        "a": 1,
        "b": 1,
        "c": 0,
    }
    assert labels.holdout_quotas({"a": 15}, 0.2) == {"a": 3}


def test_stratified_split_is_exact_random_and_reproducible(
    spark, awkward_data, as_if_large
):
    split_rows = training_data.stratified_split(spark, awkward_data).collect()
    quotas = labels.holdout_quotas(
        Counter(row[CAUSE_COLUMN] for row in split_rows), 0.2
    )
    holdout_rows = [row for row in split_rows if row.split_name == "test"]
    assert Counter(row[CAUSE_COLUMN] for row in holdout_rows) == quotas
    assert {row[CAUSE_COLUMN]: row.test_quota for row in split_rows} == quotas
    assert np.mean([row.reading_id for row in holdout_rows]) == pytest.approx(
        600, abs=100
    )
    shuffled_df = (
        read_table(spark, awkward_data, READINGS)
        .repartition(7)
        .select("reading_id", CAUSE_COLUMN)
    )
    assert_same_rows(
        collect_tuples(
            labels.stratified_split(shuffled_df, CAUSE_COLUMN, "reading_id")
        ),
        split_rows,
    )


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.integers(0, 10_000), st.integers(1, 500), st.integers(1, 4), st.integers(1, 30)
)
def test_kdtree_search_matches_brute_force(seed, num_points, num_dims, num_levels):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, num_levels, (num_points, num_dims)) * 0.25
    ids = rng.permutation(num_points)
    query_idx, neighbor_ids, _ = kdtree.find_k_nearest(
        points, ids, points, ids, np.full(num_points, np.inf), 3
    )
    for i in range(num_points):
        order = np.lexsort((ids, np.linalg.norm(points - points[i], axis=1)))
        assert list(neighbor_ids[query_idx == i]) == list(ids[order[order != i][:3]])


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_neighbors_are_exact_across_cells_and_duplicates(
    spark, request, small_cells, tables
):
    source = request.getfixturevalue(tables)
    expected = [
        (reading_id, rank, neighbor_id, distance)
        for reading_id, nearest in brute_force_neighbors(
            complete_readings(source)
        ).items()
        for rank, (neighbor_id, distance) in enumerate(nearest.items(), start=1)
    ]
    readings_df = read_table(spark, source, READINGS).dropna(subset=list(MEASURES))
    neighbors_df = neighbors.nearest_neighbors(
        readings_df, MEASURES, CAUSE_COLUMN, "reading_id"
    ).drop(CAUSE_COLUMN)
    assert_same_rows(
        sorted(collect_tuples(neighbors_df)), sorted(expected), ordered=True
    )


def test_duplicates_are_capped_before_single_shuffle(spark, capsys):
    points_df = spark.range(50).selectExpr(
        "id", "string(id % 2) AS label", "array(id / 9) AS point"
    )
    neighbors._cap_duplicates(points_df, 3).explain()
    post_shuffle, pre_shuffle = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle and "WindowGroupLimit" in post_shuffle


def test_approximate_search_has_high_recall(spark, small_data, small_cells):
    readings = complete_readings(small_data)
    exact = brute_force_neighbors(readings)
    approx = training_data.approx_cause_neighbors(spark, small_data).toPandas()
    assert len(approx.drop_duplicates(["reading_id", "neighbor_id"])) == 3 * len(
        readings
    )
    vectors = [
        readings.loc[approx[col], MEASURES].to_numpy()
        for col in ("reading_id", "neighbor_id")
    ]
    assert np.allclose(approx.distance, np.linalg.norm(vectors[0] - vectors[1], axis=1))
    kth_distance = approx.reading_id.map(
        lambda reading_id: max(exact[reading_id].values())
    )
    assert (approx.distance <= kth_distance + 1e-9).groupby(
        approx[CAUSE_COLUMN]
    ).mean().min() >= 0.9


def test_approximate_search_is_independent_of_core_count(spark, medium_data, cores):
    results = []
    for num_cores in (2, 5):
        cores(num_cores)
        results.append(
            sorted(
                collect_tuples(training_data.approx_cause_neighbors(spark, medium_data))
            )
        )
    assert results[0] == results[1]


def test_small_classes_have_fewer_neighbors_and_are_still_balanced(spark, tmp_path):
    class_sizes = {
        "distance": 10,
        "congestion": 10,
        "interference": 3,
        "hardware_fault": 1,
    }
    records = [
        {CAUSE_COLUMN: c, "attenuation": n}
        for c, size in class_sizes.items()
        for n in range(size)
    ]
    source = write_readings(
        tmp_path, [*records, {CAUSE_COLUMN: "hardware_fault", "sinr_proxy": None}]
    )
    neighbors_df = training_data.same_cause_neighbors(spark, source)
    assert_matches_statement(neighbors_df, "same_cause_neighbors", source)
    balanced = training_data.oversample_causes(spark, source).collect()
    assert Counter(row[CAUSE_COLUMN] for row in balanced) == dict.fromkeys(
        class_sizes, 10
    )
    duplicates = [
        row
        for row in balanced
        if row.is_synthetic and row[CAUSE_COLUMN] == "hardware_fault"
    ]
    assert {(row.base_id, row.neighbor_id) for row in duplicates} == {(24, 24)}


def test_synthetic_rows_interpolate_between_neighbors(spark, awkward_data, request):
    readings = complete_readings(awkward_data)
    nearest = brute_force_neighbors(readings)
    balanced = training_data.oversample_causes(spark, awkward_data).collect()
    class_sizes = readings.value_counts(CAUSE_COLUMN)
    assert Counter(row[CAUSE_COLUMN] for row in balanced) == dict.fromkeys(
        class_sizes.index, class_sizes.max()
    )
    assert sorted(row.base_id for row in balanced if not row.is_synthetic) == list(
        readings.index
    )
    synthetic = [row for row in balanced if row.is_synthetic]
    for row in synthetic:
        base, neighbor = readings.loc[
            [row.base_id, row.neighbor_id], MEASURES
        ].to_numpy()
        assert row.neighbor_id in nearest[row.base_id] and 0 < row.gap < 1
        assert row[CAUSE_COLUMN] == readings.loc[row.base_id, CAUSE_COLUMN]
        assert np.allclose(row[-7:], base + row.gap * (neighbor - base))
    assert np.mean([row.gap for row in synthetic]) == pytest.approx(0.5, abs=0.05)
    rank_counts = Counter(
        list(nearest[row.base_id]).index(row.neighbor_id) for row in synthetic
    )
    assert min(rank_counts.values()) > len(synthetic) / 4

    request.getfixturevalue("as_if_large")
    assert_same_rows(
        collect_tuples(training_data.oversample_causes(spark, awkward_data)), balanced
    )
