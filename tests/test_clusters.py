"""Test k-means against a reference implementation and silhouettes against exact pairwise scores."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from cellkpi.ml import kmeans, silhouette
from cellkpi.ml.clusterer import Clusterer
from cellkpi.plans.clusters import readings as jobs
from cellkpi.plans.clusters.towers import cluster_towers
from cellkpi.runtime.local import create_local_dataframe
from cellkpi.runtime.workspace import Output
from cellkpi.schemas import CLUSTERING_MEANS, CAUSE_COLUMN
from tests.support import assert_same_rows, collect_tuples, write_readings

FEATURES = jobs.FEATURES


def complete_readings(source: str) -> pd.DataFrame:
    """Load the readings that have no null clustering features."""
    return pd.read_parquet(f"{source}/wh_readings.parquet").dropna(subset=FEATURES)


def standardize(values: pd.DataFrame) -> np.ndarray:
    """Return z-scores using the population standard deviation."""
    return ((values - values.mean()) / values.std(ddof=0)).to_numpy()


def squared_distances(points: np.ndarray, centers) -> np.ndarray:
    """Return the squared Euclidean distance from each point to each center."""
    return ((points[:, None] - np.array(centers)) ** 2).sum(axis=2)


def reference_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost from ten randomly initialized runs of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(10):
        centers = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(40):
            labels = squared_distances(points, centers).argmin(axis=1)
            centers = [
                points[labels == cluster].mean(axis=0) for cluster in set(labels)
            ]
        costs.append(squared_distances(points, centers).min(axis=1).sum())
    return min(costs)


def exact_silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from all pairwise distances."""
    sizes, scores = np.bincount(labels), []
    for point, label in zip(points, labels):
        totals = np.bincount(labels, np.sqrt(((points - point) ** 2).sum(axis=1)))
        within = totals[label] / (sizes[label] - 1)
        between = np.delete(totals / sizes, label).min()
        scores.append((between - within) / max(within, between))
    return np.array(scores)


@pytest.fixture
def heavy_tailed_data(tmp_path) -> str:
    """Write Cauchy-distributed readings, with outliers thousands of times the typical magnitude."""
    rng = np.random.default_rng(0)
    causes = rng.choice(["congestion", "distance"], 8_000, p=[0.05, 0.95])
    points = rng.standard_cauchy((len(causes), 4))
    records = [
        {CAUSE_COLUMN: cause, **dict(zip(FEATURES, point))}
        for cause, point in zip(causes, points)
    ]
    return write_readings(tmp_path, records)


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data", "heavy_tailed_data"])
def test_five_cluster_kmeans_converges_with_low_cost(spark, request, tables):
    source = request.getfixturevalue(tables)
    points = standardize(complete_readings(source)[FEATURES])
    clusters = jobs.kmeans_five_clusters(spark, source).collect()
    centers = [row.center for row in clusters]
    assert [row.tower_cluster for row in clusters] == [
        0,
        1,
        2,
        3,
        4,
    ] and centers == sorted(centers)
    distances = squared_distances(points, centers)
    for cluster_id, center, size, cost in clusters:
        in_cluster = distances.argmin(axis=1) == cluster_id
        assert (size, cost) == (
            in_cluster.sum(),
            pytest.approx(distances[in_cluster, cluster_id].sum()),
        )
        assert np.linalg.norm(points[in_cluster].mean(axis=0) - center) < 0.05
    assert distances.min(axis=1).sum() <= 1.05 * reference_kmeans_cost(points, 5)


def test_cluster_count_scores_match_exact_silhouette(spark, small_data):
    points = standardize(complete_readings(small_data)[FEATURES])
    fits = jobs.select_cluster_count(spark, small_data).collect()
    assert [(fit.k, fit.readings) for fit in fits] == [
        (k, len(points)) for k in range(2, 7)
    ]
    assert [fit for fit in fits if fit.is_best] == [
        max(fits, key=lambda fit: fit.silhouette)
    ]
    for fit in fits:
        distances = squared_distances(points, fit.centers)
        assert fit.total_cost == pytest.approx(distances.min(axis=1).sum())
        assert fit.total_cost <= 1.05 * reference_kmeans_cost(points, fit.k)
        exact_score = exact_silhouette_scores(points, distances.argmin(axis=1)).mean()
        assert fit.silhouette == pytest.approx(exact_score, abs=0.005)


@pytest.mark.parametrize(
    ("tables", "allowed"),
    [("medium_data", 0.005), ("awkward_data", 0.005), ("heavy_tailed_data", 0.01)],
)
def test_silhouette_by_cause_is_within_tolerance(spark, request, tables, allowed):
    source = request.getfixturevalue(tables)
    readings = complete_readings(source)
    scores = exact_silhouette_scores(
        standardize(readings[FEATURES]), pd.factorize(readings[CAUSE_COLUMN])[0]
    )
    by_cause = readings.assign(score=scores).groupby(CAUSE_COLUMN).score
    actual = jobs.silhouette_by_cause(spark, source).toPandas().set_index("cause")
    assert dict(actual.readings) == {**by_cause.size(), "all": len(scores)}
    expected = {**by_cause.mean(), "all": scores.mean()}
    assert dict(actual.silhouette) == pytest.approx(expected, abs=allowed)


@pytest.mark.parametrize(
    ("groups", "expected"),
    [
        (
            {"a": [0, 1, 2], "b": [3, 4, 5], "c": [6, 7, 8]},
            pytest.approx(0.472222, abs=1e-6),
        ),
        ({"a": [0, 1, 2]}, None),
        ({"a": [0.1, 0.1, 0.1], "b": [0.1, 0.1], "c": [9]}, 0),
    ],
)
def test_silhouette_is_exact_for_small_groups(spark, tmp_path, groups, expected):
    records = [
        {CAUSE_COLUMN: cause, "sinr_proxy": x}
        for cause, values in groups.items()
        for x in values
    ]
    scores = jobs.silhouette_by_cause(spark, write_readings(tmp_path, records))
    assert scores.where("cause = 'all'").first().silhouette == expected


def test_recovers_labels_and_saves_synthetic_clusters(spark, tmp_path):
    true_centers = {
        "Poor coverage zone": (-115, 5, 30, 0.2),
        "Congested tower": (-80, 25, 90, 0.2),
        "High mobility zone": (-80, 25, 30, 0.9),
    }
    rng = np.random.default_rng(5)
    labels = list(true_centers) * 60
    noise = rng.normal(size=(len(labels), 4)) * [1, 1, 2, 0.02]
    records = [
        dict(zip(FEATURES, true_centers[label] + offset))
        for label, offset in zip(labels, noise)
    ]
    source = write_readings(tmp_path / "source", [*records, {"sinr_proxy": None}])
    output = Output(spark, str(tmp_path / "target"))

    clustered = sorted(jobs.cluster_readings(spark, source, output.folder).collect())
    assert [row.cluster_label for row in clustered] == [*labels, None]
    assert [row.is_clustered for row in clustered] == [True] * len(labels) + [False]
    assert {row.tower_cluster for row in clustered} == {0, 1, 2, None}
    assert len(Clusterer.load(output).centers) == 3
    assert len(output.read("fact_rf_readings_clustered").columns) == 18
    profiles = jobs.cluster_profiles(spark, source).collect()
    assert_same_rows(profiles, collect_tuples(output.read("cluster_profiles")))
    means = pd.DataFrame(records).groupby(pd.Series(labels)).mean()
    for row in profiles:
        assert row[1:-1] == pytest.approx([60, *means.loc[row.cluster_label]])


def test_all_initializations_converge_and_best_fit_is_well_separated(
    spark, medium_data, tmp_path, monkeypatch
):
    original_refine, fits = kmeans.refine, []

    def refine_spy(points, initial_centers):
        fits.extend(original_refine(points, initial_centers))
        assert len(fits) == len(initial_centers) > 5
        return fits

    monkeypatch.setattr(kmeans, "refine", refine_spy)
    jobs.cluster_readings(spark, medium_data, str(tmp_path))
    assert max(fit.move for fit in fits) <= kmeans.TOLERANCE
    best_fit = (
        Output(spark, str(tmp_path)).read("cluster_counts").where("is_best").first()
    )
    assert best_fit.silhouette >= 0.4


def test_blockwise_stats_match_pointwise_assignment_including_ties(spark):
    values = np.random.default_rng(0).integers(0, 5, (12_000, 2)).astype(float)
    points = create_local_dataframe(spark, zip(values.tolist()), "point array<double>")
    center_sets = [np.array([[1.0, 2], [3, 2], [99, 99]]), np.array([[2.0, 2], [2, 2]])]
    blocks = kmeans._pack_blocks(points)
    assert blocks.count() < len(values) / 20
    for centers, stats in zip(
        center_sets, kmeans._compute_cluster_stats(blocks, center_sets), strict=True
    ):
        distances = squared_distances(values, centers)
        for cluster_id, center in enumerate(centers):
            in_cluster = distances.argmin(axis=1) == cluster_id
            assert stats.sizes[cluster_id] == in_cluster.sum()
            assert stats.costs[cluster_id] == distances[in_cluster, cluster_id].sum()
            assert (
                stats.means[cluster_id]
                == (values[in_cluster].mean(0) if in_cluster.any() else center)
            ).all()


def test_pruning_distant_clusters_preserves_nearest_distance(monkeypatch):
    rng = np.random.default_rng(0)
    clusters = [
        silhouette._MicroClusters(
            1 + rng.random(99), rng.normal(loc, 1, (99, 4)), rng.random(99)
        )
        for loc in (-1, 1, 4, 9)
    ]
    points = rng.normal(size=(500, 4))
    expected = np.min(
        [micro_clusters.mean_distance(points) for micro_clusters in clusters], axis=0
    )
    original_mean_distance = silhouette._MicroClusters.mean_distance
    pair_counts = []

    def mean_distance_spy(micro_clusters, points):
        pair_counts.append(len(micro_clusters.counts) * len(points))
        return original_mean_distance(micro_clusters, points)

    monkeypatch.setattr(silhouette._MicroClusters, "mean_distance", mean_distance_spy)
    actual = silhouette._nearest_cluster_distance(
        points, list(map(silhouette._NeighborCluster, clusters))
    )
    assert actual == pytest.approx(expected, abs=1e-12)
    assert sum(pair_counts) < 500 * 99 * (len(clusters) - 1)


def test_cluster_count_is_capped_at_distinct_point_count(spark, tmp_path):
    source = write_readings(
        tmp_path / "three", [{"sinr_proxy": x} for x in [1.0] * 9_000 + [2, 3]]
    )
    clusters = jobs.kmeans_five_clusters(spark, source).collect()
    assert [row.readings for row in clusters] == [9_000, 1, 1]
    assert [row.k for row in jobs.select_cluster_count(spark, source).collect()] == [
        2,
        3,
    ]
    source = write_readings(tmp_path / "one", [{}, {}])
    assert {
        row.tower_cluster for row in jobs.cluster_readings(spark, source).collect()
    } == {0}


def test_new_readings_use_scaler_and_centers_fitted_on_history(
    spark, awkward_data, tmp_path
):
    readings = complete_readings(awkward_data).set_index("reading_id")
    is_new = readings.ts.dt.date == readings.ts.dt.date.max()
    history = readings.loc[~is_new, FEATURES]
    scaled = (readings.loc[is_new, FEATURES] - history.mean()) / history.std(ddof=0)
    assignments = jobs.assign_new_readings(spark, awkward_data, str(tmp_path)).collect()
    centers = Clusterer.load(Output(spark, str(tmp_path))).centers
    assert sorted(row.reading_id for row in assignments) == sorted(scaled.index)
    for row in assignments:
        distances = np.linalg.norm(np.array(centers) - row.scaled, axis=1)
        assert row.scaled == pytest.approx(list(scaled.loc[row.reading_id]))
        assert (row.tower_cluster, row.center) == (
            distances.argmin(),
            centers[distances.argmin()],
        )
        assert row.distance == pytest.approx(distances.min())


def test_assignments_are_empty_without_history(spark, tmp_path):
    incomplete = {"ts": datetime(2023, 1, 1), "sinr_proxy": None}
    assert jobs.assign_new_readings(
        spark, write_readings(tmp_path, [incomplete, {}])
    ).isEmpty()


def test_towers_are_clustered_by_feature_means(spark, awkward_data):
    towers = (
        cluster_towers(spark, awkward_data)
        .toPandas()
        .set_index("tower_id")
        .sort_index()
    )
    by_tower = complete_readings(awkward_data).groupby("tower_id")
    assert dict(towers.readings) == dict(by_tower.size())
    assert np.allclose(towers[list(CLUSTERING_MEANS)], by_tower[FEATURES].mean())
    points = standardize(towers[list(CLUSTERING_MEANS)])
    centers = [
        points[towers.tower_cluster == cluster].mean(axis=0) for cluster in range(5)
    ]
    distances = squared_distances(points, centers)
    assert list(distances.argmin(axis=1)) == list(towers.tower_cluster)
    assert distances.min(axis=1).sum() <= 1.1 * reference_kmeans_cost(points, 5)
    assert towers.groupby("tower_cluster").cluster_label.nunique().eq(1).all()
