"""Behavioural clustering of readings or towers: fitting, selecting k, persistence and labelling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellkpi.functions.draws import SEED
from cellkpi.functions.literals import constant, texts
from cellkpi.functions.rules import health_label
from cellkpi.ml.kmeans import (
    Clustering,
    fit_kmeans,
    refine,
    with_nearest,
    with_nearest_of_each,
)
from cellkpi.ml.labels import MAX_CLASSES, class_index, class_sizes
from cellkpi.ml.scaling import Scaler
from cellkpi.ml.silhouette import compute_silhouette_scores
from cellkpi.operators.aggregates import mean_columns
from cellkpi.runtime.local import collect_bounded, create_local_dataframe
from cellkpi.runtime.partitions import cached, ensure_parallelism
from cellkpi.runtime.workspace import Output

_MODEL_SCHEMA = (
    "features array<string>, means array<double>, deviations array<double>, "
    "centers array<array<double>>"
)

# Centre shifts below this are floating-point rounding error: no assignment has changed.
_CONVERGENCE_TOLERANCE = 1e-26


@dataclass(frozen=True)
class Clusterer:
    """A feature scaler and the cluster centres in scaled feature space."""

    scaler: Scaler
    centers: list[list[float]]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``scaled`` features and the nearest ``tower_cluster``, ``center`` and ``distance``.

        The last three are null if the row has a missing feature or the model has no centres.
        """
        centers = self.centers or [[np.nan] * len(self.scaler.features)]
        points_df = df.withColumn("point", F.array(*self.scaler.scores()))
        assignment_exprs = {
            "tower_cluster": F.col("cluster"),
            "center": F.get(constant(self.centers, "array<array<double>>"), "cluster"),
            "distance": F.sqrt("squared_distance"),
        }
        is_assigned = ~F.isnan("squared_distance")
        return with_nearest(points_df, centers).select(
            *df.columns,
            F.col("point").alias("scaled"),
            *[
                F.when(is_assigned, expr).alias(name)
                for name, expr in assignment_exprs.items()
            ],
        )

    def save(self, output: Output, name: str = "clusterer") -> None:
        """Save the scaler and centres as a single-row table."""
        row = (
            self.scaler.features,
            self.scaler.means,
            self.scaler.deviations,
            self.centers,
        )
        output.table(name, create_local_dataframe(output.spark, [row], _MODEL_SCHEMA))

    @classmethod
    def load(cls, output: Output, name: str = "clusterer") -> "Clusterer":
        """Load a model written by ``save``."""
        *scaler_params, centers = output.read(name).first()
        return cls(Scaler(*map(tuple, scaler_params)), centers)


class Fit(NamedTuple):
    """A fitted clusterer with per-cluster sizes and costs, and an optional silhouette score."""

    clusterer: Clusterer
    sizes: list[int]
    costs: list[float]
    silhouette: float | None = None

    @classmethod
    def of(
        cls, scaler: Scaler, result: Clustering, silhouette: float | None = None
    ) -> "Fit":
        """Build a fit from a k-means result and the scaler applied to its input."""
        clusterer = Clusterer(scaler, result.centers.tolist())
        return cls(clusterer, result.sizes.tolist(), result.costs.tolist(), silhouette)


def standardized(
    df: DataFrame, features: Sequence[str], id_col: str
) -> tuple[Scaler, DataFrame]:
    """Fit a scaler on the rows with no missing features.

    Returns the scaler and those rows with ``id`` and standardised ``point`` columns added.
    """
    complete_df = df.dropna(subset=list(features))
    scaler = Scaler.fit(complete_df, features)
    return scaler, complete_df.withColumns(
        {"id": F.col(id_col), "point": F.array(*scaler.scores())}
    )


def fit_clusters(
    df: DataFrame,
    features: Sequence[str],
    id_col: str,
    k: int,
    n_init: int = 10,
    seed: int = SEED,
) -> Fit:
    """Return the lowest-cost k-means fit on standardised features. Empty input gives no centres."""
    scaler, points_df = standardized(df, features, id_col)
    with cached(ensure_parallelism(points_df.select("id", "point"))) as points_df:
        results = fit_kmeans(points_df, len(features), [k], n_init, seed)
    return Fit.of(scaler, results[0]) if results else Fit(Clusterer(scaler, []), [], [])


def compare_cluster_counts(
    df: DataFrame,
    features: Sequence[str],
    id_col: str,
    k_values: Sequence[int] = range(2, 7),
    n_init: int = 10,
    seed: int = SEED,
) -> list[Fit]:
    """Return a fit for each k, sorted by descending silhouette score with smaller k first on ties.

    Identical rows give a single fit with one cluster; empty input gives a single fit with no centres.
    """
    scaler, points_df = standardized(df, features, id_col)
    with cached(ensure_parallelism(points_df.select("id", "point"))) as points_df:
        results = fit_kmeans(points_df, len(features), k_values, n_init, seed)
        if not results:
            return [Fit(Clusterer(scaler, []), [], [])]
        assigned_df = with_nearest_of_each(
            points_df, [clustering.centers for clustering in results]
        )
        overall_df = compute_silhouette_scores(
            assigned_df, len(features), len(results)
        ).filter(F.isnull("cluster"))
        scores = dict(overall_df.select("fit", "silhouette").collect())
    fits = [
        Fit.of(scaler, clustering, scores[index])
        for index, clustering in enumerate(results)
    ]
    return sorted(fits, key=lambda fit: -(fit.silhouette or 0))


def label_silhouettes(
    df: DataFrame, features: Sequence[str], label_col: str, id_col: str
) -> DataFrame:
    """Return ``readings`` and mean ``silhouette`` per class, plus an overall row with a null label."""
    _, points_df = standardized(df, features, id_col)
    classes = list(class_sizes(points_df, label_col))
    assignment_exprs = {"fit": F.lit(0), "cluster": class_index(label_col, classes)}
    assigned_df = ensure_parallelism(
        points_df.select("id", "point", label_col)
    ).withColumns(assignment_exprs)
    class_name = F.get(texts(classes), "cluster").alias(label_col)
    return compute_silhouette_scores(assigned_df, len(features)).select(
        class_name, "readings", "silhouette"
    )


def refine_labels(
    df: DataFrame,
    mean_features: Mapping[str, str],
    label_col: str,
    id_col: str,
    iterations: int = 20,
) -> DataFrame:
    """Run k-means initialised from the class means and summarise the resulting clusters.

    ``mean_features`` maps output column names to features. Each ``start_label`` row has its cluster
    size (``readings``), the count with that label (``own_readings``) and the unscaled feature means.
    """
    _, points_df = standardized(df, list(mean_features.values()), id_col)
    center = F.array(*[F.avg(F.col("point")[dim]) for dim in range(len(mean_features))])
    class_centers = collect_bounded(
        points_df.groupBy(label_col).agg(center), MAX_CLASSES, "classes"
    )
    center_by_label = dict(sorted(class_centers))
    with cached(ensure_parallelism(points_df.select("point"))) as vectors_df:
        initial_centers = np.array(
            list(center_by_label.values()) or [[0.0] * len(mean_features)]
        )
        (refined,) = refine(
            vectors_df, [initial_centers], iterations, _CONVERGENCE_TOLERANCE
        )
    counts = {
        "readings": F.count("*"),
        "own_readings": F.count_if(
            class_index(label_col, list(center_by_label)) == F.col("cluster")
        ),
    }
    clusters_df = (
        with_nearest(points_df, refined.centers)
        .groupBy("cluster")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            *mean_columns(mean_features),
        )
    )
    labels_df = create_local_dataframe(
        df.sparkSession, enumerate(center_by_label), "cluster long, start_label string"
    )
    return (
        labels_df.join(clusters_df, "cluster", "left")
        .fillna(0, list(counts))
        .drop("cluster")
    )


def describe_clusters(
    assigned_df: DataFrame, mean_features: Mapping[str, str]
) -> DataFrame:
    """Return the size, feature means and ``cluster_label`` of each cluster.

    ``mean_features`` maps output column names to RSRP, SINR, load and handovers, in that order.
    """
    return (
        assigned_df.dropna(subset=list(mean_features.values()))
        .groupBy("tower_cluster")
        .agg(F.count("*").alias("readings"), *mean_columns(mean_features))
        .withColumn("cluster_label", health_label(*map(F.col, mean_features)))
    )


def cluster_label(profiles_df: DataFrame) -> Column:
    """Return a column that maps ``tower_cluster`` to its label from ``describe_clusters``."""
    labels_df = profiles_df.select("tower_cluster", "cluster_label")
    labels = dict(collect_bounded(labels_df, MAX_CLASSES, "clusters"))
    label_lookup = [
        labels.get(cluster_id) for cluster_id in range(max(labels, default=0) + 1)
    ]
    return F.get(texts(label_lookup), "tower_cluster").alias("cluster_label")
