"""Jobs that cluster individual readings by signal, SINR, load and handover rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.ml.clusterer import (
    Clusterer,
    Fit,
    cluster_label,
    compare_cluster_counts,
    describe_clusters,
    fit_clusters,
    label_silhouettes,
    refine_labels,
    standardized,
)
from cellkpi.runtime.local import create_local_dataframe
from cellkpi.runtime.workspace import Output
from cellkpi.schemas import (
    CLUSTERING_MEASURES,
    CLUSTERING_MEANS,
    CAUSE_COLUMN,
    READINGS,
)
from cellkpi.sources.tables import read_table

FEATURES = list(CLUSTERING_MEASURES)
DEFAULT_CLUSTER_COUNT = 5


def standardize_features(spark: SparkSession, source: str) -> DataFrame:
    """Scale the four features to zero mean and unit variance, skipping incomplete readings."""
    scaler, points = standardized(
        read_table(spark, source, READINGS), FEATURES, "reading_id"
    )
    z_score_cols = [f"z_{short_name}" for short_name in CLUSTERING_MEASURES.values()]
    return points.select("reading_id", *scaler.scores()).toDF(
        "reading_id", *z_score_cols
    )


def kmeans_five_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Fit k-means with k=5 and return each cluster's standardized center, size and cost."""
    readings = read_table(spark, source, READINGS)
    fit = fit_clusters(readings, FEATURES, "reading_id", DEFAULT_CLUSTER_COUNT)
    return create_local_dataframe(
        spark,
        zip(range(DEFAULT_CLUSTER_COUNT), fit.clusterer.centers, fit.sizes, fit.costs),
        "tower_cluster long, center array<double>, readings long, cluster_cost double",
    )


def kmeans_from_causes(spark: SparkSession, source: str) -> DataFrame:
    """Run k-means initialized from the cause labels to check how well they match the clusters."""
    readings = read_table(spark, source, READINGS)
    renames = {"start_label": "start_cause", "own_readings": "same_cause_readings"}
    return refine_labels(
        readings, CLUSTERING_MEANS, CAUSE_COLUMN, "reading_id"
    ).withColumnsRenamed(renames)


def silhouette_by_cause(spark: SparkSession, source: str) -> DataFrame:
    """Compute silhouette scores on the clustering features, per cause and overall (``all``)."""
    readings = read_table(spark, source, READINGS)
    scores = label_silhouettes(readings, FEATURES, CAUSE_COLUMN, "reading_id")
    return scores.withColumnRenamed(CAUSE_COLUMN, "cause").fillna({"cause": "all"})


def select_cluster_count(spark: SparkSession, source: str) -> DataFrame:
    """Compare k from 2 to 6 by silhouette score and flag the best."""
    return _build_fit_comparison(
        spark, _rank_cluster_fits(read_table(spark, source, READINGS))
    )


def cluster_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Return the size, mean measures and label of each cluster from ``cluster_readings``."""
    readings = read_table(spark, source, READINGS)
    best_model = _rank_cluster_fits(readings)[0].clusterer
    return describe_clusters(best_model.assign(readings), CLUSTERING_MEANS)


def cluster_readings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign each reading a cluster and cluster label, using the best-scoring k.

    Writes the fact table with ``tower_cluster`` added, and saves the scaler and centers as
    ``clusterer``. Also reports the silhouette score for each k and the profile of each cluster.
    """
    output = Output.of(spark, target, "clusters")
    readings = read_table(spark, source, READINGS)
    fits = _rank_cluster_fits(readings)
    best_model = fits[0].clusterer
    best_model.save(output)
    assigned = best_model.assign(readings).select(*readings.columns, "tower_cluster")
    clustered = output.table(f"{READINGS.name}_clustered", assigned)
    output.report("cluster_counts", _build_fit_comparison(spark, fits))
    profiles = output.report(
        "cluster_profiles", describe_clusters(clustered, CLUSTERING_MEANS)
    )
    return clustered.select(
        "reading_id",
        "tower_id",
        F.isnotnull("tower_cluster").alias("is_clustered"),
        "tower_cluster",
        cluster_label(profiles),
    )


def assign_new_readings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign the latest day's readings to five clusters fitted on the preceding days.

    The scaler and centers are saved as ``clusterer`` and reloaded before they are applied.
    """
    output = Output.of(spark, target, "clusters")
    readings = read_table(spark, source, READINGS).dropna(subset=FEATURES)
    reading_date = F.to_date("ts")
    is_latest_day = reading_date == F.lit(readings.agg(F.max(reading_date)).first()[0])
    history = readings.filter(~is_latest_day)
    fit_clusters(history, FEATURES, "reading_id", DEFAULT_CLUSTER_COUNT).clusterer.save(
        output
    )
    model = Clusterer.load(output)
    assigned = model.assign(readings.filter(is_latest_day & F.lit(bool(model.centers))))
    return assigned.select(
        "reading_id", "scaled", "tower_cluster", "center", "distance"
    )


def _rank_cluster_fits(readings: DataFrame) -> list[Fit]:
    return compare_cluster_counts(readings, FEATURES, "reading_id")


def _build_fit_comparison(spark: SparkSession, fits: Sequence[Fit]) -> DataFrame:
    rows = [
        (len(sizes), sum(sizes), clusterer.centers, sum(costs), silhouette, rank == 0)
        for rank, (clusterer, sizes, costs, silhouette) in enumerate(fits)
        if len(sizes) > 1
    ]
    return create_local_dataframe(
        spark,
        sorted(rows),
        "k long, readings long, centers array<array<double>>, total_cost double, "
        "silhouette double, is_best boolean",
    )
