"""Tower clustering based on per-tower mean measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.ml.clusterer import cluster_label, describe_clusters, fit_clusters
from cellkpi.operators.aggregates import mean_columns
from cellkpi.plans.clusters.readings import FEATURES, DEFAULT_CLUSTER_COUNT
from cellkpi.runtime.workspace import checkpoint
from cellkpi.schemas import CLUSTERING_MEANS, READINGS
from cellkpi.sources.tables import read_table


def cluster_towers(spark: SparkSession, source: str) -> DataFrame:
    """Assign towers to five labelled clusters by their mean measures, weighting towers equally."""
    towers = checkpoint(
        read_table(spark, source, READINGS)
        .dropna(subset=FEATURES)
        .groupBy("tower_id")
        .agg(F.count("*").alias("readings"), *mean_columns(CLUSTERING_MEANS))
    )
    fit = fit_clusters(
        towers, list(CLUSTERING_MEANS), "tower_id", DEFAULT_CLUSTER_COUNT
    )
    assigned = fit.clusterer.assign(towers)
    profiles = describe_clusters(assigned, {name: name for name in CLUSTERING_MEANS})
    return assigned.select(*towers.columns, "tower_cluster", cluster_label(profiles))
