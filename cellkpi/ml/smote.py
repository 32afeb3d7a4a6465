"""Minority class oversampling by neighbour interpolation (SMOTE; Chawla et al., 2002)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.functions.draws import SEED, uniform, uniform_index
from cellkpi.ml.labels import class_sizes, minority_classes
from cellkpi.ml.neighbors import nearest_neighbors
from cellkpi.operators.joins import lookup_join, union_by_name
from cellkpi.operators.ordering import number_rows
from cellkpi.runtime.partitions import choose_task_count
from cellkpi.runtime.workspace import checkpoint

SAMPLES_PER_TASK = (25_000, 2_000_000)


def smote(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    id_col: str,
    num_neighbors: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Drop rows with missing features and add synthetic rows until the classes are balanced.

    Each synthetic row is interpolated at a random fraction ``gap`` between a random row of its
    class (``base_id``) and one of that row's nearest neighbours (``neighbor_id``). In a single-row
    class, the row is its own neighbour.
    """
    complete_df = df.select(id_col, label_col, *features).dropna(subset=list(features))
    original_df = complete_df.select(
        label_col,
        F.lit(False).alias("is_synthetic"),
        F.col(id_col).alias("base_id"),
        F.lit(None).cast("long").alias("neighbor_id"),
        F.lit(None).cast("double").alias("gap"),
        *features,
    )
    class_counts = class_sizes(complete_df, label_col)
    minority_labels = minority_classes(class_counts)
    if not minority_labels:
        return original_df

    minority_df = complete_df.filter(F.col(label_col).isin(minority_labels))
    singleton_df = minority_df.filter(
        F.col(label_col).isin(
            [label for label in minority_labels if class_counts[label] == 1]
        )
    )
    neighbors_df = nearest_neighbors(
        minority_df, features, label_col, id_col, num_neighbors
    )
    pairs = union_by_name(
        [neighbors_df, singleton_df.withColumn("neighbor_id", F.col(id_col))]
    )
    pairs = checkpoint(
        pairs.select(label_col, F.col(id_col).alias("base_id"), "neighbor_id")
    )
    segments = number_rows(pairs, pairs.columns, "segment")
    # Only the neighbour join can be skewed: a row is the base of just a few segments, but can be
    # the neighbour of all its duplicates.
    for endpoint, spread_by in (("neighbor", "segment"), ("base", None)):
        endpoint_df = minority_df.select(
            F.col(id_col).alias(f"{endpoint}_id"), F.array(*features).alias(endpoint)
        )
        segments = lookup_join(segments, endpoint_df, [f"{endpoint}_id"], spread_by)

    base, neighbor = F.col("base"), F.col("neighbor")
    interpolated = {
        name: base[index] + F.col("gap") * (neighbor[index] - base[index])
        for index, name in enumerate(features)
    }
    samples = _generate_samples(df.sparkSession, class_counts, num_neighbors, seed)
    synthetic_df = lookup_join(
        samples, checkpoint(segments), ["segment"], spread_by="id"
    )
    synthetic_df = synthetic_df.withColumns(
        {"is_synthetic": F.lit(True), **interpolated}
    )
    return original_df.unionByName(synthetic_df.select(*original_df.columns))


def _generate_samples(
    spark: SparkSession, class_counts: Mapping[str, int], num_neighbors: int, seed: int
) -> DataFrame:
    """Sample a same-class ``segment`` and a ``gap`` for each synthetic row a minority class needs.

    Generating samples from a range keeps partitions balanced, however few rows the class has.
    """
    sample_dfs, first_segment = [], 1
    for label in minority_classes(class_counts):
        num_samples = max(class_counts.values()) - class_counts[label]
        num_segments = class_counts[label] * max(
            1, min(num_neighbors, class_counts[label] - 1)
        )
        sample_ids = spark.range(
            0, num_samples, 1, choose_task_count(spark, num_samples, SAMPLES_PER_TASK)
        )
        random_columns = {
            "segment": first_segment
            + uniform_index("id", num_segments, f"segment:{label}", seed),
            "gap": uniform("id", f"gap:{label}", seed),
        }
        sample_dfs.append(sample_ids.withColumns(random_columns))
        first_segment += num_segments
    return union_by_name(sample_dfs)
