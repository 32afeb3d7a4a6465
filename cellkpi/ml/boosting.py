"""Training one-vs-rest gradient-boosted trees with MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellkpi.functions.draws import SEED
from cellkpi.functions.literals import constant, texts
from cellkpi.ml.labels import class_index, class_sizes
from cellkpi.operators.joins import union_by_name
from cellkpi.runtime.concurrency import map_concurrently
from cellkpi.runtime.workspace import Output, checkpoint, scratch

ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class BoostingConfig:
    """Classifier hyperparameters. Each iteration adds one tree per class.

    Every level of every tree requires a pass over the training data, so each class is downsampled
    to at most an equal share of ``max_training_rows``. This also caps the size of the balanced set.
    """

    depth: int = 5
    learning_rate: float = 0.1
    iterations: int = 200
    bins: int = 128
    seed: int = SEED
    max_training_rows: int = 100_000


def train_classifier(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    config: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Fit on rows without null features. Returns the table that ``TreeEnsemble.load`` reads."""
    spark = df.sparkSession
    class_counts = class_sizes(df, label_col)
    classes = list(class_counts)
    if not classes:
        raise ValueError("There are no complete rows to train on.")
    # MLlib samples bin edges per partition, so partitioning and order must depend only on the data.
    partitioned_df = df.repartition(
        math.ceil(sum(class_counts.values()) / ROWS_PER_TASK), *features
    )
    training_df = checkpoint(
        VectorAssembler(inputCols=list(features), outputCol="features")
        .transform(partitioned_df.sortWithinPartitions(*features, label_col))
        .select(
            "features", class_index(label_col, classes).cast("double").alias("label")
        )
    )
    booster = GBTClassifier(
        maxDepth=config.depth,
        stepSize=config.learning_rate,
        maxIter=config.iterations,
        maxBins=config.bins,
        seed=config.seed,
    )
    models = (
        OneVsRest(classifier=booster, parallelism=len(classes)).fit(training_df).models
    )
    scratch_output = scratch(spark)

    def export_class_trees(index: int) -> DataFrame:
        return export_tree_table(
            models[index], features, scratch_output.below(str(index))
        ).select(
            (F.col("treeID").cast("long") * len(classes) + index).alias("tree_id"),
            F.lit(classes[index]).alias("cause"),
            "nodes",
        )

    return union_by_name(
        map_concurrently(spark, export_class_trees, range(len(classes)))
    )


def export_tree_table(
    model: GBTClassificationModel, features: Sequence[str], output: Output
) -> DataFrame:
    """Save an MLlib ensemble and convert its node table to ``treeID`` and ``nodes`` columns."""
    tree_weight = F.get(constant(list(model.treeWeights), "array<double>"), "treeID")

    @F.arrow_udf("double")
    def next_float_up(values: pa.Array) -> pa.Array:
        return pa.array(np.nextafter(values.to_numpy(zero_copy_only=False), np.inf))

    def convert_node(node: Column) -> Column:
        cover = [
            F.get("stored", node[side])["rawCount"]
            for side in ("leftChild", "rightChild")
        ]
        split_fields = {
            "feature": F.get(texts(features), node["split"]["featureIndex"]),
            "threshold": node["threshold"],
            "left_node": node["leftChild"],
            "right_node": node["rightChild"],
            "null_goes_left": cover[0] >= cover[1],
            "gain": node["gain"] * node["rawCount"],
        }
        is_split = node["leftChild"] >= 0
        return F.struct(
            *[
                F.when(is_split, value).alias(field)
                for field, value in split_fields.items()
            ],
            node["rawCount"].cast("double").alias("cover"),
            F.when(~is_split, tree_weight * node["prediction"]).alias("leaf_value"),
        )

    model.save(output.folder)
    # MLlib routes values equal to the threshold left and our trees route them right, so shift it up.
    threshold = next_float_up(F.get("nodeData.split.leftCategoriesOrThreshold", 0))
    return (
        output.read("data")
        .select(
            "treeID", F.col("nodeData").withField("threshold", threshold).alias("node")
        )
        .groupBy("treeID")
        .agg(F.sort_array(F.collect_list("node")).alias("stored"))
        .select("treeID", F.transform("stored", convert_node).alias("nodes"))
    )
