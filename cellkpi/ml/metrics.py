"""Evaluation metrics, each computed in a single pass over the predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_matrix(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Count ``readings`` for every (actual, predicted) pair of observed classes, including zeros."""
    counts_df = (
        df.groupBy(actual, predicted)
        .count()
        .withColumn("pair", F.array(actual, predicted))
    )
    matrix_df = counts_df.agg(
        F.array_distinct(F.flatten(F.collect_list("pair"))).alias("classes"),
        F.map_from_entries(F.collect_list(F.struct("pair", "count"))).alias("cells"),
    )
    classes = F.explode(F.sort_array("classes"))
    pair_count = F.zeroifnull(F.try_element_at("cells", F.array(actual, predicted)))
    pairs_df = matrix_df.withColumn(actual, classes).withColumn(predicted, classes)
    return pairs_df.select(actual, predicted, pair_count.alias("readings"))


def classification_report(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, macro/weighted averages and accuracy."""

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.zeroifnull(F.try_divide(numerator, denominator))

    def build_row(name: Column, weight: Column, values: Column) -> Column:
        return F.struct(
            name.alias("row_name"), weight.alias("weight"), values.alias("values")
        )

    is_actual = F.col(actual) == F.col("name")
    is_predicted = F.col(predicted) == F.col("name")
    tp = count_where(is_actual & is_predicted)
    support = count_where(is_actual)
    num_pred = count_where(is_predicted)
    scores = F.array(
        safe_divide(tp, num_pred),
        safe_divide(tp, support),
        safe_divide(2 * tp, support + num_pred),
    )
    per_class_df = (
        df.groupBy(actual, predicted)
        .count()
        .withColumn(
            "name", F.explode_outer(F.array_distinct(F.array(actual, predicted)))
        )
        .groupBy("name")
        .agg(scores.alias("scores"), support.alias("support"))
    )
    # Every report row is a weighted mean over classes. Accuracy is the recall weighted by support.
    unit_weight = F.lit(1).cast("long")
    class_support = F.col("support")
    class_scores = F.col("scores")
    report_rows = F.array(
        build_row(F.col("name"), unit_weight, class_scores),
        build_row(F.lit("accuracy"), class_support, F.array_repeat(class_scores[1], 3)),
        build_row(F.lit("macro avg"), unit_weight, class_scores),
        build_row(F.lit("weighted avg"), class_support, class_scores),
    )
    weighted_means = [
        safe_divide(
            F.sum(F.col("weight") * F.col("values")[index]), F.sum("weight")
        ).alias(name)
        for index, name in enumerate(("precision_score", "recall_score", "f1_score"))
    ]
    grouped = per_class_df.select("support", F.inline(report_rows)).groupBy("row_name")
    return grouped.agg(*weighted_means, F.sum("support").alias("support"))


def forecast_errors(actual: str, predicted: str) -> list[Column]:
    """Return aggregate expressions for the forecast count, MSE and MAE."""
    error = F.col(predicted) - F.col(actual)
    return [
        F.count("*").alias("test_windows"),
        F.avg(error * error).alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
    ]
