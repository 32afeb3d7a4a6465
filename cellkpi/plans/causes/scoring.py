"""Scoring and explainability jobs for the ``cause_model`` classifier stored with the readings."""

from pyspark.sql import DataFrame, SparkSession

from cellkpi.ml import metrics, shapley, trees
from cellkpi.runtime.partitions import ensure_parallelism
from cellkpi.schemas import CAUSE_COLUMN, CAUSE_MODEL, MEASURES, READINGS
from cellkpi.sources.tables import read_table, read_tables


def predict_causes(spark: SparkSession, source: str) -> DataFrame:
    """Predict each reading's most likely cause, with its margin and probability."""
    model, readings = _load_model_and_readings(spark, source, "reading_id")
    return trees.predict_cause(model, readings).drop(*MEASURES)


def classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the classifier against the stored labels: precision, recall, F1 and accuracy."""
    predictions = trees.predict_cause(
        *_load_model_and_readings(spark, source, CAUSE_COLUMN)
    )
    return metrics.classification_report(predictions, CAUSE_COLUMN, "predicted_cause")


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Count the readings for each pair of actual and predicted cause."""
    predictions = trees.predict_cause(
        *_load_model_and_readings(spark, source, CAUSE_COLUMN)
    )
    labelled = predictions.withColumnRenamed(CAUSE_COLUMN, "actual_cause")
    return metrics.confusion_matrix(labelled, "actual_cause", "predicted_cause")


def feature_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank the classifier's features by mean split gain."""
    return trees.compute_feature_importance(read_table(spark, source, CAUSE_MODEL))


def shap_values(spark: SparkSession, source: str) -> DataFrame:
    """Compute the seven features' SHAP contributions to each reading's margin for each cause."""
    model, readings = _load_model_and_readings(spark, source, "reading_id")
    return shapley.shap_values(model, readings, keep=["reading_id"])


def shap_summary(spark: SparkSession, source: str) -> DataFrame:
    """Rank the features by SHAP importance, per cause and overall."""
    attributions = shapley.shap_values(
        *_load_model_and_readings(spark, source), keep=[]
    )
    return shapley.shap_summary(attributions, MEASURES).drop("readings")


def shap_dependence(spark: SparkSession, source: str) -> DataFrame:
    """Show how each feature's SHAP contribution to each cause varies with the feature's value."""
    return shapley.shap_dependence(*_load_model_and_readings(spark, source))


def tower_cause_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Return each tower's most frequently predicted cause and its top contributing feature."""
    model, readings = _load_model_and_readings(spark, source, "tower_id")
    return shapley.main_cause_and_feature(model, readings, "tower_id")


def _load_model_and_readings(
    spark: SparkSession, source: str, *extra_cols: str
) -> tuple[trees.TreeEnsemble, DataFrame]:
    model, readings = read_tables(spark, source, CAUSE_MODEL, READINGS)
    return trees.TreeEnsemble.load(model), ensure_parallelism(
        readings.select(*extra_cols, *MEASURES)
    )
