"""Training data preparation for the classifier, with each step exposed as a standalone job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.ml import labels
from cellkpi.ml.neighbors import nearest_neighbors
from cellkpi.ml.smote import smote
from cellkpi.schemas import CAUSE_COLUMN, MEASURES, READINGS
from cellkpi.sources.tables import read_table

# Cells beyond half of a reading's search radius rarely contain one of its nearest neighbors.
APPROX_SEARCH_FACTOR = 0.5


def encode_training_rows(spark: SparkSession, source: str) -> DataFrame:
    """Assemble each reading's seven measures into a feature array and label-encode its cause."""
    readings = read_table(spark, source, READINGS)
    assembled = readings.select(
        "reading_id", F.array(*MEASURES).alias("features"), CAUSE_COLUMN
    )
    return labels.encode_labels(assembled, CAUSE_COLUMN)


def stratified_split(spark: SparkSession, source: str) -> DataFrame:
    """Hold out a random 20% of the readings, stratified by cause with exact per-class counts."""
    readings = read_table(spark, source, READINGS).select("reading_id", CAUSE_COLUMN)
    return labels.stratified_split(readings, CAUSE_COLUMN, "reading_id")


def same_cause_neighbors(spark: SparkSession, source: str) -> DataFrame:
    """Find the three exact nearest neighbors with the same cause for each minority-class reading."""
    complete_readings = _read_complete_readings(spark, source)
    minority_causes = labels.minority_classes(
        labels.class_sizes(complete_readings, CAUSE_COLUMN)
    )
    minority_readings = complete_readings.filter(
        F.col(CAUSE_COLUMN).isin(minority_causes)
    )
    return nearest_neighbors(minority_readings, MEASURES, CAUSE_COLUMN, "reading_id")


def approx_cause_neighbors(spark: SparkSession, source: str) -> DataFrame:
    """Find each reading's three approximate nearest same-cause neighbors, with high recall."""
    complete_readings = _read_complete_readings(spark, source)
    return nearest_neighbors(
        complete_readings,
        MEASURES,
        CAUSE_COLUMN,
        "reading_id",
        thoroughness=APPROX_SEARCH_FACTOR,
    )


def oversample_causes(spark: SparkSession, source: str) -> DataFrame:
    """Balance the causes with SMOTE, interpolating new readings between same-cause neighbors."""
    return smote(
        read_table(spark, source, READINGS), MEASURES, CAUSE_COLUMN, "reading_id"
    )


def _read_complete_readings(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, READINGS).dropna(subset=list(MEASURES))
