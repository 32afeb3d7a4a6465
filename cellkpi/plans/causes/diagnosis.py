"""Root-cause prediction for new raw calls, using a classifier trained on warehouse data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.ml.trees import load_classifier, predict_cause
from cellkpi.plans.causes.training import CLASSIFIERS, train_cause_classifier
from cellkpi.plans.star.build import build_star_schema
from cellkpi.runtime.workspace import Output
from cellkpi.schemas import CAUSE_COLUMN, MEASURES


def diagnose_new_calls(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Transform raw calls into readings and return their predicted and rule-based causes.

    ``model`` is a training run directory. An existing classifier there is only read. If there is
    none, one is first trained there on the source's stored readings, never on the new calls. The
    new star schema is written to ``star`` under the target, and the result to ``diagnoses``.
    """
    classifier = load_classifier(
        CLASSIFIERS.trained(spark, source, model, train_cause_classifier)
    )
    output = Output.of(spark, target, "diagnoses")
    fact = build_star_schema(spark, source, output.path("star"))
    readings = fact.select(
        "reading_id", *MEASURES, F.col(CAUSE_COLUMN).alias("rule_cause")
    )
    diagnoses = predict_cause(classifier, readings).drop("margin", "probability")
    return output.table("diagnoses", diagnoses)
