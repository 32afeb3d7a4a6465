"""End-to-end refresh pipelines that resume from the first incomplete stage after an interruption."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.ml.boosting import BoostingConfig
from cellkpi.ml.forecaster import TrainingConfig
from cellkpi.ml.shapley import ALL_CAUSES
from cellkpi.operators import reports
from cellkpi.operators.joins import union_by_name
from cellkpi.plans.causes.training import (
    explain_trained_classifier,
    train_cause_classifier,
)
from cellkpi.plans.clusters.readings import cluster_readings
from cellkpi.plans.forecast.training import train_drop_forecaster
from cellkpi.plans.star.build import build_star_schema
from cellkpi.plans.star.warehouse import load_warehouse
from cellkpi.runtime import folders
from cellkpi.runtime.workspace import Output
from cellkpi.schemas import DATES, ENVIRONMENTS, OPERATORS, RAW_SOURCES, READINGS
from cellkpi.sources.tables import fingerprint_tables
from cellkpi.sources.warehouse import get_configured_warehouse, register_star_views

PROGRESS_FILE = "_progress"

log = logging.getLogger("cellkpi")


def refresh_raw_to_reports(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the star schema, load the warehouse and write the seven network reports.

    Writes to ``star``, ``warehouse`` and ``reports``. Returns the refreshed environment report.
    """
    output = Output.of(spark, target, "report_refresh")
    star_path = output.path("star")
    reports_output = output.below("reports")
    warehouse = get_configured_warehouse(output.below("warehouse"))
    stages = {
        "star": lambda: build_star_schema(spark, source, star_path),
        "warehouse": lambda: load_warehouse(spark, star_path, warehouse=warehouse),
        "reports": lambda: reports_output.reports(
            **_build_network_reports(register_star_views(warehouse))
        ),
    }
    fingerprint = fingerprint_tables(spark, source, *RAW_SOURCES)
    run_stages(output, f"{fingerprint} into {warehouse.location}", stages)
    return reports_output.read("environment_quality").orderBy(
        F.asc_nulls_last("avg_rsrp")
    )


def refresh_raw_to_models(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    boosting: BoostingConfig = BoostingConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Build the star schema, then run the classifier, clustering, SHAP and forecaster stages.

    Writes to ``star``, ``classifier``, ``clusters`` and ``forecaster``. Returns the key metrics
    of all stages with columns ``stage``, ``metric`` and ``value``.
    """
    output = Output.of(spark, target, "model_refresh")
    star_path, classifier_path, clusters_path, forecaster_path = map(
        output.path, ("star", "classifier", "clusters", "forecaster")
    )
    stages = {
        "star": lambda: build_star_schema(spark, source, star_path),
        "classifier": lambda: train_cause_classifier(
            spark, star_path, classifier_path, boosting
        ),
        "clusters": lambda: cluster_readings(spark, star_path, clusters_path),
        "explanation": lambda: explain_trained_classifier(
            spark, star_path, classifier_path
        ),
        "forecaster": lambda: train_drop_forecaster(
            spark, star_path, forecaster_path, training
        ),
    }
    fingerprint = fingerprint_tables(spark, source, *RAW_SOURCES)
    run_stages(output, f"{fingerprint} with {boosting} and {training}", stages)
    return _build_stage_metrics(output)


def run_stages(
    output: Output, fingerprint: str, stages: Mapping[str, Callable[[], object]]
) -> None:
    """Run the stages in order, resuming at the first one not completed for this ``fingerprint``.

    A progress file in the output directory holds the input fingerprint, followed by one line per
    completed stage. Stages overwrite their output, so an interrupted stage is safe to rerun.
    """
    progress_path = output.path(PROGRESS_FILE)
    saved_progress = folders.read_text_file(output.spark, progress_path).splitlines()
    progress = [fingerprint]
    for name, run_stage in stages.items():
        if saved_progress[: len(progress) + 1] == [*progress, name]:
            log.info("stage %s is already finished", name)
        else:
            log.info("running stage %s", name)
            folders.write_text_file(output.spark, progress_path, "\n".join(progress))
            run_stage()
            folders.write_text_file(
                output.spark, progress_path, "\n".join([*progress, name])
            )
        progress.append(name)


def _build_network_reports(star: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    readings = star[READINGS.name]
    operators = star[OPERATORS.name]
    return {
        "worst_towers": reports.worst_towers(readings),
        "operator_cause_mix": reports.operator_cause_mix(readings, operators),
        "handover_vs_cause": reports.handover_vs_cause(readings),
        "most_congested_readings": reports.get_most_congested(readings),
        "environment_quality": reports.environment_quality(
            readings, star[ENVIRONMENTS.name]
        ),
        "weekday_trend": reports.weekday_trend(readings, star[DATES.name]),
        "circle_hotspots": reports.circle_hotspots(readings, operators),
    }


def _build_stage_metrics(output: Output) -> DataFrame:
    def unpivot_metrics(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "metric", "value")

    table_sizes = output.read("star/table_sizes")
    scores = output.read("classifier/test_report")
    score_name = F.when(F.col("row_name") == "accuracy", "test accuracy").otherwise(
        F.format_string("test F1, %s", "row_name")
    )
    best_clustering = output.read("clusters/cluster_counts").filter("is_best")
    shap = output.read("classifier/shap_summary").filter(F.col("cause") == ALL_CAUSES)
    metrics_by_stage = {
        "star": table_sizes.select(
            F.format_string("rows in %s", "table_name"), "row_count"
        ),
        "classifier": scores.select(score_name, "f1_score"),
        "clusters": unpivot_metrics(
            best_clustering.select("k", "silhouette", "readings")
        ),
        "explanation": shap.select(
            F.format_string("mean |SHAP|, %s", "feature"), "mean_abs_shap"
        ),
        "forecaster": unpivot_metrics(output.read("forecaster/test_errors")),
    }
    return union_by_name(
        df.toDF("metric", "value").select(
            F.lit(stage).alias("stage"), "metric", F.col("value").cast("double")
        )
        for stage, df in metrics_by_stage.items()
    )
