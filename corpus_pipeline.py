"""Five-stage pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from cellkpi.llm import stages

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_dedup", stages.remove_near_duplicates),
    ("decontamination", stages.remove_benchmark_leaks),
    ("secret_scan", stages.mask_secrets),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Clean and pack the documents in ``sf_dir``, writing each stage to ``target`` if given."""
    return stages.run_stages(spark, sf_dir, STAGES, target)
