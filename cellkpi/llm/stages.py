"""Pipeline stages that turn raw documents into training sequences, and a sequential runner.

Each stage takes the Spark session, the previous stage's output and the source directory, which
contains the labelled documents and the benchmark. Cleaning stages preserve all input columns,
including extra ones, and every stage accepts an empty DataFrame.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.llm.decontamination import drop_contaminated
from cellkpi.llm.jobs import (
    pack_with_token_ids,
    read_corpus_table,
    read_documents,
    read_training_labels,
)
from cellkpi.llm.secret_scan import MASK, redact_secrets
from cellkpi.llm.simhash import drop_near_duplicates
from cellkpi.llm.toxicity import drop_toxic, fit_toxicity
from cellkpi.runtime import folders
from cellkpi.runtime.partitions import ensure_parallelism
from cellkpi.runtime.workspace import Output, scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are kept."""
    model = fit_toxicity(
        read_documents(spark, source), read_training_labels(spark, source)
    )
    return drop_toxic(ensure_parallelism(docs), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(ensure_parallelism(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, source, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` if present. No rows are dropped."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    n_chars = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Pack documents into sequences, assigning each chunk its token ids and position.

    A null or empty text produces only the end token.
    """
    return pack_with_token_ids(ensure_parallelism(docs))


def run_stages(
    spark: SparkSession,
    source: str,
    stages: Sequence[tuple[str, Stage]],
    target: str | None = None,
) -> DataFrame:
    """Run the stages in order on the source documents, materializing each result for the next.

    ``target`` must not already exist. If it is omitted, results are written to scratch storage that
    lasts only for the lifetime of the application.
    """
    if target and folders.exists(spark, str(target)):
        raise FileExistsError(target)
    output = Output(spark, str(target)) if target else scratch(spark)
    docs = read_corpus_table(spark, source, "documents")
    for name, stage_fn in stages:
        docs = output.table(name, stage_fn(spark, docs, source))
    return docs
