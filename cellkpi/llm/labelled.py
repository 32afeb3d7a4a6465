"""Train/test splitting and sampling of labelled documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% test split. Null ids are never held out."""
    return (F.crc32(F.col(id_col).cast("string")) % FOLDS).eqNullSafe(0)


def examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` ids by hash, returning ``doc_id``, ``text`` and a binary ``label``.

    ``example`` is a zero-based index of these ids. The limit lets the labels be broadcast, so the
    corpus is not shuffled. Labels other than 0 and 1 are ignored; a document with both gets 1.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
        .withColumn("example", F.row_number().over(Window.orderBy("doc_id")) - 1)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
