"""Corpus jobs. Each applies one operator to a full table in a source folder."""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.llm.decontamination import flag_contamination
from cellkpi.llm.html_extraction import extract_main_text
from cellkpi.llm.labelled import held_out
from cellkpi.llm.packing import split_into_pieces, pack_pieces
from cellkpi.llm.quality_classifier import fit_quality, score_quality
from cellkpi.llm.quality_rules import check_quality
from cellkpi.llm.secret_scan import PATTERNS, secret_spans
from cellkpi.llm.simhash import simhash_groups
from cellkpi.llm.token_counts import count_tokens
from cellkpi.llm.token_files import read_token_ids, with_start_offsets, write_token_ids
from cellkpi.llm.tokenizing import tokenizer_path
from cellkpi.llm.toxicity import fit_toxicity, score_toxicity
from cellkpi.runtime import folders
from cellkpi.runtime.partitions import ensure_parallelism
from cellkpi.runtime.workspace import Output, scratch, stage

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 2048
MIN_TOXIC_SCORE = 0.5
MIN_QUALITY_SCORE = 0.3


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from the source folder."""
    return spark.read.parquet(folders.join(source, f"{name}.parquet"))


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read all documents, with enough partitions to use every core."""
    return ensure_parallelism(read_corpus_table(spark, source, "documents"))


def read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the labels, excluding held-out documents."""
    return read_corpus_table(spark, source, "labels").filter(~held_out())


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs = read_corpus_table(spark, source, "documents")
    return flag_contamination(docs, read_corpus_table(spark, source, "benchmark"))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return simhash_groups(read_documents(spark, source)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the positions of credentials in each document without exposing their values.

    ``spans`` lists ``kind:start:end`` for every reported span. The counts and ``base_sha256`` cover
    strong patterns, which are reported even in isolation. ``n_linked`` counts the remaining spans.
    """

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    strong_spans = F.filter("spans", lambda span: span.strong)
    return secret_spans(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        *[count_spans(pattern.kind) for pattern in PATTERNS if pattern.strong],
        F.sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(strong_spans)).cast("long").alias("n_linked"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Check each document against the length, repetition and language distance rules."""
    return check_quality(read_documents(spark, source))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity, using a grammar fitted to the training labels."""
    docs = read_documents(spark, source)
    model = fit_toxicity(docs, read_training_labels(spark, source))
    return _with_prediction(score_toxicity(docs, model), MIN_TOXIC_SCORE)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for quality, using a classifier fitted to the training labels."""
    docs = read_documents(spark, source)
    model = fit_quality(docs, read_training_labels(spark, source))
    return _with_prediction(score_quality(docs, model), MIN_QUALITY_SCORE)


def _with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    detail_cols = [
        name for name in scored_df.columns if name not in ("doc_id", "score")
    ]
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *detail_cols
    )


def export_token_ids(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all token ids as ORC, and read back each document's start offset, length and checksum.

    Files are written to a new ``token_ids`` folder under ``target``. Without a target they go to
    scratch storage, which lasts only as long as the application.
    """
    path = (Output(spark, str(target)) if target else scratch(spark)).path("token_ids")
    docs = read_corpus_table(spark, source, "documents")
    write_token_ids(docs, path, tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID)

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crcs = [
                zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(crcs, pa.int64())
            )

    schema = "doc_id long, row_order long, n_tokens long, ids_crc32 long"
    staged_df = stage(read_token_ids(spark, path).mapInArrow(compute_checksums, schema))
    return with_start_offsets(staged_df).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(
        ensure_parallelism(read_corpus_table(spark, source, "pages"))
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packing_plan(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and return each piece's placement."""
    return pack_with_checksums(read_documents(spark, source))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Split and pack documents, returning each piece's token id checksum, sequence and offset."""
    pieces = split_into_pieces(docs, tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def pack_with_token_ids(docs: DataFrame) -> DataFrame:
    """Like ``pack_with_checksums``, but include each piece's ``ids`` for ``assemble_sequences``.

    The ids are staged while the pieces are sorted and packed, so they are shuffled only once.
    """
    pieces = split_into_pieces(docs, tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID)
    extra_cols = {
        "ids_crc32": F.crc32("ids"),
        "piece_key": F.monotonically_increasing_id(),
    }
    staged_df = stage(pieces.withColumns(extra_cols))
    placements = pack_pieces(staged_df.drop("ids")).hint("shuffle_hash")
    return placements.join(staged_df.select("piece_key", "ids"), "piece_key").drop(
        "piece_key"
    )


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    counts = count_tokens(read_documents(spark, source), tokenizer_path(WORD_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
