"""End-to-end tests for the chained corpus pipeline stages. The toxic text and password are fake."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from cellkpi.__main__ import main
from cellkpi.llm import jobs
from cellkpi.llm.__main__ import JOBS
from cellkpi.llm.packing import assemble_sequences
from cellkpi.runtime.workspace import Output, stage
from tests.llm.corpus import (
    to_multiset,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_prose,
)


def write_source_with_docs(spark, odd_corpus, source_dir, docs) -> str:
    source = Output(spark, str(source_dir))
    for name in ("labels", "benchmark"):
        source.table(f"{name}.parquet", jobs.read_corpus_table(spark, odd_corpus, name))
    source.table(
        "documents.parquet", docs.withColumn("n_chars", F.length("text").cast("long"))
    )
    return source.folder


def test_each_stage_removes_only_targeted_content(spark, odd_corpus, tmp_path):
    original_text = generate_prose(60, 1_500)
    injected_docs = {
        100: f"{original_text} You stupid idiot.",
        101: original_text,
        102: f"{original_text} More.",
        103: f"{generate_prose(61, 50)} {generate_prose(90, 30)}",
        104: f"{generate_prose(62, 50)} password=notarealone1 end",
    }
    docs = documents(spark, [*make_edge_case_rows(), *injected_docs.items()])
    source = write_source_with_docs(spark, odd_corpus, tmp_path / "in", docs)
    output = Output(spark, str(tmp_path / "out"))
    plan = corpus_pipeline.run(spark, source, output.folder)

    remaining_ids = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert output.read(name).dtypes == jobs.read_documents(spark, source).dtypes
        remaining_ids.append(
            {row.doc_id for row in output.read(name).filter("doc_id >= 100").collect()}
        )
    assert remaining_ids == [
        {101, 102, 103, 104},
        {101, 103, 104},
        {101, 104},
        {101, 104},
    ]

    masked_row = (104, f"{generate_prose(62, 50)} password=[REDACTED] end")
    expected_rows = [
        *{row for row in make_edge_case_rows() if row[0] not in (1, 2)},
        (101, original_text),
        masked_row,
    ]
    clean_docs = output.read("secret_scan")
    assert to_multiset(clean_docs.select("doc_id", "text")) == to_multiset(
        expected_rows
    )
    assert clean_docs.filter(F.col("n_chars") != F.length("text")).isEmpty()
    expected_token_count = sum(
        len(ids) + 1 for ids in reference_token_ids(jobs.BYTE_TOKENIZER, expected_rows)
    )
    assert plan.agg(F.sum("length")).first()[0] == expected_token_count


def test_packing_stage_output_includes_token_ids(spark, odd_corpus):
    rows = [(0, generate_prose(0, 900)), (1, generate_prose(1, 20)), (2, None)]
    _, pack = corpus_pipeline.STAGES[-1]
    packed_df = stage(pack(spark, documents(spark, rows), odd_corpus))
    token_bytes = b"".join(
        row.ids for row in packed_df.orderBy("doc_id", "piece").collect()
    )
    expected = [
        token
        for ids in reference_token_ids(jobs.BYTE_TOKENIZER, rows)
        for token in [*ids, jobs.EOS_TOKEN_ID]
    ]
    assert np.frombuffer(token_bytes, "<u4").tolist() == expected
    assert sum(len(row.ids) for row in assemble_sequences(packed_df).collect()) == len(
        token_bytes
    )


def test_empty_corpus_returns_empty_result(spark, odd_corpus, no_docs, tmp_path):
    assert corpus_pipeline.run(
        spark, write_source_with_docs(spark, odd_corpus, tmp_path, no_docs)
    ).isEmpty()


def test_cli_writes_corpus_job_output(spark, small_data, tmp_path):
    main(
        ["token_counts", small_data, str(tmp_path)], {job.__name__: job for job in JOBS}
    )
    assert spark.read.parquet(str(tmp_path / "token_counts")).count() == 200
