"""Test token ids and counts against Hugging Face tokenizers, and the indexed ORC export."""

import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.orc as orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from cellkpi.llm import jobs
from cellkpi.llm.token_counts import MergeTable, TokenCounter, count_tokens
from cellkpi.llm.token_files import (
    OrcLayout,
    read_token_ids,
    with_start_offsets,
    write_token_ids,
)
from cellkpi.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.corpus import to_multiset, documents, reference_token_ids, generate_prose

FRAGMENTS = [
    *" \n\t\r\xa0 .,!$;'<|>aAsSé́Σİß9😀",
    "'ll",
    "the",
    "<|endoftext|>",
    "\x01",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module", params=[jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def tools(request):
    reference = Tokenizer.from_file(tokenizer_path(request.param))
    return reference, Encoder(reference.to_str()), TokenCounter(reference.to_str())


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_token_ids_and_counts_match_reference_on_arbitrary_text(tools, texts):
    reference, encoder, counter = tools
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids, offsets = encoder.encode(pa.array(texts), end_id=2)
    assert [seq.tolist() for seq in np.split(ids, offsets[1:-1])] == [
        [*e, 2] for e in expected
    ]
    assert counter.count(pa.array(texts)).tolist() == list(map(len, expected))


def test_encoding_matches_reference_for_common_unicode_scripts(tools):
    reference, encoder, counter = tools
    texts = [
        "{0} a{0}{0}.\nB{0}\n{0}e".format(chr(code_point))
        for code_point in range(0x3100)
    ]
    expected = [
        enc.ids for enc in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids, _ = encoder.encode(pa.array(texts), end_id=2)
    assert ids.tolist() == [token for seq in expected for token in (*seq, 2)]
    assert counter.count(pa.array(texts)).tolist() == list(map(len, expected))
    assert encoder.plain_words(pa.array([" Straße", "x1"]))[0].tolist() == [True, False]


def test_text_is_not_split_when_tokenizer_merges_across_spaces():
    model = models.BPE({"e": 0, " ": 1, "e ": 2, "e e": 3}, [("e", " "), ("e ", "e")])
    tokenizer_json = Tokenizer(model).to_str()
    assert Encoder(tokenizer_json).encode(pa.array(["e e"]), 9)[0].tolist() == [3, 9]
    assert TokenCounter(tokenizer_json).count(pa.array(["e e", "", "?"])).tolist() == [
        1,
        0,
        0,
    ]


def test_bpe_merges_leftmost_lowest_rank_pair_per_pre_token():
    vocabulary = {symbol: n for n, symbol in enumerate(["a", "b", "aa", "ab", "aaaa"])}
    model = {"type": "BPE", "vocab": vocabulary, "merges": ["a a", "a b", "aa aa"]}
    counts = MergeTable(model).count(
        ["aaa", "aab", "aaab", "aaaaa", "b", "", "abab", "a", "a"]
    )
    assert counts.tolist() == [2, 2, 2, 2, 1, 0, 2, 1, 1]
    with pytest.raises(ValueError, match="rank after"):
        MergeTable({**model, "merges": ["aa aa", "a a"]})
    with pytest.raises(ValueError, match="Only BPE"):
        MergeTable(json.loads(Tokenizer(models.WordPiece()).to_str())["model"])


def test_token_counts_match_reference(spark, corpus):
    source, rows = corpus
    expected = [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 2048)
        for (doc_id, text), ids in zip(
            rows, reference_token_ids(jobs.WORD_TOKENIZER, rows)
        )
    ]
    assert to_multiset(jobs.token_counts(spark, source)) == to_multiset(expected)


def test_exported_ids_match_reference_in_doc_id_order(
    spark, corpus, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    source, rows = corpus
    digest = to_multiset(jobs.export_token_ids(spark, source, tmp_path))
    files = sorted(tmp_path.glob("token_ids/*.orc"))
    exported_rows = [row for path in files for row in orc.read_table(path).to_pylist()]
    expected = zip(rows, reference_token_ids(jobs.WORD_TOKENIZER, rows))
    assert len(files) > 1
    assert to_multiset(
        (row["doc_id"], *row["ids"]) for row in exported_rows
    ) == to_multiset((doc_id, *ids, 2) for (doc_id, _), ids in expected)
    doc_ids = [-1 if row["doc_id"] is None else row["doc_id"] for row in exported_rows]
    assert doc_ids == sorted(doc_ids)
    offsets = accumulate((len(row["ids"]) for row in exported_rows), initial=0)
    assert digest == to_multiset(
        (
            row["doc_id"],
            offset,
            len(row["ids"]),
            zlib.crc32(np.array(row["ids"], "<u4")),
        )
        for row, offset in zip(exported_rows, offsets)
    )


def test_lookup_uses_orc_stripes_row_indexes_and_bloom_filters(
    spark, tmp_path, configure
):
    rows = [(2 * n, generate_prose(n, 150)) for n in range(3_000)]
    layout = OrcLayout(stripe_bytes=100_000, rows_per_index_entry=1_000)
    configure("spark.sql.shuffle.partitions", "1")
    path = str(tmp_path / "ids")
    tokenizer = tokenizer_path(jobs.WORD_TOKENIZER)
    write_token_ids(documents(spark, rows), path, tokenizer, 2, layout)

    (orc_file,) = tmp_path.glob("ids/*.orc")
    java = spark._jvm.org.apache
    options = java.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = java.orc.OrcFile.createReader(java.hadoop.fs.Path(str(orc_file)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), str(stream.getKind()))
        for stream in footer.getStreamsList()
    }
    assert len(reader.getStripes()) > 1 and reader.getRowIndexStride() == 1_000
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert str(footer.getColumns(5).getKind()) == "DIRECT_V2"

    def look_up(doc_id: int) -> tuple[list, int]:
        result_df = read_token_ids(spark, path, [doc_id])
        ids = [row.ids for row in result_df.collect()]
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return ids, scan.metrics().apply("numOutputRows").value()

    (expected_ids,) = reference_token_ids(jobs.WORD_TOKENIZER, [rows[1_500]])
    ids, rows_read = look_up(3_000)
    assert ids == [[*expected_ids, 2]] and rows_read <= 1_000
    assert look_up(3_001) == ([], 0)
    configure("spark.sql.files.maxPartitionBytes", "200000")
    assert (
        sum(
            map(bool, read_token_ids(spark, path).select("doc_id").rdd.glom().collect())
        )
        > 1
    )


def test_empty_input_returns_no_counts_or_ids(spark, no_docs, tmp_path):
    path = str(tmp_path / "ids")
    tokenizer = tokenizer_path(jobs.WORD_TOKENIZER)
    write_token_ids(no_docs, path, tokenizer, 2)
    assert with_start_offsets(read_token_ids(spark, path)).isEmpty()
    assert count_tokens(no_docs, tokenizer).isEmpty()
