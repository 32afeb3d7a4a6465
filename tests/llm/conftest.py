"""Shared fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from cellkpi.llm import documents as slicing
from cellkpi.runtime.workspace import Output
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    """Lower ``SLICE_BYTES`` so that even small batches are split into several slices."""
    monkeypatch.setattr(slicing, "SLICE_BYTES", 100_000)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def odd_corpus(spark, odd_docs, tmp_path_factory) -> str:
    """Return a source directory with edge-case documents, labels and benchmark items."""
    output = Output(spark, str(tmp_path_factory.mktemp("corpus")))
    labels = [
        (0, 0, 0),
        (1, None, None),
        (14, 0, 0),
        (16, 1, 0),
        (17, 1, 0),
        (None, 1, 1),
    ]
    items = [
        (1, generate_prose(90, 30)),
        (1, generate_prose(90, 30)),
        (2, None),
        (3, ""),
        (None, generate_prose(91, 20)),
    ]
    output.tables(
        {
            "documents.parquet": odd_docs,
            "labels.parquet": spark.createDataFrame(
                labels, "doc_id long, quality int, toxic int"
            ),
            "benchmark.parquet": spark.createDataFrame(
                items, "item_id long, text string"
            ),
        }
    )
    return output.folder


@pytest.fixture(scope="session")
def sample_rows(small_data) -> list[tuple]:
    """Return the (doc_id, text) rows of the smallest sample corpus."""
    table = pq.read_table(f"{small_data}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(params=["odd", "sample"])
def corpus(request, odd_corpus, small_data, sample_rows) -> tuple[str, list[tuple]]:
    """Return a source directory and the (doc_id, text) rows of its documents."""
    return (
        (odd_corpus, make_edge_case_rows())
        if request.param == "odd"
        else (small_data, sample_rows)
    )
