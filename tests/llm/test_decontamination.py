"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
import regex

from cellkpi.llm import decontamination, jobs
from cellkpi.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from cellkpi.llm.templates import with_template
from cellkpi.runtime.local import create_local_dataframe
from cellkpi.runtime.workspace import stage
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_prose

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and then gives {} {} ripe melons. "
    "How many {} does {} walk if {} goes there and back?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", 12, "miles", "Bob", 3, "miles", "Alice", "she"
)
SHORT_BENCHMARK_ITEM = "What is the sum of 17 and 25 squared?"
NUMBERS = " ".join(map(str, range(100, 120)))


def benchmark(spark, texts):
    items = create_local_dataframe(
        spark, enumerate(texts, start=1), "item_id long, text string"
    )
    return items.selectExpr("*", "'extra' AS words", "'extra' AS key")


def test_numbers_names_units_and_pronouns_become_placeholders(spark):
    df = create_local_dataframe(
        spark, [("If Zoë pays $1,250.50 for two kg, she wins",)], "text string"
    )
    row = with_template(df).first()
    assert " ".join(row.words) == "if zoë pays 1,250.50 for two kg she wins"
    assert (
        " ".join(row.template)
        == "if <name> pays <number> for <number> <unit> <pronoun> wins"
    )


def test_multiword_value_becomes_one_placeholder_and_preserves_words(spark):
    text = "If Mary Jane owes Jean-Luc twenty-five or 3 million yen, Bob, Al and one tenor pay 1 2"
    texts = [
        text,
        text.upper(),
        "Name " * 50_000,
        "ten " * 50_000,
        *(t for _, t in make_edge_case_rows()),
    ]
    rows = with_template(
        create_local_dataframe(spark, enumerate(texts), "n long, text string")
    )
    rows = rows.orderBy("n").collect()
    assert " ".join(rows[0].template) == (
        "if <name> owes <name> <number> or <number> <unit> <name> <name> and <number> tenor "
        "pay <number> <number>"
    )
    assert rows[0]["values"][1:5] == ["mary jane", "owes", "jean luc", "twenty five"]
    word_pattern = regex.compile(r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+)*|\p{N}+")
    for row, text in zip(rows, texts, strict=True):
        assert row.words == [word.lower() for word in word_pattern.findall(text or "")]


@pytest.mark.parametrize(
    "filter_cells", [1 << 21, 1], ids=["roomy filter", "full filter"]
)
def test_flags_verbatim_copies_and_consistent_variants(
    spark, filter_cells, monkeypatch, as_if_large
):
    monkeypatch.setattr(decontamination, "FILTER_CELLS", filter_cells)
    verbatim = (1, False)
    variant = (1, True)
    clean = (None, False)
    cases = {
        BENCHMARK_ITEM: verbatim,
        BENCHMARK_ITEM.upper().replace(" ", " |\n "): verbatim,
        BENCHMARK_ITEM.lower(): verbatim,
        " ".join(BENCHMARK_ITEM.split()[3:16]): verbatim,
        " ".join(BENCHMARK_ITEM.split()[3:15]): clean,
        QUESTION_TEMPLATE.format(
            "Ravi", 7.5, "km", "Mei", "nine", "km", "Ravi", "he"
        ): variant,
        QUESTION_TEMPLATE.format(
            "Bob", 3, "yards", "Alice", 3, "yards", "Bob", "he"
        ): variant,
        QUESTION_TEMPLATE.format("Ravi", 7, "km", "Mei", 9, "km", "Omar", "he"): clean,
        QUESTION_TEMPLATE.format("Ravi", 7, "km", "Ravi", 9, "km", "Ravi", "he"): clean,
        QUESTION_TEMPLATE.format(
            "Ravi", 7, "km", "Mei", 9, "hours", "Ravi", "he"
        ): clean,
        QUESTION_TEMPLATE.format(
            "Mary Jane", "twenty-five", "km", "Li Na", 9, "km", "Mary", "she"
        ): variant,
        QUESTION_TEMPLATE.format(
            "Ravi", "3 million", "km", "Mei", "two dozen", "km", "Ravi", "he"
        ): variant,
        QUESTION_TEMPLATE.format(
            "Today Ravi", 7, "km", "Mei", 9, "km", "Ravi", "he"
        ): variant,
        QUESTION_TEMPLATE.format(
            "Al Rao", 7, "km", "Mei Rao", 9, "km", "Al Rao", "he"
        ): variant,
        QUESTION_TEMPLATE.format(
            "Al Rao", 7, "km", "Mei", 9, "km", "Omar Rao", "he"
        ): clean,
        BENCHMARK_ITEM.title(): verbatim,
        "What is the sum of forty two and one hundred squared?": (2, True),
        SHORT_BENCHMARK_ITEM: (2, False),
        "What is the sum of 4 and 9 squared?": (2, True),
        NUMBERS: (3, False),
        " ".join(map(str, range(500, 540))): clean,
        "Why is it so?": clean,
    }
    docs = documents(
        spark, enumerate(f"{generate_prose(1, 20)} so {text} so" for text in cases)
    )
    items = benchmark(
        spark,
        [
            BENCHMARK_ITEM,
            SHORT_BENCHMARK_ITEM,
            NUMBERS,
            "Why is it so?",
            None,
            "",
            BENCHMARK_ITEM,
        ],
    )
    flags = flag_contamination(docs, items).orderBy("doc_id").collect()
    assert [(row.item_id, row.reparameterised) for row in flags] == list(cases.values())
    assert all(row.contaminated == (row.item_id is not None) for row in flags)
    assert flags[0].matched_tokens == len(BENCHMARK_ITEM.split())


def test_multiword_item_values_match_single_word_variants(spark):
    item = QUESTION_TEMPLATE.format(
        "Mary Jane", "twenty five", "km", "Li Na", 3, "km", "Mary Jane", "she"
    )
    docs = documents(spark, enumerate([BENCHMARK_ITEM, item, item.lower()]))
    leaks = find_leaks(docs, benchmark(spark, [item])).where("leaked")
    variant_length = len(BENCHMARK_ITEM.split())
    item_length = len(item.split())
    expected = [
        (0, False, variant_length),
        (1, True, item_length),
        (2, True, item_length),
    ]
    assert to_multiset(
        leaks.select("doc_id", "verbatim", "matched_tokens")
    ) == to_multiset(expected)


def test_slots_distinguish_items_with_same_template(spark):
    other_item = QUESTION_TEMPLATE.format(
        "Alice", 12, "miles", "Bob", 3, "miles", "Bob", "he"
    )
    docs = documents(
        spark,
        [(0, QUESTION_TEMPLATE.format("Ravi", 7, "km", "Mei", 9, "km", "Mei", "she"))],
    )
    leaks = find_leaks(docs, benchmark(spark, [BENCHMARK_ITEM, other_item]))
    actual = leaks.select("item_id", "slots", "slot_conflicts", "leaked")
    assert to_multiset(actual) == to_multiset([(1, 7, 1, False), (2, 7, 0, True)])


def test_longer_item_does_not_shadow_slots_of_other_items(spark):
    other_item = QUESTION_TEMPLATE.format(
        "Alice", 12, "miles", "Bob", 3, "miles", "Bob", "he"
    )
    docs = documents(
        spark,
        [(0, QUESTION_TEMPLATE.format("Ravi", 7, "km", "Mei", 9, "km", "Mei", "she"))],
    )
    three_name_item = QUESTION_TEMPLATE.format(
        "Alice", 12, "miles", "Bob", 3, "miles", "Carl", "he"
    )
    variant = QUESTION_TEMPLATE.format("Ravi", 7, "km", "Mei", 9, "km", "Omar", "he")
    docs = docs.union(documents(spark, [(1, f"so then {variant}")]))
    leaks = find_leaks(
        docs,
        benchmark(
            spark, [f"{BENCHMARK_ITEM} Show your work.", other_item, three_name_item]
        ),
    )
    actual = leaks.where("leaked").select("doc_id", "item_id", "slots")
    assert to_multiset(actual) == to_multiset([(0, 2, 7), (1, 3, 7)])


def test_detects_variant_that_changes_only_pronouns(spark):
    question = "Sam sells 12 melons that {} grew in {} garden. How many does {} have left to sell?"
    item = question.format("he", "his", "he")
    variant = question.format("she", "her", "she")
    leaks = find_leaks(
        documents(spark, enumerate([item, variant])), benchmark(spark, [item])
    )
    assert to_multiset(
        leaks.where("leaked").select("doc_id", "verbatim")
    ) == to_multiset([(0, True), (1, False)])


def test_common_phrase_does_not_cause_join_explosion(spark):
    phrase = generate_prose(7, 18)
    docs = documents(
        spark, [(n, f"{phrase} x {generate_prose(n, 20)}") for n in range(100, 200)]
    )
    items = benchmark(
        spark, [f"{phrase} {generate_prose(n, 20)}" for n in range(200, 300)]
    )
    assert to_multiset(find_leaks(docs, items).select("item_id", "leaked")) == {
        (1, True): 100
    }


def test_flags_match_reference_ngram_overlap_without_python_udfs(
    spark, corpus, written_plans
):
    def extract_ngrams(text: str | None) -> set[tuple]:
        words = re.findall(r"\w+", (text or "").lower())
        return set(zip(*[words[offset:] for offset in range(13)]))

    source, rows = corpus
    items = pq.read_table(f"{source}/benchmark.parquet")["text"].to_pylist()
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    flags = stage(jobs.benchmark_contamination(spark, source)).select(
        "doc_id", "contaminated"
    )
    assert to_multiset(flags) == to_multiset(
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams)) for doc_id, text in rows
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_drops_only_contaminated_rows_regardless_of_doc_id(spark, no_docs):
    contaminated_rows = [
        (3, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (50, f"{generate_prose(0, 30_000)} {BENCHMARK_ITEM}"),
        (51, BENCHMARK_ITEM),
        (51, BENCHMARK_ITEM),
    ]
    docs = documents(spark, [*make_edge_case_rows(), *contaminated_rows])
    items = benchmark(spark, [BENCHMARK_ITEM])
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert to_multiset(clean_docs.select("doc_id", "text")) == to_multiset(
        make_edge_case_rows()
    )
    assert drop_contaminated(docs, benchmark(spark, [])).count() == docs.count()
    assert flag_contamination(no_docs, items).isEmpty()
