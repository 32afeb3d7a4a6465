"""Tests for quality rule counts, distribution-based filtering and the quality classifier."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellkpi.llm import jobs
from cellkpi.llm.labelled import examples, held_out
from cellkpi.llm.ngrams import NGrams
from cellkpi.llm.quality_classifier import (
    SvmConfig,
    dual_coordinate_descent,
    fit_quality,
    score_quality,
)
from cellkpi.llm.quality_rules import (
    TRIM_PUNCTUATION,
    check_quality,
    fit_references,
    jensen_shannon,
)
from cellkpi.runtime.local import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
)

SMALL_MODEL = SvmConfig(ngrams=NGrams(bits=14), shards=2)


def reference_quality_counts(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def junk(seed: int) -> list[str]:
    """Generate three low-quality texts: all uppercase, symbol-heavy and keywords only."""
    words = generate_prose(seed, 300).split()
    keywords = [word for word in words if len(word) > 5]
    return [" ".join(words).upper(), "$$$ ".join(words), " ".join(keywords)]


def test_base_counts_match_reference(spark, corpus):
    source, rows = corpus
    verdicts = jobs.quality_verdicts(spark, source).collect()
    assert to_multiset(row[:7] for row in verdicts) == to_multiset(
        (n, *reference_quality_counts(text)) for n, text in rows
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon(
        np.array([[2, 2, 0], [0, 0, 5], [1, 0, 0]]), np.array([7, 7, 0])
    )
    expected = math.sqrt((math.log2(4 / 3) + (math.log2(2 / 3) + 1) / 2) / 2)
    assert distances == pytest.approx([0, 1, expected])


def test_rejects_outlier_distributions_unless_text_is_too_short(spark):
    good_texts = [generate_prose(seed, 200) for seed in range(40)]
    texts = [*good_texts, *junk(100), "A B C D E F G H I J K L", *[junk(101)[1]] * 200]
    lang = F.when(F.col("doc_id") == 0, "xx").when(F.col("doc_id") > 1, "en")
    docs = documents(spark, enumerate(texts)).withColumn("lang", lang)
    verdicts = check_quality(docs).orderBy("doc_id").collect()
    assert [row.kept for row in verdicts] == [
        *[True] * 40,
        *[False] * 3,
        True,
        *[False] * 200,
    ]
    uppercase, _, keywords, short = verdicts[40:44]
    assert uppercase.char_distance > 0.5 > 0.2 > uppercase.word_distance
    assert keywords.word_distance > 0.35 > 0.2 > keywords.char_distance
    assert (short.char_distance, short.word_distance) == (None, None)
    assert verdicts[0].nearest_lang == verdicts[1].nearest_lang == "en"

    references = fit_references(docs)
    assert list(references) == ["en"] and references["en"].words[:2] == ["the", "of"]
    assert (
        check_quality(docs.drop("lang"), references).orderBy("doc_id").collect()
        == verdicts
    )
    assert check_quality(docs, {}).where("NOT kept").isEmpty()


def test_common_words_match_exact_word_counts(spark, medium_data):
    docs = jobs.read_documents(spark, medium_data)
    counts_by_lang = {}
    for lang, text in to_multiset(docs.select("lang", "text")):
        words = (
            word.lower().strip(TRIM_PUNCTUATION)
            for word in re.findall(r"\S+", text or "", re.A)
        )
        counts_by_lang.setdefault(lang or "", Counter()).update(
            filter(str.isalpha, words)
        )
    references = fit_references(docs)
    assert len(references) >= 4
    for lang, reference in references.items():
        ranked = sorted((-count, word) for word, count in counts_by_lang[lang].items())
        assert reference.words == [word for _, word in ranked[:16]]


@pytest.mark.parametrize("copies", [1, 100])
def test_common_words_use_corpus_frequency_and_ignore_duplicate_documents(
    spark, copies
):
    texts = [f"{generate_prose(seed, 200)} everywhere" for seed in range(40)]
    docs = documents(spark, enumerate([*texts, *["copied"] * copies]))
    words = fit_references(docs)["en"].words
    assert "everywhere" in words and "copied" not in words


def test_rejects_short_keyword_lists_but_keeps_prose_of_same_length(spark):
    references = fit_references(
        documents(spark, [(n, generate_prose(n, 200)) for n in range(40)])
    )
    keywords = junk(100)[2].split()
    lengths = (45, 60, 90)
    texts = [
        *(" ".join(keywords[:n]) for n in lengths),
        *(generate_prose(n, n) for n in lengths),
    ]
    verdicts = check_quality(documents(spark, enumerate(texts)), references).orderBy(
        "doc_id"
    )
    assert [row.kept for row in verdicts.collect()] == [*[False] * 3, *[True] * 3]


def test_quality_rules_agree_with_labels(spark, medium_data):
    labels = jobs.read_corpus_table(spark, medium_data, "labels")
    verdicts = jobs.quality_verdicts(spark, medium_data)
    labelled_df = verdicts.where("NOT base_failed").join(labels, "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.3


def test_batched_ngram_indicators_match_per_text_results():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    ngrams = NGrams()
    features, row_indices = ngrams.indicators(pa.array(texts))
    for i, text in enumerate(texts):
        assert (
            features[row_indices == i].tolist()
            == ngrams.indicators(pa.array([text]))[0].tolist()
        )
    assert len(NGrams(shapes=0).indicators(pa.array(["A b a B a"]))[0]) == 4


@pytest.mark.parametrize("shards", [1, 3])
def test_coordinate_descent_closes_the_duality_gap(shards):
    rng = np.random.default_rng(0)
    config = SvmConfig(shards=shards, cost=0.5)
    points = rng.normal(size=(60, 4))
    labels = np.sign(points @ [1, -2, 0, 1] + rng.normal(size=60))
    weights, duals = np.zeros(4), np.zeros(60)
    for _ in range(400):
        prev_weights = weights
        for indices in np.array_split(np.arange(60), shards):
            vectors = [(np.arange(4), point) for point in points[indices]]
            step, duals[indices], _ = dual_coordinate_descent(
                vectors, labels[indices], prev_weights, duals[indices], config
            )
            weights = weights + step
    primal = (
        weights @ weights / 2
        + 0.5 * np.maximum(1 - labels * (points @ weights), 0).sum()
    )
    assert weights == pytest.approx((duals * labels) @ points)
    assert duals.min() >= 0 and duals.max() <= 0.5
    assert primal == pytest.approx(duals.sum() - weights @ weights / 2, rel=1e-3)


def test_classifier_is_accurate_on_held_out_documents(spark, medium_data):
    labels = jobs.read_corpus_table(spark, medium_data, "labels")
    scores = (
        jobs.quality_scores(spark, medium_data)
        .join(labels, "doc_id", "left")
        .toPandas()
    )
    test_set = scores[scores.held_out & scores.quality.notna()]
    assert len(scores) == 1_000 and scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.3)).all()
    assert (test_set.predicted == test_set.quality).mean() >= 0.97


def test_ratios_favour_high_quality_ngrams_regardless_of_partitioning(spark):
    texts = [
        *(generate_prose(seed, 50) for seed in range(30)),
        *(junk(seed)[1] for seed in range(30, 45)),
    ]
    docs = documents(spark, enumerate(texts))
    labels = docs.select("doc_id", (F.col("doc_id") < 30).alias("quality"))
    model = fit_quality(docs, labels, training=SMALL_MODEL)
    (dollar_feature,), _ = NGrams(shapes=0, bits=14).indicators(pa.array(["$"]))
    assert model.ratios[dollar_feature] < -1 and model.weights[dollar_feature] > 0
    refit_model = fit_quality(
        docs.repartition(5).union(docs), labels, training=SMALL_MODEL
    )
    assert np.array_equal(model.weights, refit_model.weights)


def test_training_set_is_capped_and_excludes_held_out_rows(spark, medium_data):
    docs = jobs.read_documents(spark, medium_data)
    labels = jobs.read_training_labels(spark, medium_data)
    assert examples(docs, labels, "quality", 25).count() == 25
    assert examples(docs, labels, "quality", 10**6).where(held_out()).isEmpty()
    held_out_flags = [
        flag for (flag,) in spark.range(50).select(held_out("id")).collect()
    ]
    assert held_out_flags == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(50)
    ]


def test_scores_every_edge_case_row(spark, odd_corpus):
    scores = jobs.quality_scores(spark, odd_corpus).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in scores)


def test_handles_empty_documents_and_labels(spark, odd_docs, no_docs):
    empty_labels = create_local_dataframe(spark, [], "doc_id long, quality int")
    model = fit_quality(no_docs, empty_labels, training=SMALL_MODEL)
    assert {row.score for row in score_quality(odd_docs, model).collect()} == {0.5}
    assert score_quality(no_docs, model).isEmpty() and check_quality(no_docs).isEmpty()
