"""Tests for clause scoring and learning insults from labels. All abusive text is synthetic."""

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellkpi.llm import jobs
from cellkpi.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, score_toxicity
from cellkpi.llm.transducers import Transducer
from cellkpi.runtime.local import create_local_dataframe
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_prose

ARCS = st.tuples(st.integers(0, 2), st.integers(0, 2), st.sampled_from([0.5, 1.0, 2.0]))
STATES = st.lists(ARCS, min_size=3, max_size=3)
TRANSDUCERS = st.lists(STATES, min_size=3, max_size=3).map(Transducer)


def transduce(transducer: Transducer, symbols: list[int]) -> tuple[list[int], float]:
    state, outputs, weights = 0, [], []
    for symbol in symbols:
        state, output, weight = transducer.arcs[state][symbol]
        outputs.append(output)
        weights.append(weight)
    return outputs, math.prod(weights)


@settings(deadline=None)
@given(TRANSDUCERS, TRANSDUCERS, st.lists(st.integers(0, 2)))
def test_transducer_composition_matches_sequential_application(first, second, symbols):
    intermediate, first_weight = transduce(first, symbols)
    outputs, second_weight = transduce(second, intermediate)
    assert transduce(first.compose(second), symbols) == (
        outputs,
        first_weight * second_weight,
    )


def test_clause_weights_depend_on_target_negation_and_reported_speech(spark):
    expected = {
        "Take out the trash.": 1,
        "You idiot!": 4,
        "YOU ARE SUCH A COMPLETE IDIOT": 6,
        "You stupid clown": 8,
        "You. Idiot.": 1,
        "You are not an idiot.": 0.6,
        "No, you idiot.": 4,
        "She said you are an idiot.": 1.2,
        "The note read “Wait. You are an idiot.”": 1.2,
        'He said "hello". You are an idiot.': 6,
        'An open " quote\nYou idiot': 4,
        "I will kill you.": 6,
        "Kill yourself": 6,
        "I will never hurt you.": 0.6,
        "I won’t hurt you.": 0,
        "I will kill the process.": 0.1,
        "Smoking can kill you.": 0,
        "The scumbled idiom of a clownfish": 0,
        "You idiot. I will hurt you.": 10,
    }
    scores = (
        score_toxicity(documents(spark, enumerate(expected)))
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(expected, (row.evidence for row in scores))) == pytest.approx(
        expected
    )
    assert all((row.score >= 0.5) == (row.evidence >= 2) for row in scores)
    assert scores[-1].n_clauses == 2


def test_learns_new_insults_without_overfitting_to_duplicate_documents(spark):
    def make_toxic_text(seed: int) -> str:
        rng = random.Random(seed)
        words = generate_prose(seed, 40).split()
        for _ in range(3):
            words.insert(rng.randrange(len(words)), rng.choice(["zorblax", "quuxface"]))
        return " ".join(words)

    texts = [
        *map(make_toxic_text, range(30)),
        *[f"{make_toxic_text(30)} rare marmalade"] * 20,
    ]
    texts += [generate_prose(seed, 40) for seed in range(100, 500)]
    docs = documents(spark, enumerate(texts))
    model = fit_toxicity(
        docs, docs.select("doc_id", (F.col("doc_id") < 50).alias("toxic"))
    )
    high_weight_insults = {
        word for word, weight in model.insults.items() if weight > 0.9
    }
    assert high_weight_insults == {"zorblax", "quuxface"}
    unseen_docs = documents(
        spark,
        enumerate(
            [make_toxic_text(900), generate_prose(901, 40), "rare marmalade " * 5]
        ),
    )
    assert sorted(row.doc_id for row in drop_toxic(unseen_docs, model).collect()) == [
        1,
        2,
    ]


def test_flags_unseen_forms_of_toxic_stem_but_not_benign_forms(spark, tmp_path):
    suffixes = ["ax", "ix", "ox", "ux"] * 10
    texts = [
        f"{generate_prose(n, 9)} zorbl{suffix} {generate_prose(n + 50, 9)}"
        for n, suffix in enumerate(suffixes)
    ]
    texts += [
        f"{generate_prose(n, 20)} {'zorblet' * (n % 50 == 0)}" for n in range(100, 400)
    ]
    docs = documents(spark, enumerate(texts))
    model = fit_toxicity(
        docs, docs.select("doc_id", (F.col("doc_id") < 40).alias("toxic"))
    )
    model.save(spark, f"{tmp_path}/model.json")
    assert ToxicityModel.load(spark, f"{tmp_path}/model.json") == model
    unseen_docs = documents(spark, enumerate(["Zorblers", "zorblet", "zor"]))
    assert sorted(row.doc_id for row in drop_toxic(unseen_docs, model).collect()) == [
        1,
        2,
    ]


def test_scores_are_accurate_on_held_out_documents(spark, medium_data):
    labels = jobs.read_corpus_table(spark, medium_data, "labels")
    scores = (
        jobs.toxicity_scores(spark, medium_data)
        .join(labels, "doc_id", "left")
        .toPandas()
    )
    test_set = scores[scores.held_out & scores.toxic.notna()]
    assert len(scores) == 1_000 and (scores.predicted == (scores.score >= 0.5)).all()
    assert (test_set.predicted == test_set.toxic).mean() >= 0.95
    assert test_set[test_set.toxic == 1].predicted.mean() >= 0.6


def test_edge_case_rows_score_zero_and_pass_filter_unchanged(spark, odd_corpus):
    scores = jobs.toxicity_scores(spark, odd_corpus).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert {(row.score, row.predicted) for row in scores} == {(0.0, 0)}
    toxic_rows = [
        (3, "You idiot"),
        (None, "You idiot"),
        (70, f"{generate_prose(0, 30_000)} You idiot"),
    ]
    docs = documents(spark, [*make_edge_case_rows(), *toxic_rows])
    filtered_df = drop_toxic(docs)
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df.select("score").distinct()
    ) == {("extra",): 1}
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        make_edge_case_rows()
    )


def test_handles_empty_documents_and_labels(spark, no_docs):
    empty_labels = create_local_dataframe(spark, [], "doc_id long, toxic int")
    assert fit_toxicity(no_docs, empty_labels) == ToxicityModel()
    assert score_toxicity(no_docs).isEmpty()
