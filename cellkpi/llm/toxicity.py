"""Document toxicity scoring based on the total weight of abusive clauses matched by a grammar.

The grammar works without training. Labelled data adapts it to a corpus by adding insults and stems
missing from the built-in lexicon, in any language, and by tuning the decision threshold.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from cellkpi.llm.abuse_grammar import SYMBOL_BY_TOKEN, Grammar, Symbol, score_clauses
from cellkpi.llm.documents import map_texts, map_text_batches, unused_column_name
from cellkpi.llm.labelled import examples
from cellkpi.llm.text_arrays import offsets_to_row_indices, row_counts, split_tokens
from cellkpi.runtime import folders
from cellkpi.runtime.local import create_local_dataframe
from cellkpi.runtime.workspace import stage

MAX_TRAINING_ROWS = 50_000
MAX_LEARNED_INSULTS = 50_000

# Prior probability that a word is an insult, and the assumed fraction of its uses that are toxic.
INSULT_PRIOR = 1e-3
INSULT_TOXIC_RATE = 0.9
MIN_WORD_WEIGHT = 0.1

# Stems are prefixes of a longer word. Few stems are insulting, but if one is, most of its forms are.
STEM_LENGTHS = (3, 4, 5, 6)
STEM_PRIOR = 1e-5
WORD_FORM_PRIOR = 0.8

# Resolution (steps per unit of evidence) and upper bound of the threshold grid search.
STEPS_PER_UNIT = 20
MAX_THRESHOLD = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar, weights for additional insults, and the evidence threshold that scores 0.5.

    A word that is not in ``insults`` falls back to the maximum weight of its ``stems``.
    """

    grammar: Grammar = Grammar()
    insults: Mapping[str, float] = field(default_factory=dict)
    stems: Mapping[str, float] = field(default_factory=dict)
    threshold: float = 2.0

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a human-readable, editable JSON file."""
        folders.write_text_file(
            spark, path, json.dumps(asdict(self), ensure_ascii=False, indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        if not folders.exists(spark, path):
            raise FileNotFoundError(path)
        params = json.loads(folders.read_text_file(spark, path))
        return cls(Grammar(**params.pop("grammar")), **params)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, a ``score`` from 0 to 1, ``evidence`` and ``n_clauses``.

    ``evidence`` is the total weight of the ``n_clauses`` matched clauses. Returns one row per input
    row, including duplicates and null ids, without a shuffle. A text that is null, empty or has no
    matched clause scores 0.
    """
    transducer = model.grammar.compile()

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        tokens = split_tokens(texts).lowered()
        vocab_symbols, vocab_weights = _look_up_words(tokens.vocabulary, model)
        symbols = vocab_symbols[tokens.codes]
        is_abusive = (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        evidence = np.zeros(len(texts))
        clause_counts = np.zeros(len(texts), np.int64)
        for row in np.flatnonzero(row_counts(is_abusive, tokens.offsets)):
            span = slice(*tokens.offsets[row : row + 2])
            inputs = zip(
                symbols[span].tolist(), vocab_weights[tokens.codes[span]].tolist()
            )
            weights = list(
                score_clauses(transducer, chain(inputs, [(Symbol.LINE_END, 1.0)]))
            )
            evidence[row], clause_counts[row] = sum(weights), len(weights)
        return [
            evidence**2 / (evidence**2 + model.threshold**2),
            evidence,
            clause_counts,
        ]

    return map_texts(
        docs, score_batch, "score double, evidence double, n_clauses long", keep
    )


def _look_up_words(
    words: pa.Array, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the grammar symbol and weight of each word."""

    def look_up(table: Mapping[str, float], keys: pa.Array) -> np.ndarray:
        indices = pc.index_in(keys, pa.array(list(table), keys.type)).fill_null(-1)
        return np.array([*table.values(), -1])[indices]

    stem_weights = np.zeros(len(words))
    lengths = pc.utf8_length(words).to_numpy()
    for length in STEM_LENGTHS:
        weights = look_up(model.stems, pc.utf8_slice_codeunits(words, 0, length))
        stem_weights = np.maximum(stem_weights, weights * (lengths > length))
    builtin = look_up(SYMBOL_BY_TOKEN, words)
    learned = look_up(model.insults, words)
    weights = np.select([builtin >= 0, learned >= 0], [1.0, learned], stem_weights)
    symbols = np.select(
        [builtin >= 0, weights >= MIN_WORD_WEIGHT], [builtin, Symbol.INSULT]
    )
    return symbols.astype(np.uint8), weights


def drop_toxic(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Return the rows with a toxicity score below 0.5, preserving all columns."""
    passthrough_col = unused_column_name(docs)
    packed_df = docs.select(
        "text", F.struct("*").dropFields("text").alias(passthrough_col)
    )
    clean_df = score_toxicity(packed_df, model, keep=["text", passthrough_col]).filter(
        "score < 0.5"
    )
    return clean_df.select("text", f"{passthrough_col}.*").to(docs.schema.toNullable())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    grammar: Grammar = Grammar(),
) -> ToxicityModel:
    """Fit insult weights and the decision threshold on at most ``max_rows`` labelled documents.

    Returns the untrained model unless the sample contains both classes.
    """
    model = ToxicityModel(grammar)
    sample_df = examples(docs, labels, label_col, max_rows)
    sample_df = stage(score_toxicity(sample_df, model, keep=["text", "label"]))
    (base_rate,) = sample_df.agg(F.zeroifnull(F.avg("label"))).first()
    if not 0 < base_rate < 1:
        return model
    training_df = sample_df.filter("label = 0 OR evidence < 1")
    model = ToxicityModel(grammar, *_learn_insults(training_df, base_rate))
    return replace(
        model,
        threshold=_best_threshold(score_toxicity(sample_df, model, keep=["label"])),
    )


def _learn_insults(training_df: DataFrame, base_rate: float) -> list[dict[str, float]]:
    """Learn weights for the words and stems that predict the toxic label.

    Toxic occurrences are deduplicated by context (the previous and next token), so that duplicates
    of one toxic document do not make all its rare words look like insults.
    """

    def collect_most_frequent(df: DataFrame, key_col: str) -> dict[str, float]:
        sorted_df = df.orderBy(F.desc(F.col("toxic") + F.col("clean")), key_col)
        return dict(sorted_df.select(key_col, "weight").take(MAX_LEARNED_INSULTS))

    usage_df = map_text_batches(
        training_df,
        _compute_word_usage,
        "word string, context long, clean long",
        "label",
    )
    word_counts_df = stage(
        usage_df.filter(~F.col("word").isin(list(SYMBOL_BY_TOKEN)))
        .groupBy("word")
        .agg(F.count_distinct("context").alias("toxic"), F.sum("clean").alias("clean"))
    )
    forms_df = word_counts_df.withColumn("length", F.explode(F.lit(list(STEM_LENGTHS))))
    forms_df = forms_df.filter("length < length(word)").withColumn(
        "stem", F.left("word", "length")
    )
    stem_weights = collect_most_frequent(
        forms_df.groupBy("stem")
        .agg(F.sum("toxic"), F.sum("clean"), F.count_if(F.col("toxic") > 0))
        .toDF("stem", "toxic", "clean", "toxic_forms")
        .withColumn(
            "weight", WORD_FORM_PRIOR * _insult_posterior(F.lit(STEM_PRIOR), base_rate)
        )
        .filter((F.col("weight") >= MIN_WORD_WEIGHT) & (F.col("toxic_forms") > 2)),
        "stem",
    )
    priors_df = create_local_dataframe(
        training_df.sparkSession, stem_weights.items(), "stem string, prior double"
    )
    by_word = forms_df.join(F.broadcast(priors_df), "stem").groupBy("word")
    priors_df = by_word.agg(F.max("prior").alias("prior"))
    weighted_df = word_counts_df.join(priors_df, "word", "left").withColumn(
        "weight", _insult_posterior(F.coalesce("prior", F.lit(INSULT_PRIOR)), base_rate)
    )
    is_informative = (F.col("weight") >= MIN_WORD_WEIGHT) | F.isnotnull("prior")
    return [
        collect_most_frequent(weighted_df.filter(is_informative), "word"),
        stem_weights,
    ]


def _insult_posterior(prior: Column, base_rate: float) -> Column:
    """Return the posterior probability that a word is an insult, using Bayes' rule.

    The alternative hypothesis is a neutral word whose uses are toxic at the document ``base_rate``.
    """
    insult_toxic_rate = max(INSULT_TOXIC_RATE, (1 + base_rate) / 2)
    log_odds = (
        F.col("toxic") * math.log(insult_toxic_rate / base_rate)
        + F.col("clean") * math.log((1 - insult_toxic_rate) / (1 - base_rate))
        + F.log(prior / (1 - prior))
    )
    return 1 / (1 + F.exp(-log_odds))


def _compute_word_usage(texts: pa.Array, labels: pa.Array) -> list:
    """Return each word's clean document count and its first context in each toxic document."""
    tokens = split_tokens(texts).lowered()
    row_indices = offsets_to_row_indices(tokens.offsets)
    _, first_positions = np.unique(
        row_indices * len(tokens.vocabulary) + tokens.codes, return_index=True
    )
    is_toxic = labels.to_numpy()[row_indices[first_positions]] == 1
    clean_codes, clean_counts = np.unique(
        tokens.codes[first_positions[~is_toxic]], return_counts=True
    )

    positions = first_positions[is_toxic]
    hashes = np.fromiter(map(xxh32_intdigest, tokens.spellings()), np.int64)[
        tokens.codes
    ]
    is_boundary = np.diff(row_indices, prepend=-1, append=-1) != 0
    prev_hashes = np.where(is_boundary[positions], 0, hashes[positions - 1])
    next_hashes = np.where(
        is_boundary[positions + 1], 0, hashes.take(positions + 1, mode="clip")
    )
    null_contexts = pa.nulls(len(clean_counts), pa.int64())
    return [
        tokens.vocabulary.take(np.concatenate([clean_codes, tokens.codes[positions]])),
        pa.concat_arrays([null_contexts, pa.array(prev_hashes << 32 | next_hashes)]),
        np.concatenate([clean_counts, np.zeros_like(positions)]),
    ]


def _best_threshold(scored_df: DataFrame) -> float:
    """Return the threshold with the fewest misclassifications, taking the middle one on ties."""
    n_steps = STEPS_PER_UNIT * MAX_THRESHOLD
    bucket_expr = F.least(F.floor(F.col("evidence") * STEPS_PER_UNIT), F.lit(n_steps))
    counts = np.zeros((2, n_steps + 1), np.int64)
    for label, bucket, count in (
        scored_df.groupBy("label", bucket_expr).count().collect()
    ):
        counts[label, bucket] = count
    error_deltas = np.cumsum(counts[1] - counts[0])[:-1]
    best_buckets = np.flatnonzero(error_deltas == error_deltas.min())
    return float(best_buckets[len(best_buckets) // 2] + 1) / STEPS_PER_UNIT
