"""Filter out documents whose character or common-word distributions match no language.

Each language reference holds two histograms: character classes, and common words plus one bin for
all other words. A document is compared with every reference using the Jensen-Shannon distance (0
for identical distributions, 1 for disjoint ones) and evaluated against the best match, so a wrong
or missing language tag never causes a good document to be rejected.
"""

import math
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellkpi.functions.literals import constant
from cellkpi.llm.documents import map_texts, map_text_batches
from cellkpi.llm.text_arrays import (
    CharClass,
    Pieces,
    Utf8,
    offsets_to_row_indices,
    row_counts,
    split_words,
)
from cellkpi.ml.arrays import to_list_array, lists_to_numpy
from cellkpi.runtime.local import collect_bounded
from cellkpi.runtime.workspace import stage

MAX_LANGUAGES = 1_000
SALTS_PER_LANGUAGE = 16
REPEAT_WINDOW = 5

# Hash buckets for deduplication. Only texts in a bucket that contains a duplicate are shuffled.
DEDUP_BUCKETS = 1 << 22

# Characters counted by ``n_symbols``, and punctuation trimmed when normalizing words.
SYMBOLS = b"#*$%&|<>"
TRIM_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality checks.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated n-grams. Histograms with fewer samples than
    ``min_chars_to_compare`` or ``min_words_to_compare`` are too noisy to compare. For larger ones,
    the threshold is relaxed by ``noise_allowance`` times the divergence expected from sampling
    noise. Languages with fewer than ``min_reference_words`` words get no reference. With the
    defaults, a text with no common words fails once it reaches about 40 words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.25
    max_word_distance: float = 0.25
    min_chars_to_compare: int = 100
    min_words_to_compare: int = 30
    noise_allowance: float = 1.0
    common_words: int = 16
    min_reference_words: int = 1_000


@dataclass(frozen=True)
class LanguageReference:
    """A language's character-class and common-word histograms. The last word bin is "other"."""

    words: list[str]
    char_counts: np.ndarray
    word_counts: np.ndarray


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, LanguageReference]:
    """Fit a reference for each ``lang`` from its distinct texts that pass the base rules."""
    common_words = _find_common_words(docs, rules)
    return _build_references(
        stage(_profile_documents(docs, _vocabulary(common_words), rules)),
        common_words,
        rules,
    )


def check_quality(
    docs: DataFrame,
    references: Mapping[str, LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return counts, distances and the ``base_failed`` and ``kept`` flags for each input row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in 5-grams that occur more than once.
    If ``references`` is omitted, they are fitted on ``docs``, treating a null ``lang`` as "". Null
    or empty texts have zero counts and fail the base rules. If the text is too short or there is
    no reference, the distance is null and does not cause rejection. Ties between languages go to
    the first by name. Duplicate rows and null ids are evaluated like any other row.
    """
    if references is None:
        common_words = _find_common_words(docs, rules)
        profiles = stage(_profile_documents(docs, _vocabulary(common_words), rules))
        references = _build_references(profiles, common_words, rules)
    else:
        common_words = {lang: reference.words for lang, reference in references.items()}
        profiles = _profile_documents(
            docs.withColumn("lang", F.lit("")), _vocabulary(common_words), rules
        )
    vocabulary = _vocabulary(common_words)
    passthrough_cols = ["doc_id", *COUNT_COLUMNS, "base_failed"]
    result_schema = StructType.fromDDL(
        "kept boolean, nearest_lang string, char_distance double, word_distance double"
    )

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = _evaluate_batch(batch, references, vocabulary, rules)
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *results],
                passthrough_cols + result_schema.names,
            )

    output_schema = StructType(
        [*profiles.select(passthrough_cols).schema, *result_schema]
    )
    return profiles.drop("lang", "digest").mapInArrow(evaluate_batches, output_schema)


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Compute the base-2 Jensen-Shannon distance between each row of counts and the reference."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    reference_probs = np.broadcast_to(reference / reference.sum(), probs.shape)
    stacked = np.stack([probs, reference_probs])
    ratios = np.divide(
        2 * stacked,
        probs + reference_probs,
        out=np.ones_like(stacked),
        where=stacked > 0,
    )
    return np.sqrt(np.maximum((stacked * np.log2(ratios)).sum(axis=(0, 2)) / 2, 0))


def _with_lang_and_digest(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
    return docs.select("doc_id", "text", lang, F.xxhash64("text").alias("digest"))


def _vocabulary(common_words: Mapping[str, Sequence[str]]) -> list[str]:
    return sorted({word for words in common_words.values() for word in words})


def _normalize_words(words: Pieces) -> Pieces:
    return words.respelt(
        pc.utf8_trim(pc.utf8_lower(words.vocabulary), TRIM_PUNCTUATION)
    )


def _count_pairs(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys, values and counts of the distinct pairs, sorted by key and then value."""
    pairs, counts = np.unique(keys << 32 | values, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``lang`` and ``text`` so that duplicates do not inflate word counts."""
    bucketed = _with_lang_and_digest(docs).withColumn(
        "cell", F.pmod("digest", DEDUP_BUCKETS)
    )
    duplicates = bucketed.groupBy("lang", "digest", "cell").count().where("count > 1")
    duplicate_buckets = F.broadcast(stage(duplicates.select("cell").distinct()))
    unique_texts, candidates = (
        bucketed.join(duplicate_buckets, "cell", how).select("lang", "text")
        for how in ("left_anti", "left_semi")
    )
    return unique_texts.union(candidates.distinct())


def _find_common_words(docs: DataFrame, rules: QualityRules) -> dict[str, list[str]]:
    """Return the most frequent words in each language's distinct texts, breaking ties by word."""

    def count_words(texts: pa.Array, langs: pa.Array) -> list:
        words = _normalize_words(split_words(Utf8.of(texts)))
        langs = langs.dictionary_encode()
        is_word = pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)[
            words.codes
        ]
        lang_indices = langs.indices.to_numpy().astype(np.int64)[
            offsets_to_row_indices(words.offsets)
        ]
        lang_indices, codes, counts = _count_pairs(
            lang_indices[is_word], words.codes[is_word]
        )
        return [
            langs.dictionary.take(lang_indices),
            words.vocabulary.take(codes),
            counts,
        ]

    def select_top_words(word_counts: DataFrame, *partition_cols: Column) -> DataFrame:
        rank_window = Window.partitionBy("lang", *partition_cols).orderBy(
            F.desc("uses"), "word"
        )
        ranked = word_counts.select(
            "lang", F.row_number().over(rank_window).alias("rank"), "word", "uses"
        )
        return ranked.where(F.col("rank") <= rules.common_words)

    texts = _deduplicate_texts(docs)
    word_counts = (
        map_text_batches(
            texts, count_words, "lang string, word string, uses long", "lang"
        )
        .groupBy("lang", "word")
        .agg(F.sum("uses").alias("uses"))
    )
    top_words = select_top_words(
        select_top_words(word_counts, F.pmod(F.hash("word"), SALTS_PER_LANGUAGE))
    )
    common_words = {}
    for row in sorted(
        collect_bounded(top_words, MAX_LANGUAGES * rules.common_words, "common words")
    ):
        common_words.setdefault(row.lang, []).append(row.word)
    return common_words


def _profile_documents(
    docs: DataFrame, vocabulary: list[str], rules: QualityRules
) -> DataFrame:
    """Compute per-row counts, ``base_failed``, and character-class and sparse word histograms."""

    def profile_batch(texts: pa.Array) -> list:
        utf8, num_rows = Utf8.of(texts), len(texts)
        words = split_words(utf8)
        char_starts = utf8.char_starts()
        classes = np.where(char_starts, utf8.classes(), np.uint8(len(CharClass)))
        classes_by_text = np.split(classes, utf8.offsets[1:-1])
        char_counts = np.stack(
            [
                np.bincount(row, minlength=len(CharClass) + 1)[:-1]
                for row in classes_by_text
            ]
        )
        vocab_indices = _normalize_words(words).places_in(vocabulary)
        is_common = vocab_indices >= 0
        row_indices, vocab_indices, counts = _count_pairs(
            offsets_to_row_indices(words.offsets)[is_common], vocab_indices[is_common]
        )
        return [
            np.diff(words.offsets),
            char_counts.sum(axis=1) - row_counts(utf8.blanks(), utf8.offsets),
            row_counts(utf8.is_any_of(SYMBOLS), utf8.offsets),
            [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            _count_repeated_words(words),
            pa.FixedSizeListArray.from_arrays(char_counts.ravel(), len(CharClass)),
            to_list_array(vocab_indices, row_indices, num_rows),
            to_list_array(counts, row_indices, num_rows),
        ]

    histogram_schema = (
        "char_counts array<long>, word_places array<int>, word_counts array<long>"
    )
    schema = ", ".join([*(f"{name} long" for name in COUNT_COLUMNS), histogram_schema])
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    profiles = map_texts(
        _with_lang_and_digest(docs), profile_batch, schema, ["doc_id", "lang", "digest"]
    )
    return profiles.withColumn(
        "base_failed", (n_words < rules.min_words) | is_repetitive
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Pieces) -> np.ndarray:
    """Count each text's words in repeated n-grams, verifying matches to exclude hash collisions."""
    row_indices = offsets_to_row_indices(words.offsets)
    num_ngrams = max(len(row_indices) - REPEAT_WINDOW + 1, 0)
    columns = [
        row_indices[:num_ngrams],
        *(words.codes[i : i + num_ngrams] for i in range(REPEAT_WINDOW)),
    ]
    hashes = np.zeros(num_ngrams, np.int64)
    for column in columns:
        hashes = hashes * 0x100000001B3 + column
    order = np.argsort(hashes)
    candidates = order[_has_equal_neighbour(hashes[None, order])]
    candidates = candidates[
        row_indices[candidates] == row_indices[candidates + REPEAT_WINDOW - 1]
    ]
    ngrams = np.stack([column[candidates] for column in columns])
    order = np.lexsort(ngrams)
    repeat_starts = candidates[order[_has_equal_neighbour(ngrams[:, order])]]
    is_repeated = np.zeros(len(row_indices), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return row_counts(is_repeated, words.offsets)


def _has_equal_neighbour(columns: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(columns.shape[1] + 1, bool)
    equals_previous[1:-1] = (columns[:, 1:] == columns[:, :-1]).all(axis=0)
    return equals_previous[1:] | equals_previous[:-1]


def _build_references(
    profiles: DataFrame, common_words: Mapping[str, list[str]], rules: QualityRules
) -> dict[str, LanguageReference]:
    word_to_index = {
        word: index for index, word in enumerate(_vocabulary(common_words))
    }
    indices_by_lang = {
        lang: [word_to_index[word] for word in words]
        for lang, words in common_words.items()
    }
    counts_by_index = F.map_from_arrays("word_places", "word_counts")
    vocab_indices = constant(indices_by_lang, "map<string, array<int>>")[F.col("lang")]
    bins = [
        F.col("n_words"),
        *(F.col("char_counts")[int(char_class)] for char_class in CharClass),
        *(
            F.zeroifnull(counts_by_index[F.get(vocab_indices, rank)])
            for rank in range(rules.common_words)
        ),
    ]
    bin_cols = [f"bin_{index}" for index in range(len(bins))]
    totals = (
        profiles.where(~F.col("base_failed") & F.isnotnull(vocab_indices))
        .groupBy("lang", "digest")
        .agg(*[F.max(value).alias(name) for name, value in zip(bin_cols, bins)])
        .groupBy("lang")
        .sum(*bin_cols)
    )
    references = {}
    for lang, n_words, *counts in collect_bounded(totals, MAX_LANGUAGES, "languages"):
        if n_words >= rules.min_reference_words:
            char_counts = counts[: len(CharClass)]
            word_counts = counts[len(CharClass) :][: len(common_words[lang])]
            other_count = n_words - sum(word_counts)
            references[lang] = LanguageReference(
                common_words[lang],
                np.array(char_counts),
                np.array([*word_counts, other_count]),
            )
    return references


def _evaluate_batch(
    batch: pa.RecordBatch,
    references: Mapping[str, LanguageReference],
    vocabulary: list[str],
    rules: QualityRules,
) -> list[pa.Array]:
    """Return ``kept``, the best-matching language, and the character and word distances to it."""
    char_counts = lists_to_numpy(batch["char_counts"], len(CharClass))
    n_words = batch["n_words"].to_numpy()
    row_indices = pc.list_parent_indices(batch["word_places"]).to_numpy()
    vocab_indices, counts = (
        batch[name].flatten().to_numpy() for name in ("word_places", "word_counts")
    )
    best_ratio = np.full(len(batch), np.inf)
    nearest_lang = np.full(len(batch), None)
    distances = np.full((2, len(batch)), np.nan)
    for lang, reference in sorted(references.items()):
        vocab_to_bin = np.full(len(vocabulary), -1)
        vocab_to_bin[np.searchsorted(vocabulary, reference.words)] = range(
            len(reference.words)
        )
        word_counts = np.zeros((len(batch), len(reference.word_counts)), np.int64)
        word_counts[row_indices, vocab_to_bin[vocab_indices]] = counts
        word_counts[:, -1] = n_words - word_counts[:, :-1].sum(axis=1)
        char_distance = _distance_to_reference(
            char_counts, reference.char_counts, rules.min_chars_to_compare
        )
        word_distance = _distance_to_reference(
            word_counts, reference.word_counts, rules.min_words_to_compare
        )
        threshold_ratio = np.fmax(
            char_distance
            / _distance_threshold(rules.max_char_distance, char_counts, rules),
            word_distance
            / _distance_threshold(rules.max_word_distance, word_counts, rules),
        )
        is_better = threshold_ratio < best_ratio
        best_ratio[is_better], nearest_lang[is_better] = (
            threshold_ratio[is_better],
            lang,
        )
        distances[:, is_better] = char_distance[is_better], word_distance[is_better]
    failed = batch["base_failed"].to_numpy(zero_copy_only=False)
    failed = failed | (np.isfinite(best_ratio) & (best_ratio > 1))
    distance_arrays = [pa.array(values, from_pandas=True) for values in distances]
    return [pa.array(~failed), pa.array(nearest_lang, pa.string()), *distance_arrays]


def _distance_to_reference(
    counts: np.ndarray, reference: np.ndarray, min_total: int
) -> np.ndarray:
    return np.where(
        counts.sum(axis=1) >= min_total, jensen_shannon(counts, reference), np.nan
    )


def _distance_threshold(
    max_distance: float, counts: np.ndarray, rules: QualityRules
) -> np.ndarray:
    """Return each row's distance threshold, adjusted for sampling noise.

    The expected divergence of n samples over k bins is (k - 1) / (8 n ln 2).
    """
    expected_divergence = (counts.shape[1] - 1) / (
        8 * math.log(2) * np.maximum(counts.sum(axis=1), 1)
    )
    return np.sqrt(max_distance**2 + rules.noise_allowance * expected_divergence)
