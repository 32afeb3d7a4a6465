"""Detect benchmark items in documents, even when their numbers, names and units were changed.

Both sides are split into word and template windows, which are joined by hash. Windows of the same
type that match at the same shift form one document-item alignment. It is a leak if it is verbatim
or its slots are filled consistently: values repeated in the item also repeat in the document (a
partial match is enough for names), and distinct names stay distinct.

Only DataFrame functions are used. The corpus is scanned once and is not shuffled: a bounded-size
Bloom filter keeps only the windows that may be in the benchmark.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellkpi.functions.reuse import evaluate_once
from cellkpi.llm.documents import row_key
from cellkpi.llm.templates import NAME, PRONOUN, is_slot, with_template
from cellkpi.operators.joins import lookup_join
from cellkpi.runtime.local import collect_bounded
from cellkpi.runtime.workspace import stage

# Maximum number of 64-bit cells (one per row) in the Bloom filter, regardless of benchmark size.
FILTER_CELLS = 1 << 21

_MATCH_TYPES = ("words", "template")
_VALUE_SEPARATOR = ";"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark item.

    A match is ``window`` consecutive tokens, or all of a shorter item. Tokens are words or template
    entries, where a multi-word value is one entry. Items with fewer than ``shortest_item`` tokens
    are too common to indicate contamination and never match. A template window needs at least
    ``min_fixed_share`` fixed words, so that lists of names or numbers do not match each other.
    ``min_consistency`` is the fraction of an alignment's slots that must be conflict-free.
    """

    window: int = 13
    shortest_item: int = 8
    min_fixed_share: float = 0.4
    min_consistency: float = 0.9

    def __post_init__(self):
        if not 1 <= self.shortest_item <= self.window:
            raise ValueError(
                "The shortest item must have 1 token or more, and fit the window."
            )


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find alignments between documents and benchmark items (``item_id`` and ``text`` rows).

    Returns ``doc_id``, ``row_key``, ``item_id``, the match's ``first_token`` in the document,
    ``matched_tokens``, ``slots``, ``slot_conflicts``, ``verbatim`` and ``leaked``. Case, whitespace
    and punctuation are ignored. Null or empty text on either side never matches, and duplicate
    rows count once. Items that match the same document windows with the same slot pattern are
    deduplicated to the smallest ``item_id``: they give the same result, and this stops a common
    phrase from joining every document to every item.
    """
    index = stage(_build_benchmark_index(benchmark_df, config))
    sizes_df = index.select(F.size("item_entries")).distinct()
    lengths = {
        config.window,
        *(n for (n,) in collect_bounded(sizes_df, config.window, "sizes")),
    }
    join_keys = [
        F.xxhash64("verbatim", F.slice("entries", 1, length))
        for length in sorted(lengths)
    ]
    variable_values = F.zip_with(
        "entries",
        "values",
        lambda entry, text: F.when(is_slot(entry) | (entry == PRONOUN), text),
    )
    candidate_windows_df = stage(
        _find_candidate_windows(docs_df, index, config)
        .withColumn("key", F.explode(F.array_distinct(F.array(*join_keys))))
        .withColumn("values", F.array_join(variable_values, _VALUE_SEPARATOR, ""))
        .drop("entries")
    )
    signatures_df = stage(_build_match_signatures(candidate_windows_df, index))
    candidate_items_df = stage(_find_candidate_items(signatures_df, index))
    matches_df = lookup_join(
        signatures_df,
        candidate_items_df,
        ["trace", "offset", "key"],
        spread_by="row_key",
    )
    return _build_alignments(matches_df, config)


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each input row's ``contaminated`` flag, leaked item count and longest leak.

    A row is ``reparameterised`` if none of its leaks is verbatim. Rows with duplicate or null IDs
    are evaluated on their own text.
    """
    longest_first = F.struct(-F.col("matched_tokens"), "item_id")
    leaks_df = (
        find_leaks(docs_df, benchmark_df, config)
        .filter("leaked")
        .groupBy("row_key")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min_by("item_id", longest_first).alias("item_id"),
            F.max("matched_tokens").alias("matched_tokens"),
            F.bool_or("verbatim").alias("verbatim"),
        )
    )
    return (
        docs_df.select("doc_id", row_key(docs_df).alias("row_key"))
        .join(leaks_df, "row_key", "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "item_id",
            F.zeroifnull("matched_tokens").alias("matched_tokens"),
            F.coalesce(~F.col("verbatim"), F.lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark leak, preserving all input columns."""
    leaks_df = find_leaks(docs_df, benchmark_df, config).filter("leaked")
    leaked_keys_df = stage(leaks_df.select("row_key").distinct())
    return docs_df.join(
        leaked_keys_df, row_key(docs_df) == leaked_keys_df["row_key"], "left_anti"
    )


def _codes(tokens_col: str) -> Column:
    return F.transform(tokens_col, lambda token: F.xxhash64(token))


def _prefix_hash(start: Column, config: MatchConfig) -> Column:
    """Hash the match type and the first ``shortest_item`` tokens, which every window has."""
    prefix_codes = [
        F.get("codes", start + offset) for offset in range(config.shortest_item)
    ]
    return F.xxhash64("verbatim", *prefix_codes)


def _token_window(template_col: str, start: str, config: MatchConfig) -> Column:
    """Slice a window from ``words`` for ``verbatim`` rows, and from ``template_col`` otherwise."""
    word_window, template_window = (
        F.slice(c, F.col(start) + 1, config.window) for c in ("words", template_col)
    )
    return F.when(F.col("verbatim"), word_window).otherwise(template_window)


def _build_benchmark_index(benchmark_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Index benchmark windows by ``key``, keeping every template and slot pattern per key."""
    slot_pattern = F.zip_with(
        "template",
        "values",
        lambda entry, value: F.when(
            is_slot(entry), F.array_position("values", value)
        ).otherwise(0),
    )
    num_tokens = F.when(F.col("verbatim"), F.size("words")).otherwise(
        F.size("template")
    )
    last_start = F.greatest(num_tokens - config.window, F.lit(0))
    num_slots = F.size(F.filter("item_entries", is_slot))
    is_informative = (num_slots > 0) & (
        num_slots / F.size("item_entries") <= 1 - config.min_fixed_share
    )
    windows_df = (
        with_template(benchmark_df.select("item_id", "text"))
        .withColumns(
            {"family": F.xxhash64("template"), "pattern": F.xxhash64(slot_pattern)}
        )
        .withColumn("verbatim", F.explode(F.lit([True, False])))
        .filter(num_tokens >= config.shortest_item)
        .withColumn("place", F.explode(F.sequence(F.lit(0), last_start)))
        .withColumn("item_entries", _token_window("template", "place", config))
        .withColumn("item_values", _token_window("values", "place", config))
        .filter(F.col("verbatim") | is_informative)
        .withColumn("key", F.xxhash64("verbatim", "item_entries"))
        .withColumn("codes", _codes("item_entries"))
        .withColumn("opening", _prefix_hash(F.lit(0), config))
    )
    window_struct = F.struct(
        "item_id", "place", "opening", "item_entries", "item_values"
    )
    template_position = F.when(~F.col("verbatim"), F.col("place"))
    grouped = windows_df.groupBy("key", "family", "pattern", template_position)
    return grouped.agg(F.min(window_struct).alias("window")).select("key", "window.*")


def _bloom_cell(digest: Column) -> Column:
    return F.shiftrightunsigned(digest, 18) % FILTER_CELLS


def _bloom_mask(digest: Column) -> Column:
    """Build a mask from three bit positions in a 64-bit cell. Shift counts use only six low bits."""
    bit_positions = [
        F.shiftright(digest, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("long"), n) for n in bit_positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def _find_candidate_windows(
    docs_df: DataFrame, index: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the documents' word and template windows whose prefix passes the Bloom filter."""
    prefix_hash = F.col("opening")
    bloom_df = index.groupBy(_bloom_cell(prefix_hash)).agg(
        F.bit_or(_bloom_mask(prefix_hash))
    )
    last_start = F.size("codes") - config.shortest_item
    entries, values = (
        _token_window(name, "position", config) for name in ("template", "values")
    )
    return (
        with_template(docs_df.select(row_key(docs_df).alias("row_key"), "text"))
        .withColumns(
            {f"{match_type}_codes": _codes(match_type) for match_type in _MATCH_TYPES}
        )
        .select(
            "*",
            F.posexplode(F.array("words_codes", "template_codes")).alias(
                "form", "codes"
            ),
        )
        .withColumn("verbatim", F.col("form") == 0)
        .withColumn(
            "position",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn("opening", _prefix_hash(F.col("position"), config))
        .join(
            F.broadcast(bloom_df.toDF("cell", "bits")),
            _bloom_cell(prefix_hash) == F.col("cell"),
        )
        .filter(F.bitwise_not("bits").bitwiseAND(_bloom_mask(prefix_hash)) == 0)
        .select(
            "row_key",
            "verbatim",
            "position",
            entries.alias("entries"),
            values.alias("values"),
        )
    )


def _build_match_signatures(
    candidate_windows_df: DataFrame, index: DataFrame
) -> DataFrame:
    """Keep windows found in the index and add their ``offset`` from the document's first match.

    Documents with the same windows at the same offsets share a signature, stored in ``trace``.
    """
    keys_df = index.select("key").distinct().withColumn("known", F.lit(True))
    start = F.col("windows")[0]["position"]
    layout = F.transform(
        "windows", lambda window: F.struct(window.position - start, window.key)
    )
    return (
        lookup_join(candidate_windows_df, keys_df, ["key"], spread_by="row_key")
        .filter("known")
        .groupBy("row_key", "verbatim")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "key", "values"))).alias(
                "windows"
            )
        )
        .withColumns({"trace": F.xxhash64(layout), "start": start})
        .select("row_key", "verbatim", "trace", "start", F.inline("windows"))
        .withColumn("offset", F.col("position") - F.col("start"))
        .drop("start")
    )


def _find_candidate_items(signatures_df: DataFrame, index: DataFrame) -> DataFrame:
    """Return candidate item windows for each signature, keeping one item per match pattern.

    Slot patterns are compared over a whole alignment because a value may recur many windows later.
    """
    distinct_df = signatures_df.select("trace", "offset", "key").distinct()
    window_struct = F.struct(
        "offset", "key", "item_id", "place", "item_entries", "item_values"
    )

    def get_slot_values(window: Column) -> Column:
        return F.filter(
            window.item_values, lambda _, i: is_slot(F.get(window.item_entries, i))
        )

    def get_first_positions(values: Column) -> Column:
        return F.transform(values, lambda value: F.array_position(values, value))

    slot_pattern = evaluate_once(
        F.flatten(F.transform("windows", get_slot_values)), get_first_positions
    )
    return (
        lookup_join(distinct_df, index.drop("opening"), ["key"], spread_by="trace")
        .groupBy("trace", "item_id", F.col("offset") - F.col("place"))
        .agg(F.sort_array(F.collect_list(window_struct)).alias("windows"))
        .withColumn("way", F.xxhash64("windows.offset", "windows.key", slot_pattern))
        .groupBy("trace", "way")
        .agg(F.min("windows").alias("windows"))
        .select("trace", F.inline("windows"))
    )


def _build_alignments(matches_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Merge matching windows token by token, and check each slot against its first occurrence.

    Template matches with no changed values are dropped because they also match verbatim.
    """
    alignment_keys = ["row_key", "item_id", "verbatim", "shift"]
    item_value = F.get("item_values", "step")
    raw_doc_value = F.get("values", "step")
    tokens_df = (
        matches_df.withColumn("shift", F.col("position") - F.col("place"))
        .withColumn("values", F.split("values", _VALUE_SEPARATOR))
        .select("*", F.posexplode("item_entries").alias("step", "entry"))
        .select(
            *alignment_keys,
            (F.col("position") + F.col("step")).alias("token"),
            "entry",
            item_value.alias("asked"),
            F.when(raw_doc_value != "", raw_doc_value)
            .otherwise(item_value)
            .alias("found"),
        )
        .distinct()
        .repartition(*alignment_keys)
    )

    def get_first_value(value_col: str, partition_col: str) -> Column:
        return F.first(value_col).over(
            Window.partitionBy(*alignment_keys, "entry", partition_col).orderBy("token")
        )

    is_slot_entry = is_slot(F.col("entry"))
    is_name = F.col("entry") == NAME
    doc_value = F.col("found")
    first_doc_value = F.col("before")
    matches_first = (doc_value == first_doc_value) | (
        is_name & _is_name_variant(doc_value, first_doc_value)
    )
    has_name_collision = is_name & (
        F.col("asked") != get_first_value("asked", partition_col="found")
    )
    num_consistent_slots = F.col("slots") - F.col("slot_conflicts")
    is_consistent = num_consistent_slots >= config.min_consistency * F.col("slots")
    return (
        tokens_df.withColumn("before", get_first_value("found", partition_col="asked"))
        .withColumn("conflict", (is_slot_entry & ~matches_first) | has_name_collision)
        .groupBy(alignment_keys)
        .agg(
            F.min("token").alias("first_token"),
            F.count("*").alias("matched_tokens"),
            F.count_if(is_slot_entry).alias("slots"),
            F.count_if("conflict").alias("slot_conflicts"),
            F.bool_or(doc_value != F.col("asked")).alias("varied"),
        )
        .filter("verbatim OR varied")
        .select(
            "row_key.doc_id", "*", (F.col("verbatim") | is_consistent).alias("leaked")
        )
        .drop("shift", "varied")
    )


def _is_name_variant(*names: Column) -> Column:
    """Check whether one name's words are a subset of the other's, e.g. "mary" and "mary jane"."""
    words = [F.split(name, " ") for name in names]
    return F.size(F.array_intersect(*words)) == F.least(*map(F.size, words))
