"""Detect credentials in text and link their related parts.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
reported on their own. Weak patterns are prone to false positives, so they are reported only when a
match with a different role is nearby in the same scope (a paragraph or a config file section). The
scan uses only DataFrame functions and shuffles only match positions.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellkpi.functions.literals import constant
from cellkpi.llm.documents import row_key, unused_column_name
from cellkpi.runtime.workspace import stage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_END = "scope end"

# Maximum number of characters between two linked matches.
MAX_CONTEXT_DISTANCE = 200

MASK = "[REDACTED]"

_BLOCK_CHARS = 1_024
_SPAN_COLUMNS = ("start", "end", "pattern", "kind", "role", "strong", "name_length")


@dataclass(frozen=True)
class Pattern:
    """A detection rule. The only capture group in ``regex`` is the span and must end the match.

    ``cues`` (substrings, one of which must occur) and ``sketch`` (a regex) are cheap prefilters
    that run before ``regex`` and must have no false negatives. In a ``named`` pattern, the text
    matched before the group is the credential's name, which is reported but never redacted.
    """

    kind: str
    role: str
    regex: str
    cues: tuple[str, ...] = ()
    strong: bool = False
    min_length: int = 1
    sketch: str = ""
    named: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_SIGNS = (":", "=")
_KEY_CHAR = "[A-Za-z0-9+/_-]"

PATTERNS = (
    Pattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        _ASSIGNMENT_SIGNS,
        strong=True,
        min_length=8,
        named=True,
    ),
    Pattern("access", IDENTIFIER, r"(AKIA[A-Z0-9]{12,})", ("AKIA",), strong=True),
    Pattern("hex", SECRET, r"([0-9a-f]{32,})", strong=True),
    Pattern(
        "password",
        SECRET,
        rf"(?i:passw(?:or)?d|passphrase|[\W_]pass|pwd|secret|token|(?:api|access|secret)[_-]?key)"
        rf"""{_ASSIGNMENT_OPERATOR}([^\s"',;]{{3,}})""",
        _ASSIGNMENT_SIGNS,
    ),
    Pattern("password", SECRET, r"://[^\s:/@]*+:([^\s/@]++)(?=@)", ("://",)),
    Pattern("account", IDENTIFIER, r"://([^\s:/@]++)(?=:[^\s/@]++@)", ("://",)),
    Pattern("account", IDENTIFIER, r"(ASIA[A-Z0-9]{16})", ("ASIA",)),
    Pattern(
        "account",
        IDENTIFIER,
        r"(?i:user(?:_?name)?|login|account|(?:user|client|app|key|account|tenant)[_-]?s?id)"
        rf"{_ASSIGNMENT_OPERATOR}([\w.@+-]{{2,}})",
        _ASSIGNMENT_SIGNS,
    ),
    Pattern(
        "endpoint", ENDPOINT, r"""://(?:[^\s/@]*+@)?+([^\s"'<>]*[\w/])""", ("://",)
    ),
    Pattern(
        "endpoint",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}([\w.-]++(?::\d+)?)(?!://)",
        _ASSIGNMENT_SIGNS,
    ),
    Pattern(
        "endpoint", ENDPOINT, r"(?<![\w.])(\d{1,3}+(?:\.\d{1,3}+){3}(?::\d+)?)(?!\.?\d)"
    ),
    Pattern(
        "opaque",
        SECRET,
        r"""(?=[^ ]{20})(?<![^\s"'=:,(>])"""
        rf"(?={_KEY_CHAR}{{20}})(?={_KEY_CHAR}*\d)(?={_KEY_CHAR}*[A-Z])(?={_KEY_CHAR}*[a-z])"
        rf"({_KEY_CHAR}++={{0,2}})",
        sketch=r"(?s)\A(?=(?>.{0,19} )*+.{20})[^0-9]*+[0-9]",
    ),
    Pattern("break", SCOPE_END, r"(\n)(?=[\x20\t\r]*+\n|\[[^\]\n]*+\]|---)", ("\n",)),
)


def find_secrets(
    docs: DataFrame, max_distance: int = MAX_CONTEXT_DISTANCE
) -> DataFrame:
    """Return one row per detected span, with code point offsets and an exclusive end.

    The columns are ``doc_id``, ``row_key``, ``start``, ``end``, ``pattern`` (an index into
    ``PATTERNS``), ``kind``, ``role``, ``strong``, ``name_length`` (the prefix length of a named
    span) and ``linked_roles`` (the roles of linked spans). At least one span in a linked pair must
    be a secret or strong. Strong spans are always reported and may overlap; weak spans contained
    in another span are dropped. Null and empty texts have no spans, and duplicate rows count once.
    """
    matches = stage(_find_pattern_matches(docs))
    bucket_width = max(max_distance, 1)

    def explode_buckets(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(start / bucket_width), F.floor(end / bucket_width))
        ).alias("cell")

    spans = matches.select("*", explode_buckets(F.col("start"), F.col("end")))
    candidates = matches.select(
        "*", explode_buckets(F.col("start") - max_distance, F.col("end") + max_distance)
    )
    candidates = candidates.toDF(*[f"other_{name}" for name in candidates.columns])
    join_conditions = [
        *(F.col(key) == F.col(f"other_{key}") for key in ("row_key", "scope", "cell")),
        F.col("other_start") <= F.col("end") + max_distance,
        F.col("other_end") >= F.col("start") - max_distance,
        F.col("role") != F.col("other_role"),
        F.col("strong")
        | F.col("other_strong")
        | F.lit(SECRET).isin(spans.role, candidates.other_role),
    ]
    return (
        spans.join(candidates.hint("merge"), join_conditions, "left")
        .groupBy("row_key", *_SPAN_COLUMNS)
        .agg(F.sort_array(F.collect_set("other_role")).alias("linked_roles"))
        .filter(F.col("strong") | (F.size("linked_roles") > 0))
        .select("row_key.doc_id", "*")
    )


def secret_spans(
    docs: DataFrame, max_distance: int = MAX_CONTEXT_DISTANCE
) -> DataFrame:
    """Return ``doc_id`` and a possibly empty ``spans`` array per row, sorted by start and pattern.

    An assignment span runs from its keyword to the end of its value. Rows with duplicate or null
    ids each get the spans of their own text.
    """
    start = (F.col("start") - F.col("name_length")).alias("start")
    span = F.struct(start, "pattern", "end", "kind", "strong")
    spans_by_row = (
        find_secrets(docs, max_distance)
        .groupBy("row_key")
        .agg(F.collect_list(span).alias("spans"))
    )
    return (
        docs.select("doc_id", row_key(docs).alias("row_key"))
        .join(spans_by_row, "row_key", "left")
        .select("doc_id", F.sort_array(F.coalesce("spans", F.array())).alias("spans"))
    )


def redact_secrets(
    docs: DataFrame, mask: str = MASK, max_distance: int = MAX_CONTEXT_DISTANCE
) -> DataFrame:
    """Replace detected spans in ``text`` with ``mask``, merging overlapping and adjacent spans.

    All rows are kept. Other columns and texts with no spans, including null texts, are unchanged.
    """
    span_window = Window.partitionBy("row_key").orderBy("start", "pattern")
    spans = find_secrets(docs, max_distance).select(
        "row_key",
        "start",
        F.max("end").over(span_window).alias("end"),
        F.lead("start", default=2**31 - 1).over(span_window).alias("next"),
        F.min("start").over(span_window).alias("first"),
    )
    temp_col = unused_column_name(docs)
    gaps = F.sort_array(F.collect_list(F.struct("end", "next", "first"))).alias("gaps")
    gaps_by_row = stage(spans.filter("end < next").groupBy("row_key").agg(gaps))
    gaps_by_row = gaps_by_row.select(F.struct("*").alias(temp_col))
    joined = docs.join(
        gaps_by_row, row_key(docs) == F.col(f"{temp_col}.row_key"), "left"
    )
    gaps = F.col(f"{temp_col}.gaps")
    blocks_col = unused_column_name(joined)
    prefix = _substring_from_blocks(F.lit(0), gaps[0]["first"], blocks_col)
    gap_texts = F.transform(
        gaps, lambda gap: _substring_from_blocks(gap.end, gap.next, blocks_col)
    )
    redacted_text = F.when(
        F.isnotnull(gaps), F.concat_ws(mask, prefix, gap_texts)
    ).otherwise(F.col("text"))
    text_blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    return (
        joined.withColumn(blocks_col, F.when(F.isnotnull(gaps), text_blocks))
        .withColumn("text", redacted_text)
        .drop(temp_col, blocks_col)
    )


def _substring_from_blocks(start: Column, end: Column, blocks_col: str) -> Column:
    """Extract a substring from fixed-size blocks to avoid scanning the text from the start."""
    first_block = F.floor(start / _BLOCK_CHARS)
    last_block = F.floor(end / _BLOCK_CHARS)
    joined_blocks = F.array_join(
        F.slice(blocks_col, first_block + 1, last_block - first_block + 1), ""
    )
    return F.substring(joined_blocks, start % _BLOCK_CHARS + 1, end - start)


def _find_pattern_matches(docs: DataFrame) -> DataFrame:
    """Return matches with their offsets and scope, for texts with a strong or secret match."""
    anchor_patterns = [
        pattern for pattern in PATTERNS if pattern.strong or pattern.role == SECRET
    ]
    has_anchor = reduce(
        or_,
        [
            _passes_prefilter(anchor) & F.col("text").rlike(anchor.regex)
            for anchor in anchor_patterns
        ],
    )
    matches = F.concat(
        *[_matches(index, pattern) for index, pattern in enumerate(PATTERNS)]
    )
    pattern_window = Window.partitionBy("row_key", "pattern").orderBy("number")
    text_window = Window.partitionBy("row_key").orderBy(
        "start", F.desc("end"), "pattern"
    )
    preceding_window = text_window.rowsBetween(Window.unboundedPreceding, -1)
    pattern_metadata = constant(
        [vars(pattern) for pattern in PATTERNS],
        "array<struct<kind string, role string, strong boolean, min_length int>>",
    )
    return (
        docs.filter(has_anchor)
        .select(row_key(docs).alias("row_key"), matches.alias("matches"))
        .select("row_key", F.posexplode_outer("matches").alias("number", "match"))
        .select("row_key", "number", "match.*")
        .distinct()
        .repartition("row_key")
        .withColumn("end", F.sum("advance").over(pattern_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("about", F.get(pattern_metadata, "pattern"))
        .select("*", "about.*")
        .filter(F.col("length") >= F.col("min_length"))
        .withColumn(
            "scope", F.count_if(F.col("role") == SCOPE_END).over(preceding_window)
        )
        .withColumn("covered_to", F.zeroifnull(F.max("end").over(preceding_window)))
        .filter(F.col("strong") | (F.col("end") > F.col("covered_to")))
        .filter(F.col("role") != SCOPE_END)
        .select("row_key", "scope", *_SPAN_COLUMNS)
    )


def _passes_prefilter(pattern: Pattern) -> Column:
    has_cue = reduce(
        or_, map(F.col("text").contains, pattern.cues), F.lit(not pattern.cues)
    )
    return has_cue & F.col("text").rlike(pattern.sketch) if pattern.sketch else has_cue


def _matches(pattern_index: int, pattern: Pattern) -> Column:
    """Return each match's span length, name length and end offset relative to the previous end."""
    spans = F.regexp_extract_all("text", F.lit(pattern.regex), 1)
    segments = F.regexp_extract_all("text", F.lit(rf"\G(?s:.*?){pattern.regex}"), 0)

    def build_match(span: Column, segment: Column) -> Column:
        lengths = F.length(span).alias("length"), F.length(segment).alias("advance")
        return F.struct(
            F.lit(pattern_index).alias("pattern"),
            *lengths,
            F.lit(0).alias("name_length"),
        )

    def set_name_length(match: Column, full_match: Column) -> Column:
        return match.withField("name_length", F.length(full_match) - match["length"])

    matches = F.zip_with(spans, segments, build_match)
    if pattern.named:
        full_matches = F.regexp_extract_all("text", F.lit(pattern.regex), 0)
        matches = F.zip_with(matches, full_matches, set_name_length)
    return F.when(_passes_prefilter(pattern), matches).otherwise(F.array())
