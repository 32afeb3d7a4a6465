"""Small test corpora and helpers. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellkpi.llm.tokenizing import tokenizer_path
from cellkpi.runtime.local import create_local_dataframe
from cellkpi.runtime.workspace import stage

COMMON_WORDS = "the of and to a in is that it for".split()
SYLLABLES = "ba ke lo mi nu pra sto ven dil tor gan fe".split()

# Column names that the operators use internally, added to the input to test for name collisions.
COLLIDING_COLUMN_NAMES = """
score evidence row_key fingerprint component_id words template position key start end kind spans
length piece ids offset rank group n_words n_tokens kept digest label pattern _work0 a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "  leading and trailing  \n\n",
    "no\xa0break spaces　here\x85and\x1cthere   too",
    "ÉCOLE Straße İstanbul ΟΔΥΣΣΕΥΣ é ́x K",
    "日本語のテキスト、句読点。😀 👩‍👩‍👧 𝒳",
    "it's they'll I'M don’t 'quoted' 3.14,15 a.b,c ... .,",
    "<|endoftext|>a <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "\x01 a \x01 b\x01 \x00 \ufeff",
    "aaaaaaa " + "o" * 301 + " " + "ha" * 150 + " " + "=" * 99,
    "same line\nsame line\n \n \nsame line \nsame line",
    "again " * 40,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate deterministic sentences that mix pseudo-words with common English words."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.35:
            return rng.choices(COMMON_WORDS, [1 / rank for rank in range(1, 11)])[0]
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))

    sentence_lengths = [min(9, num_words - start) for start in range(0, num_words, 9)]
    return " ".join(
        " ".join(random_word() for _ in range(length)).capitalize() + "."
        for length in sentence_lengths
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate id and a null id."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(0, 30_000),
                generate_prose(1, 60),
                generate_prose(2, 700),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-2][0], generate_prose(3, 80)),
        (None, generate_prose(4, 50)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], add_colliding_cols: bool = True
) -> DataFrame:
    """Stage (doc_id, text) rows in three files, adding colliding column names by default."""
    docs = create_local_dataframe(spark, rows, "doc_id long, text string").withColumn(
        "lang", F.lit("en")
    )
    extra_cols = [
        F.lit("extra").alias(name)
        for name in COLLIDING_COLUMN_NAMES
        if add_colliding_cols
    ]
    return stage(docs.select("*", *extra_cols).repartition(3))


def reference_token_ids(tokenizer_name: str, rows: Iterable[tuple]) -> list[list[int]]:
    """Return the token ids that the ``tokenizers`` library produces for each full text."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
