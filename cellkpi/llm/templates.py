"""Normalize text to a template with typed placeholders for names, numbers, units and pronouns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME = "<name>"
NUMBER = "<number>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"

# Spelled-out English numbers.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
thousand million billion dozen half twice
""".split()

# Units (length, area, mass, volume, time, currency, etc.) with a regular "-s" plural.
REGULAR_UNITS = """
millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
milligram gram kilogram kilo ton tonne ounce pound milliliter millilitre liter litre cup pint quart
gallon second minute hour day week month year cent dollar euro rupee peso degree watt volt joule
calorie byte
""".split()

# Irregular and abbreviated units.
OTHER_UNITS = """
inch inches foot feet mm cm m km ft mi mg g kg oz lb lbs ml l sec min hr hrs mph kph yen usd eur gbp
percent celsius fahrenheit kb mb gb
""".split()

UNITS = [*REGULAR_UNITS, *(f"{unit}s" for unit in REGULAR_UNITS), *OTHER_UNITS]

# Gendered pronouns, which may change when a name is substituted.
PRONOUNS = "he him his himself she her hers herself".split()

# Common sentence-initial words that should not be treated as names when capitalised.
SENTENCE_OPENERS = """
a after all an and are as at before but by calculate can compute did do does during each every find
for from given how if in is it its of on or so suppose that the then there these they this those to
was we what when where which while who why with you
""".split()

_LETTER = r"[\p{L}\p{M}]"
_REST_OF_WORD = f"[a-z]*+{_LETTER}*+"
_DIGITS = "[0-9]++(?:[.,][0-9]++)*+"


def _any_of(*words: str) -> str:
    return f"(?i:{'|'.join(words)})(?!{_LETTER})"


def _prefix_pattern(*words: str) -> str:
    """Build a cheap, selective prefilter regex with one character class per prefix position."""
    letters_by_position = zip(*words, *map(str.upper, words))
    return "".join(
        f"[{''.join(sorted(set(letters)))}]" for letters in letters_by_position
    )


_PLAIN_WORD = f"(?!{_prefix_pattern(*NUMBER_WORDS)})[a-z]{_REST_OF_WORD}"
_NUMBER_WORD = f"(?={_prefix_pattern(*NUMBER_WORDS)}){_any_of(*NUMBER_WORDS)}"
_MULTIWORD_NUMBER = f"(?:{_DIGITS}|{_NUMBER_WORD})(?:[ -]{_NUMBER_WORD}){{1,9}}+"
_CAPITALISED = rf"\p{{Lu}}{_REST_OF_WORD}"
_NAME_WORD = f"(?!{_any_of(*SENTENCE_OPENERS, *PRONOUNS, *NUMBER_WORDS)}){_CAPITALISED}"
_MULTIWORD_NAME = (
    rf"(?={_CAPITALISED}[ -]\p{{Lu}}){_NAME_WORD}(?:[ -]{_NAME_WORD}){{1,3}}+"
)

# Matches a multiword number ("twenty-five", "3 million"), a multiword name ("Mary Jane"), a word,
# or digits with separators. Symbols and punctuation are skipped. The most common cases come first.
TOKEN = (
    f"(?! )(?:{_PLAIN_WORD}|{_MULTIWORD_NUMBER}|{_MULTIWORD_NAME}"
    rf"|{_LETTER}{_REST_OF_WORD}|{_DIGITS}|\p{{N}}++)"
)


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercase ``words``, ``template`` and ``values`` columns.

    A multiword number or name is a single template entry, so substituting longer or shorter values
    produces the same template. ``values`` holds the normalized source token for each entry.
    """
    tokens = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(TOKEN), 0)
    values = F.transform(
        "text", lambda token: F.lower(F.replace(token, F.lit("-"), F.lit(" ")))
    )
    words = F.when(F.size("values") > 0, F.split(F.concat_ws(" ", "values"), " "))
    return (
        df.withColumn("text", tokens)
        .withColumn("values", values)
        .withColumn("words", words.otherwise(F.array()))
        .withColumn("template", F.zip_with("text", "values", _placeholder))
        .drop("text")
    )


def is_slot(entry: Column) -> Column:
    """Check whether a template entry is a placeholder that must be substituted consistently."""
    return entry.isin(NAME, NUMBER, UNIT)


def _placeholder(token: Column, word: Column) -> Column:
    keyword_placeholder = (
        F.when(word.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(UNITS), UNIT)
        .otherwise(PRONOUN)
    )
    is_multiword_number = word.contains(" ") & F.substring_index(word, " ", -1).isin(
        NUMBER_WORDS
    )
    return (
        F.when(word.isin(*NUMBER_WORDS, *UNITS, *PRONOUNS), keyword_placeholder)
        .when((token < "A") | is_multiword_number, NUMBER)
        .when((token == word) | word.isin(SENTENCE_OPENERS), word)
        .otherwise(NAME)
    )
