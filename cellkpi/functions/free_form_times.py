"""Fallback parsing for timestamps that match no known format, preferring month-first dates.

The input is split into a time of day and a date. The date is normalized to three tokens, which are
tried in the common field orders. As elsewhere in the library, time zones are ignored and the
wall-clock time is preserved. Missing date components are never filled in.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellkpi.functions.literals import texts
from cellkpi.functions.reuse import evaluate_once
from cellkpi.functions.timestamps import DAY, MONTH, SHORT_YEAR, YEAR, TimestampFormat

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_MONTH_WORD = "(?<![a-z])({})(?![a-z])".format(
    "|".join([*MONTH_NAMES, "sept", *[name[:3] for name in MONTH_NAMES]])
)
# Weekday names, connecting words and ordinal suffixes do not affect the timestamp.
_FILLER = (
    r"\b(?:(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?|at|of|on|the)\b"
    r"|(?<=\d)(?:st|nd|rd|th)\b"
)
# A date and time without separators, as in 20240201T075029.
_COMPACT_TIMESTAMP = r"\A(\d{8})[t _]?(\d\d)(\d\d)(\d\d)(?!\d)"
_ZONE = r"(?:\s?(?:z|utc|gmt)\b)?(?:\s?[+-]\d\d(?::?\d\d)?(?!\S))?"
# Captures hour, minute, second and the "a" or "p" of AM/PM. A bare hour requires AM/PM.
_TIME_OF_DAY = (
    r"(?:(?<=\d)t|(?<![\d:]))(\d\d?)(?=:\d\d|\s?[ap]\.?m\b)"
    rf"(?::(\d\d)(?::(\d\d(?:\.\d+)?))?)?(?![\d:])(?:\s?([ap])\.?m\b\.?)?{_ZONE}"
)

# Months parsed from a name are prefixed with M so they cannot be mistaken for a day.
_ANY_MONTH = f"M?{MONTH}"
INFERRED_FORMATS = (
    TimestampFormat("year month day", f"{YEAR} {_ANY_MONTH} {DAY}", "$1-$2-$3"),
    TimestampFormat("year month day", rf"{YEAR}(\d\d)(\d\d)", "$1-$2-$3"),
    TimestampFormat("month day year", f"{_ANY_MONTH} {DAY} {YEAR}", "$3-$1-$2"),
    TimestampFormat("day month year", f"{DAY} {_ANY_MONTH} {YEAR}", "$3-$2-$1"),
    TimestampFormat("month day year", f"{_ANY_MONTH} {DAY} {SHORT_YEAR}", "20$3-$1-$2"),
    TimestampFormat("day month year", f"{DAY} {_ANY_MONTH} {SHORT_YEAR}", "20$3-$2-$1"),
)


def infer_timestamp(text: Column | str) -> Column:
    """Parse free-form text into a struct of the inferred ``ts`` and its date field ``order``."""
    normalized = F.regexp_replace(
        F.lower(F.trim(text)), _COMPACT_TIMESTAMP, "$1 $2:$3:$4"
    )
    return evaluate_once(F.regexp_replace(normalized, _FILLER, " "), _guess)


def _guess(text: Column) -> Column:
    def parse_candidates(date_text: Column) -> Column:
        return F.array(*[F.to_date(fmt.read(date_text)) for fmt in INFERRED_FORMATS])

    def select_first_valid(candidates: Column) -> Column:
        date = F.get(F.array_compact(candidates), 0)
        ts = F.concat(
            date.cast("string"), F.lit(" "), _extract_time_of_day(text)
        ).try_cast("timestamp_ntz")
        order = F.get(
            texts(fmt.name for fmt in INFERRED_FORMATS),
            F.array_position(candidates, date) - 1,
        )
        return F.struct(ts.alias("ts"), order.alias("order"))

    return evaluate_once(
        evaluate_once(_normalize_date_text(text), parse_candidates), select_first_valid
    )


def _normalize_date_text(text: Column) -> Column:
    """Strip the time of day and normalize the date to numbers separated by single spaces."""
    month_abbrs = texts(name[:3] for name in MONTH_NAMES)
    month = F.array_position(
        month_abbrs, F.substring(F.regexp_extract(text, _MONTH_WORD, 1), 1, 3)
    )
    month_token = F.concat(F.lit(" M"), month.cast("string"), F.lit(" "))
    date_text = F.regexp_replace(
        F.regexp_replace(text, _TIME_OF_DAY, " "), F.lit(_MONTH_WORD), month_token
    )
    return F.trim(F.regexp_replace(date_text, r"[\s,./-]+", " "))


def _extract_time_of_day(text: Column) -> Column:
    """Extract the time of day in 24-hour format, defaulting to midnight."""
    hour, minute, second, am_pm = (
        F.nullif(F.regexp_extract(text, _TIME_OF_DAY, group), F.lit(""))
        for group in (1, 2, 3, 4)
    )
    hour = F.zeroifnull(hour.cast("int"))
    hour_offset = F.when((am_pm == "p") & (hour < 12), 12).when(
        (am_pm == "a") & (hour == 12), -12
    )
    minute_second = [F.coalesce(part, F.lit("00")) for part in (minute, second)]
    return F.concat_ws(
        ":", (hour + F.zeroifnull(hour_offset)).cast("string"), *minute_second
    )
