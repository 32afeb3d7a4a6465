"""Mixed-format timestamp parsing and date/time helpers independent of the session time zone."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellkpi.functions.literals import texts

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

YEAR = r"((?!0000)\d{4})"
SHORT_YEAR = r"(\d{2})"
MONTH = r"(0?[1-9]|1[0-2])"
DAY = r"(\d{1,2})"
_TIME_OF_DAY = r"( \d{1,2}:\d{2}(?::\d{2})?)?"
_ISO_TIME_OF_DAY = r"(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)?"


class TimestampFormat(NamedTuple):
    """A timestamp format: a full-match regex and a replacement putting its groups in ISO order."""

    name: str
    pattern: str
    as_iso: str | None = None

    def read(self, text: Column) -> Column:
        """Parse ``text``, returning null if it does not match or is not a valid timestamp."""
        anchored_pattern = rf"\A{self.pattern}\z"
        iso_text = (
            F.regexp_replace(text, anchored_pattern, self.as_iso)
            if self.as_iso
            else text
        )
        return F.when(text.rlike(anchored_pattern), iso_text.try_cast("timestamp_ntz"))


# Formats that call systems are known to produce, in priority order.
KNOWN_FORMATS = (
    TimestampFormat("yyyy-MM-dd", rf"{YEAR}-\d\d-\d\d{_ISO_TIME_OF_DAY}"),
    TimestampFormat("M/d/yyyy", f"{MONTH}/{DAY}/{YEAR}{_TIME_OF_DAY}", "$3-$1-$2$4"),
    TimestampFormat(
        "M/d/yy", f"{MONTH}/{DAY}/{SHORT_YEAR}{_TIME_OF_DAY}", "20$3-$1-$2$4"
    ),
    TimestampFormat("d/M/yyyy", f"{DAY}/{MONTH}/{YEAR}{_TIME_OF_DAY}", "$3-$2-$1$4"),
)


def parse_timestamp(
    text: Column | str, formats: Sequence[TimestampFormat] = KNOWN_FORMATS
) -> Column:
    """Parse with the first format that yields a valid timestamp. Invalid input never raises.

    Formats are selected by regex because a failing ``to_timestamp`` costs an exception per row.
    """
    trimmed = F.trim(text)
    return F.coalesce(*[fmt.read(trimmed) for fmt in formats])


def day_name(timestamp: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return F.get(texts(WEEKDAYS), F.weekday(timestamp))


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add wall-clock hours to a timezone-naive timestamp."""
    return F.timestamp_add("HOUR", F.lit(hours), timestamp)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock hours between two hour-aligned, timezone-naive timestamps."""
    return 24 * F.datediff(end, start) + F.hour(end) - F.hour(start)


def start_of_hour(timestamp: Column | str) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    return add_hours(F.to_date(timestamp).cast("timestamp_ntz"), F.hour(timestamp))
