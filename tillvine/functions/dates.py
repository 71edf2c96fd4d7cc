"""Parsers for ``month/day/year hour:minute`` strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month, day, a two- or four-digit year (0000 is not a valid year), and a valid time of day.
MONTH_FIRST_PATTERN = (
    r"^\d\d?/\d\d?/(?!0000)\d\d(?:\d\d)? (?:[01]\d|2[0-3]|\d):[0-5]\d\z"
)

# Two-digit years map to 1950 through 2049.
CENTURY_PIVOT = "50"


def parse_month_first_date(text: Column) -> Column:
    """Parse a string like ``12/1/10 8:26`` as a date; null for other formats or invalid values."""
    return F.when(
        text.rlike(MONTH_FIRST_PATTERN), _to_year_first_date(text).try_cast("date")
    )


def parse_month_first_timestamp(text: Column) -> Column:
    """Like :func:`parse_month_first_date`, but keep the time and return a ``timestamp_ntz``."""
    timestamp_str = F.concat(
        _to_year_first_date(text), F.lit(" "), F.substring_index(text, " ", -1)
    )
    return F.when(
        text.rlike(MONTH_FIRST_PATTERN), timestamp_str.try_cast("timestamp_ntz")
    )


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key that reverses ``timestamp`` order, for structs that mix sort directions."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - timestamp


def _to_year_first_date(text: Column) -> Column:
    """Reformat the date part as ``2010-12-1`` so it can be cast.

    With a datetime pattern, two-digit year parsing depends on the session's parser policy and,
    under the legacy policy, on the current date. A cast depends on neither, and is faster.
    """
    year = F.substring_index(F.substring_index(text, " ", 1), "/", -1)
    century = (
        F.when(F.octet_length(year) == 4, "")
        .when(year < CENTURY_PIVOT, "20")
        .otherwise("19")
    )
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    return F.concat(century, year, F.lit("-"), month_and_day)
