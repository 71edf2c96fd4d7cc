"""Parse numbers, CSV fields and column names from untrusted text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with optional sign and surrounding spaces; decimals may add a point and an exponent.
INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
DECIMAL_CHARACTERS = "0123456789.-+eE "


def is_integer(text: Column) -> Column:
    """Return whether ``text`` is an integer written in ASCII digits."""
    return text.rlike(INTEGER_PATTERN)


def is_decimal(text: Column) -> Column:
    """Return whether ``text`` is a number such as ``12``, ``+3``, ``.85`` or ``1e2``."""
    return text.rlike(DECIMAL_PATTERN)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal forms. All contain
    characters outside ``DECIMAL_CHARACTERS``, which is much cheaper to check than the full regex.
    """
    return F.when(
        F.ltrim(text, F.lit(DECIMAL_CHARACTERS)) == "", text.try_cast("double")
    )


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or all spaces."""
    return F.trim(text) == ""


def normalise_column_name(name: Column) -> Column:
    """Convert a header field to a column name by replacing spaces with underscores."""
    return F.replace(name, F.lit(" "), F.lit("_"))


def column_key(name: Column) -> Column:
    """Return the normalised, lowercase name used for case-insensitive header matching."""
    return F.lower(normalise_column_name(name))


def split_csv_line(line: Column, separator: str) -> Column:
    """Split a CSV line into a variable-length array of fields, removing enclosing quotes.

    Unlike ``from_csv``, this needs no schema and distinguishes empty fields from missing ones.
    """
    escaped_sep = re.escape(separator)
    field_pattern = rf'\G("[^"]*+(?:""[^"]*+)*+"|[^{escaped_sep}]*+){escaped_sep}'
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, escaped_sep)
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"')
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
