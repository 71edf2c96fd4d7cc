"""Escape and unescape file names that Spark's readers would skip or fail on.

Spark treats names that start with ``_`` or ``.`` or end in ``._COPYING_`` as internal files, and
Hadoop parses a colon as a URI scheme delimiter. These characters are escaped as ``~x`` plus their
hex code. A literal tilde is also escaped if it would be read as the start of an escape sequence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPE_PATTERN = re.compile(r"(?<![^/])[_.]|\.(?=_COPYING_)|:|~(?=x(?:5F|2E|3A|7E))")


def escape_path(path: str) -> str:
    """Return the escaped relative path used to store ``path``."""
    return _ESCAPE_PATTERN.sub(lambda match: _escape_char(match[0]), path)


def unescape_path(path_col: Column) -> Column:
    """Reverse :func:`escape_path` on a column of paths."""
    for char in "_.:~":
        path_col = F.replace(path_col, F.lit(_escape_char(char)), F.lit(char))
    return path_col


def _escape_char(char: str) -> str:
    return f"~x{ord(char):02X}"
