"""Text expressions shared by the symbol and news operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that a full strip removes (Spark's trim removes spaces only).
_EDGE_SPACE = r"^\s+|\s+$"
# A ticker-like search term: upper-case letters, digits, '&', '.' or '-', four or more.
TICKER_LIKE = r"^[A-Z0-9&.\-]{4,}\z"
# At least one ASCII letter.
HAS_ASCII_LETTER = r"[A-Za-z]"


def strip(c: Column) -> Column:
    """Remove surrounding white space of any kind (tabs, newlines, spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def trim_spaces(c: Column) -> Column:
    """Remove surrounding space characters only."""
    return F.trim(c)


def literal_contains(haystack: Column, needle: Column) -> Column:
    """True when ``needle`` occurs as literal text in ``haystack`` (no wildcards)."""
    return F.instr(haystack, needle) > 0
