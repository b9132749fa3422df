"""Text handling of raw log lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE_PATTERN = "['\"]"
"""Single (U+0027) and double (U+0022) quotes; both are stored as ``&quot``."""

QUOTE_REPLACEMENT = "&quot"
"""The escape the loader writes in place of a quote, without a semicolon."""

FIELD_PATTERN = r"\P{IsWhite_Space}+"
"""A field is a maximal run of characters without the Unicode White_Space
property, so tab, CR and U+00A0 separate fields as a space does."""


def strip_final_cr(col: Column) -> Column:
    """Remove one trailing carriage return (CRLF line endings)."""
    return F.regexp_replace(col, "\r\\z", "")


def escape_quotes(col: Column) -> Column:
    """Replace every ``'`` and ``"`` with ``&quot``; nothing else changes."""
    return F.regexp_replace(col, QUOTE_PATTERN, QUOTE_REPLACEMENT)


def split_fields(col: Column) -> Column:
    """Whitespace-separated fields as ``array<string>``, never with empty
    entries; an empty or blank line gives an empty array."""
    return F.regexp_extract_all(col, F.lit(FIELD_PATTERN), 0)
