"""Unicode-aware string helpers. None of them applies Unicode normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    substring,
    when,
)

from tickerloom.functions.columns import ColumnOrName, as_column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or only whitespace."""
    return strip(empty_if_null(text)) == ""


def first_word(text: ColumnOrName) -> Column:
    """Return the first whitespace-delimited word, or an empty string if there is none."""
    return regexp_extract(text, r"\P{IsWhite_Space}+", 0)


def nth_word(text: ColumnOrName, position: int) -> Column:
    """Return the whitespace-delimited word at 1-based `position`, or null if out of range."""
    return get(regexp_extract_all(text, lit(r"\P{IsWhite_Space}+"), 0), position - 1)


def words(text: ColumnOrName) -> Column:
    """Extract all tokens made of letters, numbers and underscores, in order."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}_]+"), 0)


def truncate_text(text: ColumnOrName, width: int) -> Column:
    """Limit text to `width` code points for a table cell, ending with an ellipsis if truncated."""
    truncated = concat(substring(text, 1, width - 1), lit("…"))
    return when(length(text) > width, truncated).otherwise(as_column(text))


def append_note(notes: ColumnOrName, note: str) -> Column:
    """Append `note` to the pipe-separated ledger notes."""
    return concat(empty_if_null(notes), lit(f" | {note}"))
