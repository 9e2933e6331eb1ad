"""Splitting and trimming of raw text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by space, tab, line feed, carriage return or form feed.
WORD_PATTERN = r"[^ \t\n\r\f]+"

# ASCII control characters 0x00-0x1F and the space (0x20).
_SPACE_AND_CONTROL_CHARS = "".join(map(chr, range(0x21)))


def words(text: Column | str) -> Column:
    """Tokenize text on whitespace, preserving order, case and punctuation."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def trim_blanks(text: Column | str) -> Column:
    """Strip leading and trailing spaces and control characters; ``trim`` strips only spaces."""
    return F.btrim(text, F.lit(_SPACE_AND_CONTROL_CHARS))


def split_fields(line: Column | str, separator: str, num_fields: int) -> Column:
    """Split on a literal separator into ``num_fields`` fields, plus one for any remainder."""
    if not separator:
        raise ValueError("the separator must not be empty")
    return F.split(line, re.escape(separator), num_fields + 1)


def is_missing(text: Column) -> Column:
    """Return true if the text is null or empty."""
    return text.isNull() | (text == "")
