"""Text expressions: trimming, tokenising and single characters."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped around fields of key/value lines: blank, tab, CR.
FIELD_BLANKS = " \t\r"

# Unicode white space as Python's str.split() sees it: ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, NEL, no-break space and the
# Unicode space separators, line and paragraph separators.
WHITESPACE_CLASS = (
    "[\\t\\n\\x{0b}\\x{0c}\\r\\x{1c}-\\x{1f} \\x{85}\\x{a0}\\x{1680}"
    "\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"
)

# A word for counting: a maximal run of Unicode letters.
LETTER_RUN = "\\p{L}+"


def blank_trim(col: Column | str) -> Column:
    """Strip blanks, tabs and carriage returns from both ends."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(FIELD_BLANKS))


def letter_words(col: Column | str) -> Column:
    """Array of lower-cased letter runs; NULL text gives an empty array."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(
        F.regexp_extract_all(F.lower(c), F.lit(LETTER_RUN), 0),
        F.array().cast("array<string>"),
    )


def whitespace_tokens(col: Column | str) -> Column:
    """Tokens between runs of Unicode white space, kept exactly as written."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, WHITESPACE_CLASS), lambda t: t != F.lit(""))


def first_char(col: Column | str) -> Column:
    """First code point of a string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, 1)


def last_char(col: Column | str) -> Column:
    """Last code point of a string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, -1, 1)


def key_fields(col: Column | str, sep: str, start: int, end: int | None = None) -> Column:
    """Fields ``start..end`` (1-based, inclusive; to the end without ``end``), joined by ``sep``."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, re.escape(sep))
    length = (F.size(parts) - F.lit(start - 1)) if end is None else F.lit(end - start + 1)
    return F.array_join(F.slice(parts, F.lit(start), length), sep)
