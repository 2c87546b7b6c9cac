"""Text helpers: missing-token handling and Unicode-aware trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.schema import MISSING_TOKENS, WHITESPACE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, tokens: list[str] = MISSING_TOKENS) -> Column:
    """True when the value is null or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(tokens)


def null_if_missing(c: str | Column, tokens: list[str] = MISSING_TOKENS) -> Column:
    """The value itself, or null when it is a missing-value token; nothing is trimmed."""
    c = _col(c)
    return F.when(~c.isin(tokens), c)


def strip_ws(c: str | Column) -> Column:
    """Remove Unicode white space (and U+001C..U+001F) from both ends.

    ``F.trim`` removes only ASCII spaces; a character-set ``btrim`` matches the
    stripping rules of the delivered files without a regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))
