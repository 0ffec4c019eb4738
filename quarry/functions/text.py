"""Token rule and string normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token class: a maximal run of ASCII codes 65-122 (A-Z, the six symbols [ \ ] ^ _ `
# and a-z), the digits 0-9, apostrophe and hyphen.  Everything else separates tokens.
TOKEN_PATTERN = r"[A-z0-9'\-]+"

# Characters removed from both ends by ``strip_whitespace``: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Array of the pattern's matches, left to right; null text gives null (no tokens)."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), 0)


def space_pieces(c: Column | str) -> Column:
    """Split at every single space; empty pieces are kept (a limit of -1)."""
    return F.split(_col(c), " ", -1)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only spaces)."""
    return F.call_function("btrim", _col(c), F.lit(WHITESPACE))


def fold_case(c: Column | str, case: str = "lower") -> Column:
    """Lower- or upper-case by Unicode case mapping (upper turns ß into SS)."""
    if case == "lower":
        return F.lower(_col(c))
    if case == "upper":
        return F.upper(_col(c))
    raise ValueError(f"case must be 'lower' or 'upper', not {case!r}")


def characters(c: Column | str) -> Column:
    """Array of the single characters of a string."""
    return F.split(_col(c), "")
