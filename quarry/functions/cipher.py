"""Shift (Caesar) cipher on the letters A-Z as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Expected order of letters in the corpus language, most frequent first.
ENGLISH_PROFILE = "ETAOINSRHDLUCMFYWGPBVKXQJZ"


def _key(key: Column | int) -> Column:
    return key if isinstance(key, Column) else F.lit(int(key))


def shifted_alphabet(key: int) -> str:
    """The substitution alphabet that moves each letter forward by ``key``."""
    k = key % 26
    return ALPHABET[k:] + ALPHABET[:k]


def _translate(text: Column, key: int) -> Column:
    return F.translate(text, ALPHABET, shifted_alphabet(key))


def shift_letters(text: Column, key: Column | int) -> Column:
    """Move every A-Z letter forward by ``key`` (mod 26); other characters pass through.

    Each of the 26 shifts is a ``translate`` with literal alphabets, whose
    lookup table Spark builds once per task; a per-row key picks its branch
    of a CASE, so only one translation runs per row.
    """
    if not isinstance(key, Column):
        return _translate(text, int(key))
    k = F.pmod(key, F.lit(26))
    out = None
    for i in range(26):
        out = (F.when(k == i, _translate(text, i))) if out is None else out.when(k == i, _translate(text, i))
    return out


def all_shifts(text: Column) -> Column:
    """Array of the text under every shift 0-25 (index i holds the shift forward by i)."""
    return F.array(*[_translate(text, i) for i in range(26)])


def encode(text: Column, key: Column | int) -> Column:
    """Upper-case (Unicode full mapping, so ß becomes SS), then shift forward by ``key``."""
    return shift_letters(F.upper(text), _key(key))


def decode(text: Column, key: Column | int) -> Column:
    """Upper-case, then shift back by ``key``: the inverse of ``encode`` up to case."""
    return shift_letters(F.upper(text), -_key(key))
