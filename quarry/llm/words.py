"""Hashing of words and word sequences with NumPy, shared by the corpus operators.

A word is a maximal run of bytes outside the ASCII white space 0x20 and 0x09-0x0D.  In UTF-8 these
bytes never occur inside a longer character, so texts are split as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = bytes(x == 32 or 9 <= x <= 13 for x in range(256))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(way: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the odd base, or of its inverse, modulo 2**64."""
    if len(_powers[way]) < n:
        base = _BASE if way == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[way] = np.multiply.accumulate(steps)
    return _powers[way][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span, in time linear in the values and spans."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words start and end."""
    edge = np.ones(len(text) + 2, bool)
    edge[1:-1] = np.frombuffer(text.translate(_SPACE), bool)
    cuts = np.flatnonzero(edge[1:] != edge[:-1])
    return cuts[::2], cuts[1::2]


def word_hashes(text: bytes, fold: bool = False, most: int | None = None) -> np.ndarray:
    """A 64-bit hash of every word; ``most`` adds a second column for its first ``most`` characters, ``fold`` lower-cases A-Z first."""
    starts, ends = word_spans(text)
    if not len(starts):
        return np.zeros((0, 2) if most else 0, np.uint64)
    raw = np.frombuffer(text, np.uint8)
    if most:
        if text.isascii():
            stems = starts + most
        else:
            first = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))  # bytes at which a character starts
            stems = first[np.minimum(np.searchsorted(first, starts) + most, len(first) - 1)]
        starts, ends = starts[:, None], np.stack([ends, np.minimum(ends, stems)], 1)
    return _span_hashes((_LOWER[raw] if fold else raw).astype(np.uint64) + np.uint64(1), starts, ends)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive words; empty if there are fewer words."""
    starts = np.arange(max(0, len(words) - n + 1))
    return _span_hashes(words, starts, starts + n) if len(starts) else np.zeros(0, np.uint64)


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The UTF-8 bytes of a string column, one row at a time; null becomes empty."""
    return (x.as_py() or b"" for x in batch.column(column).cast(pa.binary()))


def folded(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """As ``texts``, with all letters lower-cased."""
    return (x.as_py() or b"" for x in pc.utf8_lower(batch.column(column)).cast(pa.binary()))
