"""Counting quotient filters: exact counts of short id sequences in little more space than the ids carry.

A key is up to three ids of ``bits`` bits each.  An invertible permutation spreads the keys evenly; the first third of the result is the
quotient, the rest the remainder.  A filter lists its keys by quotient and stores only the steps from one quotient to the next, the
whole remainders and the counts.  Since the remainder is kept in full and the permutation can be undone, no two keys are ever confused.
Sorted filters are merged by adding up the counts of equal keys.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quarry.llm.words import mix

ROUNDS = 6
_HEAD = struct.Struct("<IQ")


def _scramble(x: np.ndarray, y: np.ndarray, turn: int, bits: int) -> np.ndarray:
    return mix((x | y << np.uint64(32)) + np.uint64(turn + 1)) >> np.uint64(64 - bits)


def spread(ids: Sequence[np.ndarray], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotients and remainders of keys given as three columns of ids below ``2**bits``."""
    a, b, c = ids
    for turn in range(ROUNDS):
        a, b, c = b, c, a ^ _scramble(b, c, turn, bits)
    return a, b << np.uint64(bits) | c


def gathered(quotients: np.ndarray, remainders: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The three columns of ids that ``spread`` took."""
    a, b, c = quotients, remainders >> np.uint64(bits), remainders & np.uint64((1 << bits) - 1)
    for turn in reversed(range(ROUNDS)):
        a, b, c = c ^ _scramble(a, b, turn, bits), a, b
    return a, b, c


@dataclass
class QuotientFilter:
    """Counts of distinct keys, sorted by quotient and remainder; ``bits`` is the width of one id, at most 32."""

    bits: int
    quotients: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, bits: int, quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray | None = None) -> QuotientFilter:
        """Add up the ``counts`` (default: 1 each) of equal keys."""
        order = np.lexsort((remainders, quotients))
        q, r = quotients[order], remainders[order]
        first = np.flatnonzero(np.concatenate([[True], (q[1:] != q[:-1]) | (r[1:] != r[:-1])])[: len(q)])
        sums = np.diff(np.append(first, len(q))) if counts is None else np.add.reduceat(counts[order], first) if len(q) else counts
        return cls(bits, q[first], r[first], sums.astype(np.uint64))

    @classmethod
    def merge(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        parts = zip(*((x.quotients, x.remainders, x.counts) for x in filters), strict=True)
        return cls.build(filters[0].bits, *map(np.concatenate, parts))

    def ranges(self, range_bits: int) -> list[tuple[int, QuotientFilter]]:
        """The parts of the filter whose quotients share their first ``range_bits`` bits, with the number these form."""
        part = (self.quotients >> np.uint64(self.bits - range_bits)).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        return [(int(part[a]), QuotientFilter(self.bits, self.quotients[a:b], self.remainders[a:b], self.counts[a:b])) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]

    def to_bytes(self) -> bytes:
        """For each key the step from the last quotient, the remainder in as many bytes as it needs, and the count."""
        width = -(-2 * self.bits // 8)
        rest = np.ascontiguousarray(self.remainders.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width]
        steps = np.diff(self.quotients, prepend=np.uint64(0))
        return b"".join([_HEAD.pack(self.bits, len(self.counts)), rest.tobytes(), packed(steps), packed(self.counts)])

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        bits, n = _HEAD.unpack_from(data)
        at, width = _HEAD.size, -(-2 * bits // 8)
        rest = np.zeros((n, 8), np.uint8)
        rest[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
        steps, at = unpacked(data, n, at + n * width)
        counts, _ = unpacked(data, n, at)
        return cls(bits, np.cumsum(steps, dtype=np.uint64), rest.view("<u8")[:, 0].astype(np.uint64), counts)


def packed(values: np.ndarray) -> bytes:
    """Mostly small numbers in one byte each; those above 254 take eight more at the end."""
    return np.minimum(values, 255).astype(np.uint8).tobytes() + values[values > 254].astype("<u8").tobytes()


def unpacked(data: bytes, n: int, at: int) -> tuple[np.ndarray, int]:
    """``n`` packed numbers that start at ``at``, and where they end."""
    values = np.frombuffer(data, np.uint8, n, at).astype(np.uint64)
    large = np.flatnonzero(values == 255)
    values[large] = np.frombuffer(data, "<u8", len(large), at + n)
    return values, at + n + 8 * len(large)
