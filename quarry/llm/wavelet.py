"""Wavelet matrix: a sequence of token ids stored as bit-planes with rank counts.

The ids are split into one plane per bit, highest first.  After each plane the sequence is reordered
by that bit, zeros first, so that every plane answers rank queries for the next.  The planes take as many bits as the
ids themselves; the counts, one per 512 bits, add 6 %.  Single tokens, counts and positions of a token
are found without decoding the rest.
"""

from __future__ import annotations

import struct

import numpy as np

_BLOCK = 512
_HEAD = struct.Struct("<4sIQ")
_MAGIC = b"WVM1"


def _by_bit(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the unset bits and of the set bits."""
    return np.flatnonzero(~bits), np.flatnonzero(bits)


class WaveletMatrix:
    """Random access, counting and occurrence lookup over one packed sequence."""

    def __init__(self, n: int, planes: np.ndarray, ranks: np.ndarray):
        self.n, self.planes, self.ranks = n, planes, ranks
        self.zeros = n - ranks[:, -1].astype(np.int64)

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        n, width = len(tokens), max(1, int(tokens.max(initial=0)).bit_length())
        blocks = -(-n // _BLOCK)
        planes = np.zeros((width, blocks * _BLOCK // 8), np.uint8)
        ranks = np.zeros((width, blocks + 1), np.uint32)
        current = tokens.astype(np.uint16 if width <= 16 else np.uint32)
        for k in range(width):
            bits = (current >> (width - 1 - k) & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            planes[k, : len(packed)] = packed
            np.cumsum(np.bitwise_count(planes[k].view(np.uint64)).reshape(blocks, 8).sum(1), out=ranks[k, 1:])
            unset, ones = _by_bit(bits)
            current = np.concatenate([current.take(unset), current.take(ones)])
        return cls(n, planes, ranks)

    def to_bytes(self) -> bytes:
        return _HEAD.pack(_MAGIC, len(self.planes), self.n) + self.ranks.tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, width, n = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        blocks = -(-n // _BLOCK)
        ranks = np.frombuffer(data, np.uint32, width * (blocks + 1), _HEAD.size).reshape(width, blocks + 1)
        planes = np.frombuffer(data, np.uint8, offset=_HEAD.size + ranks.nbytes).reshape(width, blocks * _BLOCK // 8)
        return cls(n, planes, ranks)

    def tokens(self) -> np.ndarray:
        """The whole sequence, undoing the reordering from the last plane to the first."""
        width = len(self.planes)
        current = np.zeros(self.n, np.uint16 if width <= 16 else np.uint32)
        for k in reversed(range(width)):
            bits = np.unpackbits(self.planes[k], count=self.n, bitorder="little").astype(bool)
            before = np.empty_like(current)
            current[self.zeros[k] :] |= current.dtype.type(1 << (width - 1 - k))
            unset, ones = _by_bit(bits)
            before[unset] = current[: self.zeros[k]]
            before[ones] = current[self.zeros[k] :]
            current = before
        return current.astype(np.uint32)

    def _ones(self, k: int, i: int) -> int:
        """Set bits of plane ``k`` before position ``i``."""
        block = i // _BLOCK
        rest = np.unpackbits(self.planes[k, block * _BLOCK // 8 : -(-i // 8)], bitorder="little")[: i - block * _BLOCK]
        return int(self.ranks[k, block]) + int(rest.sum())

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        token = 0
        for k in range(len(self.planes)):
            bit = int(self.planes[k, i // 8]) >> (i % 8) & 1
            ones = self._ones(k, i)
            i = int(self.zeros[k]) + ones if bit else i - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie after the last plane."""
        lo, hi = 0, end
        for k in range(len(self.planes)):
            a, b = self._ones(k, lo), self._ones(k, hi)
            lo, hi = (int(self.zeros[k]) + a, int(self.zeros[k]) + b) if token >> (len(self.planes) - 1 - k) & 1 else (lo - a, hi - b)
        return lo, hi

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before ``end`` (default: in the whole sequence)."""
        if token < 0 or token >> len(self.planes) or not self.n:
            return 0
        lo, hi = self._range(token, self.n if end is None else min(end, self.n))
        return hi - lo

    def _select(self, k: int, bit: int, j: int) -> int:
        """Position of the ``j``-th bit of plane ``k`` that equals ``bit``."""
        before = self.ranks[k].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * _BLOCK - before
        block = int(np.searchsorted(before, j, side="right")) - 1
        bits = np.unpackbits(self.planes[k, block * _BLOCK // 8 : (block + 1) * _BLOCK // 8], bitorder="little")
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[j - before[block]])

    def locate(self, token: int, j: int) -> int:
        """Position of the ``j``-th occurrence of ``token``, counted from 0."""
        if not 0 <= j < self.count(token):
            raise IndexError(j)
        i = self._range(token, self.n)[0] + j
        for k in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - k) & 1
            i = self._select(k, bit, i - int(self.zeros[k]) if bit else i)
        return i
