"""Memory that the selection scores need for a block of words."""

from __future__ import annotations

import tracemalloc

import numpy as np

from quarry.llm.language_scoring import _Block


def test_pairs_of_a_block_are_counted_in_little_memory():
    n, vocabulary = 1 << 19, 50_000
    draw = np.random.default_rng(1)
    words = draw.integers(0, 1 << 63, vocabulary, np.uint64)
    places = draw.integers(0, vocabulary, n).astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()
    sizes, target = [n // 4] * 4, [True, False, False, True]
    tracemalloc.start()
    found = [uses.sum(1).tolist() for _, uses, *_ in _Block(sizes, target, words.tobytes(), places).slices()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.sum(found, axis=0).tolist() == [n - 2, n - 2]
    assert peak < 60 * n
