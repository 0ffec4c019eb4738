"""Phrase mining against a count of all phrases, and the filter it counts with (all texts are made up for the test)."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from quarry.llm.collocations import phrase_collocations
from quarry.llm.quotient_filter import QuotientFilter, gathered, spread

SCHEMA = "doc_id long, lang string, text string, word string, n int"


def all_phrases(rows, least, most, share):
    lower = {x: x + 32 for x in range(65, 91)}
    counts = defaultdict(Counter)
    for _, lang, text, *_ in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", (text or "").translate(lower)):
            w = re.findall(r"[^ \t]+", piece)
            counts[lang or "und"].update(tuple(w[k : k + n]) for n in (1, 2, 3) for k in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {part for p, a in found.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= share * f[part]}
        n = sum(a for p, a in f.items() if len(p) == 1)
        scored = []
        for p in found.keys() - inside:
            score, _, left, right = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def test_phrases_match_a_count_of_all(spark):
    draw = random.Random(3)
    fixed = ["new york city", "of the", "São Paulo", "ß 漢字", "a a a a a", "x.y Z"]
    line = lambda: " ".join(draw.choice(fixed) if draw.random() < 0.4 else f"W{int(draw.expovariate(0.1))}" for _ in range(draw.randrange(40)))
    rows = [(k, [None, "en", "de", "und"][k % 4], line() + draw.choice([". ", ",", "\t", "\r\n", " "]) + line(), "x", 1) for k in range(400)]
    rows += rows[:5] + [(None, "en", None, None, None), (1, "en", "", "", 0), (2, "en", " \t.\n", "", 0), (3, "en", " ".join(["long", "text"] * 5000), "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for most in (2000, 7):
        got = sorted(tuple(x) for x in phrase_collocations(docs, most=most).collect())
        assert got == all_phrases(rows, 10, most, 50)


def test_without_frequent_phrases(spark):
    assert phrase_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrase_collocations(spark.createDataFrame([(1, "en", "one two", "", 0)], SCHEMA)).count() == 0


def test_filters_lose_nothing():
    draw = np.random.default_rng(1)
    for bits in (3, 17, 32):
        ids = [draw.integers(0, min(1 << bits, 50), 5000).astype(np.uint64) for _ in range(3)]
        assert all((x == y).all() for x, y in zip(gathered(*spread(ids, bits), bits), ids, strict=True))
        parts = [QuotientFilter.build(bits, *spread([x[a:b] for x in ids], bits)) for a, b in ((0, 2000), (2000, 2001), (2001, 5000))]
        stored = [QuotientFilter.from_bytes(y.to_bytes()) for x in parts for _, y in x.ranges(2)]
        both = QuotientFilter.merge(stored)
        keys = zip(*(x.tolist() for x in gathered(both.quotients, both.remainders, bits)), strict=True)
        assert dict(zip(keys, both.counts.tolist(), strict=True)) == Counter(zip(*(x.tolist() for x in ids), strict=True))


def test_large_counts_are_kept():
    key = np.array([1, 1, 2], np.uint64)
    own = QuotientFilter.build(8, key, key, np.array([254, 1, 1 << 40], np.uint64))
    assert QuotientFilter.from_bytes(own.to_bytes()).counts.tolist() == [255, 1 << 40]
