"""Order-sensitive fingerprints against a plain version for one text (all texts are made up for the test)."""

import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from quarry.llm.edit_fingerprints import fingerprint_text, likeness, with_fingerprints


def chained(*values):
    """Spark's hash of several columns: each one's hash is the seed of the next."""
    seed = 42
    for x in values:
        seed = xxhash.xxh64(x, seed).intdigest()
    return seed


def half(x):
    """The low half of a hash as Spark reads it back: a signed number, as eight bytes."""
    return ((x & 0xFFFFFFFF) - (x >> 31 & 1) * (1 << 32)).to_bytes(8, "little", signed=True)


def plain_fingerprint(text):
    words = re.findall(r"[\x21-෿]{1,16}|[^ \t\n\x0b\f\r]", text or "")
    seen, bins = Counter(), {}
    for place in range(max(len(words) - 1, min(1, len(words)))):
        run = half(chained(*(x.encode() for x in words[place : place + 2])))
        mark = (chained(run, seen[run].to_bytes(4, "little")) if seen[run] else int.from_bytes(run, "little")) & 0xFFFFFFFF
        seen[run] += 1
        bins.setdefault(mark >> 26, []).append((mark, place))
    out = {}
    for k, marks in bins.items():
        kept = sorted(sorted(marks)[:2], key=lambda x: x[1])
        out[k << 18 | chained(*(half(m) for m, _ in kept)) >> 46] = None
    return set(out)


def test_fingerprints_match_a_plain_version(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choice(["a", "b", "the", f"word{draw.randrange(90)}"]) for _ in range(n)) for n in (1, 2, 3, 30, 400, 20_000)]
    texts += [None, "", " \n", "漢字かな交じり文", "x" * 500, "a a a a", texts[3], texts[3].replace(" ", "\n")]
    rows = spark.createDataFrame([(k, x, "kept", 1) for k, x in enumerate(texts)], "`row` long, text string, `words` string, `a.b` int")
    found = with_fingerprints(rows).orderBy("row").collect()
    assert [(x.row, x.text, x.words, x["a.b"]) for x in found] == [(k, x, "kept", 1) for k, x in enumerate(texts)]
    for x in found:
        assert len(x.fingerprint) == len(set(x.fingerprint))
        assert set(x.fingerprint) == plain_fingerprint(x.text)
    assert with_fingerprints(rows.limit(0)).count() == 0


def test_likeness_follows_edits_and_order(spark):
    draw = random.Random(9)
    words = [f"w{draw.randrange(10**6)}" for _ in range(1000)]
    changed = [*words[:500], "new", *words[501:]]
    moved = [w for k in range(0, 1000, 10) for w in words[990 - k : 1000 - k]]  # the same runs of ten words, backwards
    other = [f"v{k}" for k in range(1000)]
    rows = with_fingerprints(spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate((words, changed, moved, other, []))], "k int, text string"))
    pairs = rows.where("k = 0").select(F.col("fingerprint").alias("a")).crossJoin(rows).select("k", likeness(F.col("a"), F.col("fingerprint")).alias("near"), fingerprint_text(F.col("fingerprint")).alias("text"))
    near = {x.k: x.near for x in pairs.collect()}
    assert near[0] == 1 and near[1] > 0.9 and near[3] == near[4] == 0
    assert near[2] < 0.1
    assert {len(x.text) for x in pairs.where("k < 4").collect()} == {64 * 6}
    empty = rows.where("k = 4").select(likeness(F.col("fingerprint"), F.col("fingerprint")))
    assert empty.first()[0] == 1
