"""Personal data in texts: strict patterns, plus looser candidates that boosted trees accept.

Generators propose every span that could be an e-mail address, an IP address, a card or a phone number, overlaps included.
Spans that pass the strict patterns are always reported.  They also teach the trees, from format and context alone, what
such data look like; candidates that can't be personal data teach them what to reject.  The trees then judge those in between and accept
the ones above a threshold for each kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.boosting import BoostedTrees, boost, quantiles
from quarry.operators.components import stored
from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[+(]?[0-9](?:[ ()./-]{0,3}[0-9]){6,}")
_REST = re.compile(r"[^\s@,;<>\"]*")
CANDIDATES = "array<struct<kind:int,start:int,end:int,base:boolean,features:array<int>>>"
SPANS = "array<struct<kind:int,start:int,end:int,base:boolean>>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(x) for x in reversed(digits)]
    return sum(values[::2] + [x * 2 - 9 * (x > 4) for x in values[1::2]]) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all data that pass the strict patterns; each kind is searched for by itself."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((0, start, domain.end()))
            last = domain.end()
        else:
            last = at + 1
        at = text.find("@", last)
    for chain in _DOTTED.finditer(text):
        place, parts = chain.start(), chain[0].split(".")
        for k in range(0, len(parts) - 3, 4):
            part = parts[k : k + 4]
            size = sum(map(len, part)) + 3
            if all(len(x.lstrip("0")) < 4 and int(x[-4:]) < 256 for x in part):
                found.append((1, place, place + size))
            place += size + 1
    for number in _CARD.finditer(text):
        digits = number[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *number.span()))
    for number in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, number[0])) <= 15:
            found.append((3, *number.span()))
    return found


def loose_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Further candidates: anything around an ``@``, chains of dotted numbers, and long numbers with separators."""
    at = text.find("@")
    low = 0
    while at >= 0:
        start = at
        while start > low and not text[start - 1].isspace():
            start -= 1
        end = _REST.match(text, at + 1).end()
        if start < at < end - 1:
            yield 0, start, end
        low = at + 1
        at = text.find("@", low)
    for chain in _DOTTED.finditer(text):
        if chain[0].count(".") >= 3:
            yield 1, *chain.span()
    for number in _NUMBER.finditer(text):
        yield (3 if number[0][0] in "+(" or "(" in number[0] else 2), *number.span()


def features(text: str, kind: int, start: int, end: int) -> list[int]:
    """Context and format of a candidate, then its number of digits, which only says what may teach the trees.

    The context comes first, since trees take the first of several features that tell the labels apart equally well.  Counts stop where a
    country code would make the difference.
    """
    span, before, after = text[start:end], text[max(0, start - 12) : start], text[end : end + 2]
    groups = re.split(r"[^0-9]+", span[:80])
    digits = min(sum("0" <= x <= "9" for x in span), 50)
    return [
        kind,
        int("$" in before or "%" in after or "€" in after),
        int("=" in before or '"' in before),
        int(before[-1:].isalnum()) + 2 * int(before[-1:] in ("_", ".", "-", "/", "=")),
        int(after[:1].isalnum()) + 2 * int(after[:1] in ("_", "@", "/", "=")),
        min(digits, 10),
        min(span.count("."), 4),
        min(span.count(" ") + span.count("-"), 2),
        min(span.count("("), 4),
        max(map(len, groups)),
        digits,
    ]


def doubtful(found: np.ndarray) -> np.ndarray:
    """Which rows of features, as long as they aren't strict finds, may or may not be personal data and so teach nothing.

    These are addresses whose domain has a dot, and card and phone numbers of a possible length that touch no word and are no price.
    """
    kind, digits, dots = found[:, 0], found[:, -1], found[:, 6]
    alone = (found[:, 1:5] == 0).all(1)
    number = (kind == 2) & (digits >= 12) & (digits <= 19) | (kind == 3) & (digits >= 9) & (digits <= 15)
    return (kind == 0) & (dots > 0) | number & alone


def candidates(text: str) -> list[tuple[int, int, int, bool, list[int]]]:
    """All candidates of a text, the strict ones first."""
    strict = strict_spans(text)
    loose = sorted(set(loose_spans(text)) - set(strict))
    return [(*x, known, features(text, *x)) for known, part in ((True, strict), (False, loose)) for x in part]


@dataclass
class SpanModel:
    trees: BoostedTrees
    thresholds: list[float]

    def accepted(self, found: list[dict]) -> list[dict]:
        """Strict candidates, and the best others that reach their threshold and overlap no span taken before."""
        taken = [x for x in found if x["base"]]
        rest = [x for x in found if not x["base"]]
        if rest:
            used = np.zeros(max(x["end"] for x in found), bool)
            for x in taken:
                used[x["start"] : x["end"]] = True
            scores = self.trees.scores(np.array([x["features"][:-1] for x in rest]))
            for k in np.argsort(-scores, kind="stable"):
                x = rest[k]
                if scores[k] >= self.thresholds[x["kind"]] and not used[x["start"] : x["end"]].any():
                    taken.append(x)
                    used[x["start"] : x["end"]] = True
        return sorted(taken, key=lambda x: (x["start"], x["kind"]))


def fit_spans(found: DataFrame, recall: float = 0.9) -> SpanModel:
    """Train on all candidates of all documents.

    Features are small whole numbers, so candidates with the same ones are counted together and only the different ones reach the trees.
    A kind's threshold lies halfway between what ``recall`` of its strict spans reach and what as many of the others stay below, and is at least
    0.5; a kind without strict spans accepts none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pc.list_flatten(batch.column("found"))
            if len(spans):
                x = pc.list_flatten(spans.field("features")).to_numpy().reshape(len(spans), -1)
                y = spans.field("base").to_numpy(zero_copy_only=False)
                use = y | ~doubtful(x)
                rows, sizes = np.unique(np.column_stack([x[:, :-1], y])[use], axis=0, return_counts=True)
                yield pa.record_batch([pa.array(rows.tolist(), pa.list_(pa.int32())), pa.array(sizes, pa.int64())], ["row", "n"])

    rows = found.select("found").mapInArrow(count, "row array<int>, n long").groupBy("row").agg(F.sum("n").alias("n")).orderBy("row").collect()
    table = np.array([x.row for x in rows], np.int64).reshape(len(rows), -1) if rows else np.zeros((0, 11), np.int64)
    x, y, counts = table[:, :-1], table[:, -1].astype(float), np.array([x.n for x in rows], float)
    trees = boost(x, y, counts)
    scores = trees.scores(x)
    thresholds = []
    for k in range(len(KINDS)):
        strict, other = ((x[:, 0] == k) & (y == label) for label in (1, 0))
        reach = lambda own, share: float(quantiles(scores[own], counts[own], np.array([share]))[0]) if own.any() else 0.0
        thresholds.append(max(0.5, (reach(strict, 1 - recall) + reach(other, recall)) / 2) if strict.any() else 2.0)
    return SpanModel(trees, thresholds)


def personal_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` per row of ``docs``: all personal data in the whole text, as ``(kind, start, end, base)`` by start, then kind.

    ``kind`` indexes ``KINDS``, places count code points and ``end`` is exclusive; ``base`` marks the strict patterns.  Null and
    empty texts have no spans.  Repeated rows are treated alike, further columns are ignored, and an empty table gives no rows.
    """

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("features", pa.list_(pa.int32()))]))
        names = ("kind", "start", "end", "base", "features")
        for batch in batches:
            rows = [[dict(zip(names, x, strict=True)) for x in candidates(text.as_py() or "")] for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "found"])

    found = stored(docs.select("doc_id", "text").mapInArrow(propose, f"doc_id long, found {CANDIDATES}"))
    model = fit_spans(found)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        for batch in batches:
            rows = [[{k: x[k] for k in ("kind", "start", "end", "base")} for x in model.accepted(row)] for row in batch.column("found").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    return found.mapInArrow(select, f"doc_id long, spans {SPANS}")


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with every span ``(kind, start, end)`` replaced by the name of its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], x[0])):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: strict finds per kind with a digest of their places, and all spans as text."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")
    base = F.filter("spans", lambda x: x["base"])
    count = lambda k: F.size(F.filter(base, lambda x: x["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    found = personal_spans(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
