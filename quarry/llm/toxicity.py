"""Toxicity scores from a small convolutional text classifier, trained with NumPy.

Words are hashed to embeddings, filters of one to three words slide over the whole text, and each filter keeps its highest
response.  A single toxic phrase therefore counts the same in a short and in a very long text.  All labelled documents train the
classifier: tasks learn from their parts and the means of their parameters go into the next round.  Scoring is a map over all documents without a shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labels import with_label
from quarry.llm.words import folded, mix, texts, word_hashes
from quarry.operators.components import stored
from quarry.sources.tables import read_table

SLOT_BITS = 17
ROWS = (1 << SLOT_BITS) + 1
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 16
DEFAULT_THRESHOLD = 0.3
#: Text that a task trains on at a time, texts that are worth a task of their own, and the precision of parameters that tasks exchange.
BLOCK_BYTES, TASK_TEXTS, FRACTION = 1 << 24, 1 << 12, 1 << 24
#: Tasks pass their results on in pieces of so many numbers, and each piece is added up by itself.
PIECE = 1 << 12
#: Words that are scored at a time, so few that a core's cache holds what belongs to them.
CACHED_WORDS = 1 << 11
#: A word is the sum of two embeddings, its own and that of its first characters, so that inflected and compound forms are learnt together.
STEM = 5
_BY_PLACE = [sum(WIDTHS[:k]) + place for place in range(max(WIDTHS)) for k, width in enumerate(WIDTHS) if width > place]
_PLAIN = bytes(x if x > 127 or chr(x).isalnum() else 32 for x in range(256))


def _slots(text: bytes) -> np.ndarray:
    """Embedding rows of a lower-cased text's words and of their stems, without ASCII punctuation, then padding for the widest filter."""
    found = word_hashes(text.translate(_PLAIN), most=STEM)
    found[:, 1] = mix(found[:, 1])
    return np.concatenate([(found >> np.uint64(64 - SLOT_BITS)).astype(np.int32) + 1, np.zeros((max(WIDTHS), 2), np.int32)])


def _responses(taps: np.ndarray) -> np.ndarray:
    """Filter responses at every position, from what each word adds at each place of each filter."""
    at = len(WIDTHS) * FILTERS
    total = taps[:, :at].copy()
    for place in range(1, max(WIDTHS)):
        wide = FILTERS * sum(width > place for width in WIDTHS)
        total[:-place, -wide:] += taps[place:, at : at + wide]
        at += wide
    return total


@dataclass
class ToxicityModel:
    embedding: np.ndarray
    kernel: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    @cached_property
    def taps(self) -> np.ndarray:
        """What every embedding row adds to each filter place; three times as large as the embeddings, so it is made where texts are scored."""
        return _taps(self.embedding, self.kernel)

    def scores(self, found: list[np.ndarray]) -> np.ndarray:
        """Probability of the toxic label for texts given as embedding rows."""
        out = np.zeros(len(found))
        first = 0
        while first < len(found):
            last, words = first + 1, len(found[first])
            while last < len(found) and words < 100_000:
                words, last = words + len(found[last]), last + 1
            starts = np.cumsum([0, *map(len, found[first : last - 1])])
            rows, responses = np.concatenate(found[first:last]), []
            for at in range(0, len(rows), CACHED_WORDS):
                word, stem = rows[at : at + CACHED_WORDS + max(WIDTHS) - 1].T  # the last filters reach into the next piece
                taps = self.taps.take(word, axis=0)
                taps += self.taps.take(stem, axis=0)
                responses.append(_responses(taps)[:CACHED_WORDS])
            top = np.maximum.reduceat(np.concatenate(responses), starts, axis=0)
            out[first:last] = np.maximum(top + self.shift, 0) @ self.weights + self.bias
            first = last
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def _blocks(samples: Iterable[tuple[bytes, int]]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Embedding rows and labels of different texts, as many at a time as fit well into memory."""
    samples = iter(samples)
    while True:
        block, size = {}, 0
        for text, label in samples:
            block[text] = label
            size += len(text)
            if size >= BLOCK_BYTES:
                break
        if not block:
            return
        yield [_slots(x) for x in block], np.array(list(block.values()), float)


def _followers(_: None, samples: Iterable[tuple[bytes, int]]) -> np.ndarray:
    """For other and for toxic texts: how many there are, and how many different words follow each embedding row.

    A word in many copies of one document has the same follower everywhere and counts once in a block.
    """
    counts = np.zeros((2, ROWS + 1), np.int64)
    for found, labels in _blocks(samples):
        for label in (0, 1):
            if own := [x for x, y in zip(found, labels, strict=True) if y == label]:
                pairs = np.concatenate([(x[:-1].astype(np.int64) * ROWS + x[1:, :1]).ravel() for x in own])
                pairs.sort()  # many times faster than np.unique, which hashes whole numbers
                different = pairs[np.append(True, pairs[1:] != pairs[:-1])]
                counts[label] += np.append(len(own), np.bincount(different // ROWS, minlength=ROWS))
    return counts


def _start(counts: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """Parameters before training; the first place of an embedding is a quarter of the word's log odds of the toxic label."""
    draw = np.random.default_rng(seed)
    embedding = draw.normal(0, 0.01, (ROWS, SIZE)).astype(np.float32)
    odds = (counts[:, 1:] + 2.0) / counts[:, :1]
    embedding[:, 0] = np.log(odds[1] / odds[0]) / 4
    embedding[0] = 0
    kernel = draw.normal(0, 0.2, (sum(WIDTHS), SIZE, FILTERS)).astype(np.float32)
    kernel[:, 0] = np.abs(kernel[:, 0]) + 0.3
    return {"embedding": embedding, "kernel": kernel, "shift": np.zeros(3 * FILTERS), "weights": np.full(3 * FILTERS, 0.2), "bias": np.array([-2.0])}


def _taps(embedding: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """What embeddings add at the first place of every filter, then at the second place of those that have one, and so on."""
    return embedding @ kernel[_BY_PLACE].transpose(1, 0, 2).reshape(SIZE, -1)


def _trained(start: dict[str, np.ndarray], samples: Iterable[tuple[bytes, int]], epochs: int, rate: float = 0.05, seed: int = 3) -> np.ndarray:
    """Train on ``samples``, block by block, and return the parameters times their weights, then the weights.

    An embedding weighs as much as it was trained, everything else as much as there are texts.  All numbers are whole, so that sums over many tasks
    don't depend on their order.
    """
    draw = np.random.default_rng(seed)
    state = {k: v.copy() for k, v in start.items()}
    embedding = state["embedding"]
    speed = {k: np.full(v.shape, 1e-2) for k, v in state.items() if k != "embedding"}
    embedding_speed = np.full(ROWS, 1e-2)
    uses, n_texts = np.zeros(ROWS, np.int64), 0
    first = np.concatenate([np.full(FILTERS, sum(WIDTHS[:k])) for k in range(3)])
    column = np.tile(np.arange(FILTERS), 3)
    width = np.repeat(WIDTHS, FILTERS)
    for found, labels in _blocks(samples):
        n_texts += len(found)
        for batch in (x for _ in range(epochs) for order in [draw.permutation(len(found))] for x in np.split(order, range(32, len(order), 32))):
            tops, at = [], []
            for k in batch:
                word, stem = _taps(embedding.take(found[k].T, axis=0), state["kernel"])
                response = _responses(word + stem)
                best = response.argmax(0)
                at.append(best)
                tops.append(response[best, np.arange(3 * FILTERS)])
            raw = np.array(tops) + state["shift"]
            high = np.maximum(raw, 0)
            error = (1 / (1 + np.exp(-np.clip(high @ state["weights"] + state["bias"], -50, 50))) - labels[batch]) / len(batch)
            back = error[:, None] * state["weights"] * (raw > 0)
            change = {"weights": high.T @ error + 1e-4 * state["weights"], "bias": np.array([error.sum()]), "shift": back.sum(0), "kernel": 1e-5 * state["kernel"]}
            touched, moves = [], []
            for place in range(max(WIDTHS)):
                use = width > place
                words = np.array([found[k][np.minimum(p + place, len(found[k]) - 1)] for k, p in zip(batch, at, strict=True)])[:, use]
                tap = first[use] + place
                change["kernel"][tap, :, column[use]] += (embedding[words].sum(2) * back[:, use, None]).sum(0)
                touched.append(words.ravel())
                moves.append(np.repeat((state["kernel"][tap, :, column[use]][None] * back[:, use, None]).reshape(-1, SIZE), 2, axis=0))
            for k, v in change.items():
                speed[k] += v * v
                state[k] = state[k] - (rate * v / np.sqrt(speed[k])).astype(state[k].dtype)
            unique, inverse = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(unique), SIZE))
            np.add.at(total, inverse, np.concatenate(moves))
            embedding_speed[unique] += (total**2).mean(1)
            embedding[unique] -= rate * total / np.sqrt(embedding_speed[unique])[:, None]
            embedding[0] = 0
            uses[unique] += 1
    whole = {k: np.rint(v * FRACTION).astype(np.int64) * (uses[:, None] if k == "embedding" else n_texts) for k, v in state.items()}
    return np.concatenate([*(x.ravel() for x in whole.values()), uses, [n_texts]])


def _mean(start: dict[str, np.ndarray], total: np.ndarray) -> dict[str, np.ndarray]:
    """Parameters from the sum of what ``_trained`` returned; embeddings that no task has trained stay as they were."""
    uses, n_texts, state, at = total[-ROWS - 1 : -1, None], total[-1], {}, 0
    for k, v in start.items():
        weight = uses if k == "embedding" else n_texts
        state[k] = np.where(weight > 0, total[at : at + v.size].reshape(v.shape) / np.maximum(weight, 1) / FRACTION, v).astype(v.dtype)
        at += v.size
    return state


def _fit(total: Callable[[Callable, Callable, Any], Any], toxic_share: float, rounds: int = 2, epochs: int = 3) -> ToxicityModel:
    """Fit the classifier; ``total(step, finish, start)`` applies ``step(start, samples)`` to every part of the samples and ``finish(start, ...)`` to the sum.

    In every round all parts start from the same parameters, and the means of what they have learnt are the start of the next round.
    """
    share = min(max(toxic_share, 1e-3), 0.999)
    counts = total(_followers, lambda _, found: found.reshape(2, -1), None)
    others, toxic = counts[:, 0].tolist()
    if not others or not toxic:
        empty = np.zeros((ROWS, SIZE), np.float32), np.zeros((sum(WIDTHS), SIZE, FILTERS), np.float32)
        return ToxicityModel(*empty, np.zeros(FILTERS * 3), np.zeros(FILTERS * 3), float(np.log(share / (1 - share))))
    state = _start(counts)
    for _ in range(rounds):
        state = total(partial(_trained, epochs=epochs), _mean, state)
    bias = float(state["bias"][0] + np.log(share / (1 - share)) - np.log(toxic / others))
    return ToxicityModel(state["embedding"], state["kernel"], state["shift"], state["weights"], bias)


def train(samples: list[tuple[bytes, int, str | None]], toxic_share: float) -> ToxicityModel:
    """Fit the classifier to ``(lower-cased text, label, language)`` rows in memory, without thresholds.

    ``toxic_share`` is the share of toxic labels outside the sample, to which the scores are shifted.  Without both labels every text
    scores ``toxic_share``.
    """
    return _fit(lambda step, finish, start: finish(start, step(start, ((text, label) for text, label, _ in samples))), toxic_share)


def _threshold(cuts: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The cut with the best F1, halfway to the next lower score; the default if few toxic texts speak for another.

    ``toxic`` of ``texts`` texts have a score in the thousandth that starts at each of ``cuts``.
    """
    if toxic.sum() < 10:
        return DEFAULT_THRESHOLD
    order = np.argsort(-cuts)
    best = int((2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + toxic.sum())).argmax())
    below = cuts[order[best + 1]] + 1 if best + 1 < len(order) else 0
    return float(np.clip((cuts[order[best]] + below) / 2000, 0.05, 0.95))


def fit_toxicity(docs: DataFrame, labels: DataFrame, use: Column | None = None) -> ToxicityModel:
    """Train on all labelled documents, in parallel, and set a threshold for each language.

    ``labels(doc_id, toxic)`` gives the labels; null labels are ignored and a document with two labels counts as toxic.  ``use`` can
    hold rows back.  If there are enough toxic texts, a fifth of all texts is kept from the training and sets the thresholds.
    """
    known = labels.where("toxic is not null and doc_id is not null").where(F.lit(True) if use is None else use)
    known = known.groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("label"))
    rows = with_label(docs.select("doc_id", "text", "lang"), known).where("label is not null")
    rows = stored(rows.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"), "lang", "label"))
    n_texts, n_toxic = (x or 0 for x in rows.agg(F.count("*"), F.sum("label")).first())
    kept = (F.crc32("text") % 5 == 0) & F.lit(n_toxic >= 50)
    tasks = rows.where(~kept).select("text", "label").coalesce(max(1, n_texts // TASK_TEXTS))

    def total(step: Callable, finish: Callable, start: Any) -> Any:
        """Tasks also add up and finish, so that only the result reaches the driver.

        All of this runs in the Python workers that score texts, too.  Functions on an RDD would get workers of their own beside these.
        """
        shared = docs.sparkSession.sparkContext.broadcast(start)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = step(shared.value, (x for batch in batches for x in zip(texts(batch), batch.column("label").to_pylist(), strict=True))).ravel()
            for place in range(0, len(found), PIECE):
                yield pa.record_batch([[place], [found[place : place + PIECE].tobytes()]], ["place", "numbers"])

        def add(pieces: pa.Table) -> pa.Table:
            numbers = sum(np.frombuffer(x.as_py(), np.int64) for x in pieces.column("numbers"))
            return pa.table([pieces.column("place").slice(0, 1), [numbers.tobytes()]], ["place", "numbers"])

        def end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces = sorted((x["place"], x["numbers"]) for batch in batches for x in batch.to_pylist())
            yield pa.record_batch([[pickle.dumps(finish(shared.value, np.frombuffer(b"".join(x for _, x in pieces), np.int64)))]], ["result"])

        sums = tasks.mapInArrow(learn, "place long, numbers binary").groupBy("place").applyInArrow(add, "place long, numbers binary")
        found = pickle.loads(sums.repartition(1).mapInArrow(end, "result binary").collect()[0]["result"])
        shared.destroy()
        return found

    model = _fit(total, known.agg(F.avg("label")).first()[0] or 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = np.floor(1000 * shared.value.scores([_slots(x) for x in texts(batch)])).astype(int)
            yield pa.record_batch([batch.column("lang"), batch.column("label"), cuts], ["lang", "label", "cut"])

    scored = rows.where(kept).select("text", "lang", "label").mapInArrow(score, "lang string, label int, cut long")
    cuts = scored.groupBy("lang", "cut").agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")).collect()
    for lang in {x.lang for x in cuts}:
        model.thresholds[lang] = _threshold(*np.array([(x.cut, x.toxic, x.texts) for x in cuts if x.lang == lang]).T)
    shared.destroy()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, threshold, toxic)`` for every row of ``docs``, from the whole text.

    ``toxic`` says whether the score reaches the threshold of the document's language; languages without one use 0.3.  The score itself depends
    on the text alone.  Null and empty texts score as texts without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores([_slots(x) for x in folded(batch)])
            limits = np.array([shared.value.thresholds.get(x, DEFAULT_THRESHOLD) for x in batch.column("lang").to_pylist()])
            yield pa.record_batch([batch.column("doc_id"), scores, limits, scores >= limits], ["doc_id", "score", "threshold", "toxic"])

    return docs.select("doc_id", "text", "lang").mapInArrow(score, "doc_id long, score double, threshold double, toxic boolean")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, unchanged, whose score stays below the threshold of their language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores([_slots(x) for x in folded(batch)])
            limits = np.array([shared.value.thresholds.get(x, DEFAULT_THRESHOLD) for x in batch.column("lang").to_pylist()])
            yield batch.filter(pa.array(scores < limits))

    return docs.mapInArrow(keep, docs.schema)


def _fold(column: str = "doc_id") -> Column:
    """One of four folds of the documents."""
    return F.crc32(F.col(column).cast("string")) % 4


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of every fourth one (``held_out``)."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"), use=_fold() != 2)
    out = score_toxicity(docs, model)
    return out.select("doc_id", (_fold() == 2).alias("held_out"), "score", (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"), "threshold", "toxic")
