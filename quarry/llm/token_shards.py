"""Token ids of a corpus in binary shards, each a wavelet matrix.

Documents are range-partitioned by the wanted order, so each task encodes one stretch of the corpus and cuts it
into shards of bounded size.  A shard is one row of a Parquet table, so that any store Spark can reach holds the
files and a lost executor only repeats its own tasks.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.wavelet import WaveletMatrix
from quarry.llm.words import texts
from quarry.session import scratch_path
from quarry.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: What a dictionary takes for an entry besides the characters and ids themselves.
ENTRY_BYTES = 150
SHARD_SCHEMA = "stretch int, shard int, start long, tokens long, doc_ids binary, ends binary, matrix binary"
TOKEN_SCHEMA = "stretch int, doc_id long, local_start long, n_tokens long, ids_crc32 long"


class WordEncoder(dict):
    """Token ids (little-endian 32-bit) of white-space separated words, kept for repeated words.

    The vocabulary drops white space and never joins words, so a text's ids are those of its words in a row.
    Words of Latin letters are cut by the vocabulary's own pattern and only their new pieces are tokenized; all
    others go through the whole tokenizer.  Executors keep the memories for later tasks, until they read shards; one that takes more than about
    ``most`` bytes is emptied and filled anew.
    """

    def __init__(self, vocabulary: str, most: int = 1 << 26):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer, self.pieces = Tokenizer.from_str(vocabulary), {}
        self.most, self.used, self.pieces_used = most, 0, 0
        self.model = self.tokenizer.model
        rules = json.loads(vocabulary)
        steps = (rules.get("normalizer") or {}).get("normalizers", []), (rules.get("pre_tokenizer") or {}).get("pretokenizers", [])
        kinds = [[x["type"] for x in y] for y in steps]
        plain = kinds == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]] and steps[1][0]["invert"]
        self.cut = regex.compile(steps[1][0]["pattern"]["Regex"]).findall if plain else None
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [x for x in range(256) if x not in shown]
        self.letters = {**{x: chr(x) for x in shown}, **{x: chr(256 + k) for k, x in enumerate(hidden)}}

    def __missing__(self, word: bytes) -> bytes:
        if self.used > self.most:
            self.clear()
            self.used = 0
        text = word.decode("utf-8", "replace")
        low = text.lower()
        if self.cut and "<|" not in text and (text.isascii() or max(text) < "ƀ" and max(low) < "ƀ"):
            out = b"".join([self.pieces.get(x) or self._piece(x) for x in self.cut(low)])
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            out = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = out
        self.used += len(word) + len(out) + ENTRY_BYTES
        return out

    def _piece(self, piece: str) -> bytes:
        if self.pieces_used > self.most:
            self.pieces.clear()
            self.pieces_used = 0
        shown = piece if piece.isascii() and piece.isalnum() else "".join([self.letters[x] for x in piece.encode()])
        ids = [x.id for x in self.model.tokenize(shown)]
        self.pieces[piece] = out = struct.pack(f"<{len(ids)}I", *ids)
        self.pieces_used += len(piece) + len(out) + ENTRY_BYTES
        return out

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def write_token_shards(docs: DataFrame, path: str, vocabulary: str, order: list[str | Column], end_id: int = 1, shard_tokens: int = 1 << 19) -> None:
    """Encode the whole ``text`` of every row of ``docs`` and write the ids, in ``order``, as shards to ``path``.

    ``vocabulary`` is the content of a tokenizer file whose tokens never span white space.  ``end_id`` follows
    each document.  A shard closes at the first document that brings it to ``shard_tokens``.  Null and empty texts give
    only the end id; repeated rows are written as often as they occur; an empty table gives no shards;
    further columns are ignored; a null ``doc_id`` is kept.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stretch = _encoder(vocabulary), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        shard = start = size = 0
        ids: list = []
        parts: list[bytes] = []

        def close() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in parts], dtype=np.int64)
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(parts), "<u4")).to_bytes()
            row = {"stretch": stretch, "shard": shard, "start": start, "tokens": size, "doc_ids": _ids_to_bytes(ids), "ends": ends.tobytes(), "matrix": matrix}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
                ids.append(doc_id)
                parts.append(encoder.encode(text) + end)
                size += len(parts[-1]) // 4
                if size >= shard_tokens:
                    yield close()
                    shard, start, size, ids, parts = shard + 1, start + size, 0, [], []
        if ids:
            yield close()

    schema = pa.schema([("stretch", pa.int32()), ("shard", pa.int32()), ("start", pa.int64()), ("tokens", pa.int64()), ("doc_ids", pa.binary()), ("ends", pa.binary()), ("matrix", pa.binary())])
    keys = [F.col(x) if isinstance(x, str) else x for x in order]
    rows = docs.select(F.struct(*keys).alias("place"), "doc_id", "text").repartitionByRange("place").sortWithinPartitions("place")
    rows.select("doc_id", "text").mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


def _ids_to_bytes(ids: list[int | None]) -> bytes:
    """Document ids in Arrow's own stream format, which keeps nulls."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("id", pa.int64())])) as writer:
        writer.write_batch(pa.record_batch([pa.array(ids, pa.int64())], ["id"]))
    return sink.getvalue().to_pybytes()


def shard_documents(doc_ids: bytes) -> list[int | None]:
    """The ids of a shard's documents, in order."""
    return pa.ipc.open_stream(doc_ids).read_all().column("id").to_pylist()


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the shards in ``path``: where its ids start in the whole corpus, how many there are and their CRC-32."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoder.cache_clear()  # all texts are encoded by now, and its memories would stay as long as the worker
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix.from_bytes(row["matrix"]).tokens().astype("<u4").tobytes()
                ends = np.frombuffer(row["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                docs = shard_documents(row["doc_ids"])
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.record_batch([pa.array([row["stretch"]] * len(docs), pa.int32()), pa.array(docs, pa.int64()), starts + row["start"], ends - starts, pa.array(sums, pa.int64())], ["stretch", "doc_id", "local_start", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    found = shards.mapInArrow(decode, TOKEN_SCHEMA)
    sizes = shards.groupBy("stretch").agg(F.sum("tokens").alias("size"))
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("stretch", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return found.join(offsets, "stretch").select("doc_id", (F.col("offset") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32")


def token_table(spark: SparkSession, docs: DataFrame, vocabulary_file: str, order: list[str | Column]) -> DataFrame:
    """Write the token shards of ``docs`` to a new folder in shared storage and read them back; ``shards`` names the folder."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    path = scratch_path(spark, "token-shards")
    write_token_shards(docs, path, vocabulary, order)
    return read_token_table(spark, path).withColumn("shards", F.lit(path))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents in ascending ``doc_id`` order: position, length and checksum of each document.

    The vocabulary file is found in the folder that the environment variable TOKENIZER_DIR names.
    """
    return token_table(spark, read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), ["doc_id"])
