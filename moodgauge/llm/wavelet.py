"""Token ids in wavelet-matrix files: compressed, and searchable without decoding them.

A shard holds the ids of consecutive documents.  Its wavelet matrix has one bit-plane for each bit
of an id, the highest first; after each plane the ids are stably split, those with a 0 bit first.
Counting the bits before a place (``rank``) and finding the n-th bit (``select``) in each plane gives the
id at any place, the count of an id in any range, and each of its places.
"""

from __future__ import annotations

import functools
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodgauge.llm.tables import doc_texts
from moodgauge.llm.tokens import encoder, little_endian

SHARD_TOKENS = 1 << 19
SHARDS = "part int, before long, n_tokens long, doc_ids array<long>, lengths array<long>, matrix binary"
DECODED = "doc_id long, start long, n_tokens long, ids binary"
_HEAD = struct.Struct("<QB")


class WaveletMatrix:
    """``length`` ids of ``len(planes)`` bits; planes are packed bits, the highest id bit first."""

    def __init__(self, length: int, planes: list[np.ndarray]):
        self.length, self.planes = length, planes

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, rest = [], ids.astype("u2") if len(ids) and ids.max() < 1 << 16 else ids
        for b in range(int(ids.max()).bit_length() if len(ids) else 0)[::-1]:
            bits = ((rest >> b).astype("u1") & 1).view(bool)
            planes.append(np.packbits(bits))
            rest = np.concatenate((np.compress(~bits, rest), np.compress(bits, rest)))
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        planes = b"".join(p.tobytes() for p in self.planes)
        return _HEAD.pack(self.length, len(self.planes)) + zstandard.compress(planes, 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, n = _HEAD.unpack_from(data)
        planes = np.frombuffer(zstandard.decompress(data[_HEAD.size :]), "u1")
        return cls(length, list(planes.reshape(n, -1)) if n else [])

    def ids(self) -> np.ndarray:
        """All ids in order: the splits are undone from the lowest plane up."""
        out = np.zeros(self.length, "u2" if len(self.planes) <= 16 else "u4")
        for b, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(plane, count=self.length).view(bool)
            before = np.empty_like(out)
            zeros = self.length - int(np.count_nonzero(bits))
            np.place(before, ~bits, out[:zeros])
            np.place(before, bits, out[zeros:] | 1 << b)
            out = before
        return out

    @functools.cached_property
    def _ones(self) -> list[np.ndarray]:
        """Per plane, the 1 bits before each of its bytes, and at the end all of them."""
        return [np.concatenate(([0], np.cumsum(np.bitwise_count(p), dtype="i8"))) for p in self.planes]

    def _rank(self, level: int, place: int) -> int:
        """1 bits of a plane before ``place``."""
        byte, bit = divmod(place, 8)
        ones = int(self._ones[level][byte])
        return ones + (int(self.planes[level][byte]) >> 8 - bit).bit_count() if bit else ones

    def _select(self, level: int, bit: int, n: int) -> int:
        """Place of the ``n``-th ``bit`` of a plane, from 0."""
        ones = self._ones[level]
        counts = ones if bit else 8 * np.arange(len(ones)) - ones
        byte = int(np.searchsorted(counts, n, "right")) - 1
        found = np.flatnonzero(np.unpackbits(self.planes[level][byte : byte + 1]) == bit)
        return 8 * byte + int(found[n - int(counts[byte])])

    def _zeros(self, level: int) -> int:
        return self.length - int(self._ones[level][-1])

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < self.length:
            raise IndexError(place)
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[place // 8]) >> 7 - place % 8 & 1
            ones = self._rank(level, place)
            place = self._zeros(level) + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _span(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the copies of ``token`` in ``[start, stop)`` lie after the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, stop)
            if token >> len(self.planes) - 1 - level & 1:
                start, stop = self._zeros(level) + a, self._zeros(level) + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        a, b = self._span(token, start, self.length if stop is None else stop)
        return b - a

    def places(self, token: int) -> Iterator[int]:
        """Every place of ``token``, ascending, without decoding the rest."""
        for place in range(*self._span(token, 0, self.length)):
            for level in range(len(self.planes))[::-1]:
                bit = token >> len(self.planes) - 1 - level & 1
                place = self._select(level, bit, place - self._zeros(level) * bit)
            yield place


def write_shards(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Write the ids of ``docs`` in ascending ``doc_id`` order to a new folder ``path``.

    A document's ids end in ``end_id``; an empty or NULL text has that one alone.  A NULL ``doc_id``
    comes first.  Spark writes the folder, so it can lie in any store: each file has the shards of
    one range of documents, a row each, and appears only when its task has succeeded.
    """
    end = little_endian([end_id])

    def shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer_path), TaskContext.get().partitionId()
        before, tokens, doc_ids, texts = 0, 0, [], []

        def row() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.frombuffer(b"".join(texts), "<u4")).to_bytes()
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            values = [part, before, tokens, doc_ids, [len(x) // 4 for x in texts], matrix]
            names = ["part", "before", "n_tokens", "doc_ids", "lengths", "matrix"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                doc_ids.append(doc_id)
                texts.append(ids)
                tokens += len(ids) // 4
                if tokens >= SHARD_TOKENS:
                    yield row()
                    before, tokens, doc_ids, texts = before + tokens, 0, [], []
        if texts:
            yield row()

    ordered = doc_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shard_rows, SHARDS).write.option("compression", "none").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the folder: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths = np.array(batch["lengths"][i].as_py(), "i8")
                stops = np.cumsum(lengths)
                ids = WaveletMatrix.from_bytes(batch["matrix"][i].as_py()).ids().astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch["doc_ids"][i].values, pa.array(batch["start"][i].as_py() + stops - lengths), pa.array(lengths),
                    pa.array([ids[4 * (b - a) : 4 * b] for a, b in zip(lengths, stops)], pa.binary()),
                ], [c.split()[0] for c in DECODED.split(", ")])

    files = spark.read.schema(SHARDS).parquet(path)
    # One row per task that wrote the folder, however many shards and documents there are.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    up_to = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(up_to), F.lit(0)).alias("part_start"))
    placed = files.join(F.broadcast(starts), "part").select("doc_ids", "lengths", "matrix", (F.col("part_start") + F.col("before")).alias("start"))
    return placed.mapInArrow(decoded, DECODED)
