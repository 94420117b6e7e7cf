"""Removes passages that an earlier document has too: every byte of any 50-byte string repeated from one.

All strings of a corpus are too many to sort together.  So each 50-byte string is assigned to the smallest hash
among the 24-byte strings in it.  Neighbours mostly share that hash and form a block, and equal strings
always meet under the same hash, wherever they are.

1.  Blocks are compared whole by fingerprint, first within the slice of documents at hand (so a passage that
    everybody has is sent on once a slice) and then over the corpus.  A block that an earlier document has is
    removed whole.
2.  Where one hash has different blocks, parts of them may still be equal.  Only their text is fetched,
    and a run-compressed index of it (:mod:`moodgauge.llm.run_index`) finds the repeated strings.

A common phrase in ever different surroundings would send a block of each document to the same hash.  Such hashes
are found in a sample first, and each 50-byte string under them is a block of its own, with a hash of its own.
As equal strings have the same smallest hash, they still meet.  Tasks get these hashes as a bitmap of fixed size.

Texts move between machines once, and a second time only for documents with such parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodgauge.llm.bitmaps import bitmap_of, has_bits, unpacked as unpacked_bitmap
from moodgauge.llm.run_index import RunIndex
from moodgauge.llm.tables import doc_texts, released, stored

REPEATED = 50
GRAM = 24
#: One in so many documents is searched for crowded hashes: those with at least so many different blocks in the sample.
#: Any choice gives the same result; this one leaves about 16,000 blocks (1 MB of text) under one hash, however large the corpus.
SAMPLED, CROWDED = 100, 160
#: Bytes of text whose blocks a task holds at once, however large the table, its files and Spark's batches are.
HELD_BYTES = 1 << 23
#: The texts to be compared in one task are divided further by hash, and indexed one part after the other.
INDEXED_IN = 16
#: A document without an id counts as later than all others.
NO_ID = (1 << 63) - 1

_M = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
_STEP = np.uint64(0xDA942042E4DD58B5)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))

# What moves between tasks: columns of integers, each with as many of its low bytes as it needs.
# ``doc`` says which document is earlier; ``twin`` tells texts apart that share it, and is 0 for all others.
BLOCK = (("key", 4), ("print", 6), ("doc", 8), ("twin", 8), ("start", 4), ("strings", 4))
SPAN = (("doc", 8), ("twin", 8), ("start", 4), ("length", 4), ("asks", 4))


def packed(kind, columns) -> bytes:
    """Integers byte by byte across rows, so that the zero bytes of small ones compress to nothing."""
    return b"".join(np.ascontiguousarray(c, "<i8").view("u1").reshape(-1, 8).T[:width].tobytes() for (_, width), c in zip(kind, columns))


def unpacked(kind, blobs: list[bytes]) -> list[np.ndarray]:
    total = sum(width for _, width in kind)
    parts = [np.frombuffer(b, "u1").reshape(total, -1) for b in blobs] or [np.empty((total, 0), "u1")]
    planes, at, columns = np.concatenate(parts, axis=1), 0, []
    for _, width in kind:
        column = np.zeros((planes.shape[1], 8), "u1")
        column[:, :width] = planes[at : at + width].T
        columns.append(column.view("<i8").ravel())
        at += width
    return columns


class _Powers:
    """Powers of the fingerprint's step and of its inverse, as many as the longest text so far needs."""

    up = down = np.ones(1, "u8")

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            for name, step in (("up", _STEP), ("down", _STEP_BACK)):
                steps = np.full(size, step, "u8")
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype="u8"))
        return cls.up[:n], cls.down[:n]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return hashes ^ hashes >> np.uint64(32)


def blocks(data: bytes, crowded: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """``key``, ``fingerprint``, ``start`` and number of 50-byte strings of each block of a text.

    Blocks with a key in the bitmap ``crowded`` are divided into their strings.
    """
    n = len(data)
    if n < REPEATED:
        return tuple(np.empty(0, t) for t in ("u8", "u8", "i8", "i8"))
    eight = np.ndarray((n - 7,), "<u8", data, strides=(1,)).copy()
    grams = eight[: n - GRAM + 1] * _M[0]
    grams ^= grams >> np.uint64(31)
    grams += eight[8 : n - GRAM + 9]
    grams *= _M[1]
    grams ^= grams >> np.uint64(29)
    grams += eight[16 : n - GRAM + 17]
    grams *= _M[2]
    grams ^= grams >> np.uint64(32)
    least, span, width = grams, 1, REPEATED - GRAM + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    strings = np.diff(starts, append=len(least))
    up, down = _Powers.get(len(grams) + 1)
    sums = np.concatenate((np.zeros(1, "u8"), np.cumsum(grams * down[:-1], dtype="u8")))
    keys = _mixed(least[starts] * _M[3])
    if crowded is not None:
        divided = has_bits(crowded, keys)
        if divided.any():
            single = np.flatnonzero(np.repeat(divided, strings))
            ends = grams[single] * _M[0] + grams[single + REPEATED - GRAM]
            keys = np.concatenate((keys[~divided], _mixed(_mixed(ends) * _M[1])))
            starts = np.concatenate((starts[~divided], single))
            strings = np.concatenate((strings[~divided], np.ones(len(single), "i8")))
    prints = (sums[starts + strings + REPEATED - GRAM] - sums[starts]) * up[starts]
    return keys, _mixed(prints), starts, strings


def first_and_later(keys, prints, docs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by key, fingerprint and document; where in it a new block begins; which rows an earlier document has."""
    order = np.lexsort((docs, prints, keys))
    k, p, d = keys[order], prints[order], docs[order]
    new = np.ones(len(order), bool)
    new[1:] = (k[1:] != k[:-1]) | (p[1:] != p[:-1])
    first = d[new][np.cumsum(new) - 1] if len(d) else d
    return order, new, d > first


def _split(kind, group: np.ndarray, columns) -> Iterator[tuple[int, bytes]]:
    """Rows of ``columns`` packed for each value of ``group``."""
    order = np.argsort(group, kind="stable")
    values, starts = np.unique(group[order], return_index=True)
    for value, rows in zip(values.tolist(), np.split(order, starts[1:])):
        yield value, packed(kind, [c[rows] for c in columns])


def _batch(rows, names, kinds) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _keys_and_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        for text in batch["text"]:
            keys, prints, _, _ = blocks(text.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys.view("i8")), pa.array(prints.view("i8"))], ["key", "print"])


def crowded_keys(texts: DataFrame) -> bytes:
    """A compressed bitmap of the keys that have many different blocks."""
    sample = texts.select("text").where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
    found = sample.mapInArrow(_keys_and_prints, "key long, print long").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("blocks"))
    return bitmap_of(found.where(F.col("blocks") >= CROWDED).select(F.col("key").alias("hash")))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with half of ``HELD_BYTES`` of text, as finding their blocks takes many times as much, or little more than one long text has."""
    lots = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype="i8") // (HELD_BYTES // 2)
    starts = np.flatnonzero(np.diff(lots, prepend=-1)).tolist()
    for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, stop - start)


def find_blocks(buckets: int, crowded: bytes):
    """Sends on each block's first place in the slice at hand, and the places already known to repeat it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = unpacked_bitmap(crowded)
        for batch in released(part for whole in batches for part in slices(whole)):
            found = [blocks(t.as_py().encode(), bitmap) for t in batch["text"]]
            docs, twins = (np.repeat(batch[c].to_numpy(zero_copy_only=False), [len(f[0]) for f in found]) for c in ("doc_id", "twin"))
            keys, prints, starts, strings = (np.concatenate(c) for c in zip(*found))
            del found
            order, _, later = first_and_later(keys, prints, docs)
            known, sent = order[later], order[~later]
            del order, later
            bucket = (keys[sent] >> np.uint64(32)) % np.uint64(buckets)
            rows = [(b, blob, None) for b, blob in _split(BLOCK, bucket, [
                c[sent].view("i8") for c in (keys, prints, docs, twins, starts, strings)])]
            spans = [docs[known], twins[known], starts[known], strings[known] + REPEATED - 1, np.zeros(len(known), "i8")]
            bucket = (keys[known] >> np.uint64(32)) % np.uint64(buckets)
            rows += [(b, None, blob) for b, blob in _split(SPAN, bucket, spans)]
            del docs, twins, keys, prints, starts, strings, known, sent, spans
            yield _batch(rows, ["bucket", "blocks", "spans"], [pa.int32(), pa.binary(), pa.binary()])
            del rows

    return run


def settle_blocks(buckets: int):
    """Per document bucket: spans that an earlier document has whole, and those whose text must be compared.

    The latter carry in ``asks`` which texts they are compared with: the number of their block bucket plus one, and
    above it one of ``INDEXED_IN`` parts by key.
    """

    def run(table: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # of the group before
        known = unpacked(SPAN, [b for b in table["spans"].to_pylist() if b is not None])
        keys, prints, docs, twins, starts, strings = unpacked(BLOCK, [b for b in table["blocks"].to_pylist() if b is not None])
        order, new, later = first_and_later(keys, prints, docs)
        k, d = keys[order], docs[order]
        heads = np.concatenate(([True], k[1:] != k[:-1])) if len(k) else np.empty(0, bool)
        which = np.cumsum(heads) - 1
        kinds = np.bincount(which[new], minlength=1) if len(k) else np.zeros(1, "i8")
        left = ~later
        low, high = np.full(len(kinds), NO_ID), np.full(len(kinds), -NO_ID)
        np.minimum.at(low, which[left], d[left])
        np.maximum.at(high, which[left], d[left])
        asks = left & ((kinds > 1) & (low < high))[which] if len(k) else left
        chosen = order[later | asks]
        number = table["bucket"][0].as_py() + 1 + buckets * (keys[chosen].view("u8") >> np.uint64(8)).astype("i8") % INDEXED_IN
        spans = [docs[chosen], twins[chosen], starts[chosen], strings[chosen] + REPEATED - 1, np.where(asks[later | asks], number, 0)]
        spans = [np.concatenate(c) for c in zip(known, spans)]
        rows = list(_split(SPAN, (spans[0] ^ spans[1]) % buckets, spans))
        return pa.Table.from_batches([_batch(rows, ["part", "spans"], [pa.int32(), pa.binary()])])

    return run


def compare_texts(buckets: int):
    """Spans of blocks, given with their text, that an earlier document has in part."""

    def run(table: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # of the group before
        docs, twins, starts, lengths, asks = unpacked(SPAN, table["spans"].to_pylist())
        # A batch's spans and texts are in the same order.
        texts, at = [], 0
        joined = b"".join(zstandard.decompress(t) for t in table["text"].to_pylist())
        for n in lengths.tolist():
            texts.append(joined[at : at + n])
            at += n
        found = [(np.empty(0, "i8"),) * 2]
        for part in np.unique(asks):
            own = np.flatnonzero(asks == part)
            text, within = RunIndex([texts[i] for i in own], docs[own], REPEATED).repeated()
            found.append((own[text], within))
        text, within = (np.concatenate(c) for c in zip(*found))
        begin, doc, twin = starts[text] + within, docs[text], twins[text]
        head = np.ones(len(begin), bool)
        head[1:] = (begin[1:] != begin[:-1] + 1) | (doc[1:] != doc[:-1]) | (twin[1:] != twin[:-1])
        first = np.flatnonzero(head)
        runs = np.diff(first, append=len(begin))
        spans = [doc[first], twin[first], begin[first], runs + REPEATED - 1, np.zeros(len(first), "i8")]
        rows = list(_split(SPAN, (spans[0] ^ spans[1]) % buckets, spans))
        return pa.Table.from_batches([_batch(rows, ["part", "spans"], [pa.int32(), pa.binary()])])

    return run


RESULT = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "own")
WORK = ("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string, "
        "doc_id long, twin long, part int, bucket int, spans binary, text binary")
_NAMES = [c.split()[0] for c in WORK.split(", ")]
_KINDS = [pa.int64()] * 3 + [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]


def cut(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> tuple[bytes, int]:
    """What is left of a text without these spans, and how many separate runs were removed."""
    if not len(starts):
        return data, 0
    depth = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + lengths, minlength=len(data) + 1)
    gone = np.cumsum(depth[:-1]) > 0
    runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
    return np.frombuffer(data, "u1")[~gone].tobytes(), runs


def remove_spans(buckets: int, with_text: bool):
    """Cuts the spans out of the documents of one part, and passes on the documents' ``own`` columns.

    A document with spans still to be compared is passed on with its text, and those spans' texts are
    gathered for each block bucket.
    """

    def run(documents: pa.Table, found: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # of the group before
        rows, asked = [], {}
        known = documents["spans"].to_pylist() if "spans" in documents.column_names else []
        columns = unpacked(SPAN, [b for b in [*known, *found["spans"].to_pylist()] if b])
        order = np.lexsort(columns[1::-1])
        doc, twin, start, length, asks = (c[order] for c in columns)
        for doc_id, own_twin, text in zip(documents["doc_id"].to_pylist(), documents["twin"].to_pylist(), documents["text"]):
            data = text.as_py()
            data = data.encode() if isinstance(data, str) else zstandard.decompress(data)
            a, b = np.searchsorted(doc, doc_id), np.searchsorted(doc, doc_id, "right")
            a, b = a + np.searchsorted(twin[a:b], own_twin), a + np.searchsorted(twin[a:b], own_twin, "right")
            spans = [c[a:b] for c in (start, length, asks)]
            if own_twin:  # rows with the same text have each found all of its spans
                spans = np.unique(spans, axis=1)
            begin, size, to = spans
            open_ = to > 0
            if open_.any():
                settled = [begin[~open_], size[~open_], to[~open_]]
                settled = packed(SPAN, [np.full(len(settled[0]), x) for x in (doc_id, own_twin)] + settled)
                rows.append((*[None] * 5, doc_id, own_twin, (doc_id ^ own_twin) % buckets, None, settled, zstandard.compress(data, 1)))
                for s, n, to_ in zip(*(c[open_].tolist() for c in (begin, size, to))):
                    asked.setdefault((to_ - 1) % buckets, []).append((doc_id, own_twin, s, n, to_, data[s : s + n]))
                continue
            kept, runs = cut(data, begin, size)
            rows.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(),
                         kept.decode("utf-8", "ignore") if with_text else None, *[None] * 6))
        own = pa.array([*range(len(rows)), *[None] * len(asked)], pa.int64())
        for bucket, spans in asked.items():
            *numbers, texts = zip(*spans)
            rows.append((*[None] * 8, bucket, packed(SPAN, [np.array(c, "i8") for c in numbers]), zstandard.compress(b"".join(texts), 1)))
        return pa.Table.from_batches([_batch(rows, _NAMES, _KINDS)]).append_column("own", documents["own"].combine_chunks().take(own))

    return run


def _told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``doc_id`` to order them by and ``twin``: a hash of the text where rows share the id, or else 0."""
    shared = docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("shared_id")).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    shared = stored(shared.select("shared_id"), "shared-ids")
    twin = F.when(F.col("doc_id").isNull() | F.col("shared_id").isNotNull(), F.xxhash64("text")).otherwise(F.lit(0))
    return docs.join(shared, docs["doc_id"] == shared["shared_id"], "left").select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", twin.alias("twin"), "own")


def bucket_count(docs: DataFrame) -> int:
    """How many buckets the blocks and the documents are dealt into: enough for all tasks, and for ``HELD_BYTES`` each."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(4 * doc_texts(docs).rdd.getNumPartitions(), size // HELD_BYTES) + 1


def _cut_texts(docs: DataFrame, with_text: bool, *columns: str) -> DataFrame:
    """The columns ``RESULT`` for every document; ``own`` has its ``doc_id`` and the other ``columns`` named."""
    texts = _told_apart(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct("doc_id", *columns).alias("own")))
    buckets = bucket_count(docs)
    spans = texts.select("doc_id", "text", "twin").mapInArrow(
        find_blocks(buckets, crowded_keys(doc_texts(docs))), "bucket int, blocks binary, spans binary").groupBy("bucket").applyInArrow(
        settle_blocks(buckets), "part int, spans binary")
    spans = stored(spans, "repeated-spans")
    shape = StructType.fromDDL(WORK).add("own", texts.schema["own"].dataType)
    parts = texts.withColumn("part", F.expr(f"CAST(pmod(doc_id ^ twin, {buckets}) AS INT)"))
    work = parts.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(remove_spans(buckets, with_text), shape)
    work = stored(work, "cut-texts")
    compared = work.where("bucket IS NOT NULL").select("bucket", "spans", "text").groupBy("bucket").applyInArrow(
        compare_texts(buckets), "part int, spans binary")
    waiting = work.where("part IS NOT NULL").select("doc_id", "twin", "part", "spans", "text", "own")
    rest = waiting.groupBy("part").cogroup(compared.groupBy("part")).applyInArrow(remove_spans(buckets, with_text), shape)
    return work.where("n_bytes IS NOT NULL").select(*RESULT).unionByName(rest.select(*RESULT))


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``.

    Counts and digest are of the text's UTF-8 bytes; ``kept`` is the text that remains, without characters that were cut
    through (NULL without ``with_text``).  Strings are judged on the texts as given.  A NULL text is empty; texts under 50 bytes stay
    whole.  Rows that share a ``doc_id``, or have none, are equally early and don't remove each other's passages.
    """
    return _cut_texts(docs, with_text).select("own.doc_id", *RESULT[:-1])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``n_chars`` to match; every row stays, and a NULL text becomes empty."""
    cut_texts = _cut_texts(docs, True, *(c for c in docs.columns if c not in ("doc_id", "text", "n_chars")))
    new = {"text": F.col("kept").alias("text"), "n_chars": F.length("kept").cast("long").alias("n_chars")}
    return cut_texts.select(*[new.get(c, F.col("own")[c].alias(c)) for c in docs.columns])
