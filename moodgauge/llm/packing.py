"""Packs documents into training sequences of equal attention cost and no padding.

Attention within a packed sequence stays inside each piece, so a piece of ``n`` tokens costs
``n + n * n / quadratic``.  Documents are taken by descending cost; each goes to the sequence of
lowest cost so far that has room for it, so that long and short documents mix and every sequence
takes about equally long to train on.  A document longer than a sequence first fills whole ones,
and one that fits nowhere is cut.

The sequences of one window of documents hold exactly its tokens: as many full sequences as there
are, then one for each power of two in what is left.  A window is what a task packs at once, so
its memory is bounded, and no document is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from moodgauge.llm.tables import doc_texts, released
from moodgauge.llm.tokens import encoder, little_endian

SEQUENCE_TOKENS = 4096
#: Length at which a piece's quadratic attention cost equals its linear cost.
QUADRATIC_FROM = 2048
#: Tokens packed together; ids take 4 bytes each.
WINDOW_TOKENS = 1 << 22

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


def room_for(tokens: int, sequence_tokens: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Sizes of sequences that ``tokens`` fill exactly: full ones, then powers of two."""
    full, rest = divmod(tokens, sequence_tokens)
    return np.array([sequence_tokens] * full + [1 << b for b in range(rest.bit_length())[::-1] if rest >> b & 1], "i8")


def pack(lengths: list[int], sequence_tokens: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` for documents of these lengths.

    Ties go to the earlier document and the earlier sequence.  Documents without tokens get no piece.
    """
    room = room_for(sum(lengths), sequence_tokens)
    size, cost = room.copy(), np.zeros(len(room))
    pieces, rest, following = [], [], 0

    def put(doc: int, start: int, length: int, at: int) -> None:
        pieces.append((doc, start, length, at, int(size[at] - room[at])))
        room[at] -= length
        cost[at] = cost[at] + length + length * length / QUADRATIC_FROM if room[at] else np.inf

    for doc, length in enumerate(lengths):
        whole = length // sequence_tokens
        for k in range(whole):
            put(doc, k * sequence_tokens, sequence_tokens, following + k)
        following += whole
        if length % sequence_tokens:
            rest.append((length % sequence_tokens, doc, whole * sequence_tokens))
    for length, doc, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        while length:
            fits = room >= length
            at = int(np.argmin(np.where(fits, cost, np.inf) if fits.any() else cost))
            part = min(length, int(room[at]))
            put(doc, start, part, at)
            start, length = start + part, length - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document, its place in a sequence, and with ``with_ids`` its token ids.

    A document's ids end in ``end_id``, so an empty or NULL text is a document of one token.
    ``ids`` holds little-endian unsigned 32-bit integers.  ``sequence_id`` is unique over the table.
    Rows that share a ``doc_id`` are packed as documents of their own.
    """
    end = little_endian([end_id])

    def packed(window: list[tuple], first: int) -> pa.RecordBatch:
        rows = []
        for doc, start, length, sequence, offset in pack([len(ids) // 4 for _, ids in window]):
            doc_id, ids = window[doc]
            part = ids[4 * start : 4 * (start + length)]
            rows.append((doc_id, start, length, zlib.crc32(part), len(ids) // 4, first + sequence, offset,
                         part if with_ids else None))
        kinds = [pa.int64()] * 7 + [pa.binary()]
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        first, window, tokens = TaskContext.get().partitionId() << 36, [], 0
        for batch in released(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                window.append((doc_id, ids))
                tokens += len(ids) // 4
                if tokens >= WINDOW_TOKENS:
                    yield packed(window, first)
                    first, window, tokens = first + len(room_for(tokens)), [], 0
        if window:
            yield packed(window, first)

    return doc_texts(docs).mapInArrow(pack_partition, PIECES)
