"""Byte-pair encoding by longest matches with backtracking, and decoding by an offset table.

The usual encoder merges the best pair again and again.  This one reads a word from left to right.
An Aho-Corasick automaton gives the longest token that starts at each place, and a token may
follow another only if merging the two's text gives exactly these two tokens.  Where no token may
follow, the last one is taken back and the next shorter one tried; a place found to lead
nowhere is not tried again, so the time is linear in the word's length.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from moodgauge.llm.tables import doc_texts
from moodgauge.llm.tokens import BYTE_LETTERS, ByteLevelWords, in_byte_letters, little_endian

# How byte-level vocabularies cut a text before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class BacktrackingEncoder:
    """Exact byte-pair encoding for a byte-level ``tokenizers`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.merged: dict[tuple[int, int], int] = {}  # pair to rank
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merged[pair] = rank
            self.parts.setdefault(token, pair)
            self.rank.setdefault(token, rank)
        self.length = {i: len(text) for text, i in vocabulary.items()}
        self.shorter = {i: next((vocabulary[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in vocabulary), None)
                        for text, i in vocabulary.items()}
        self.matches = ahocorasick.Automaton()
        for text, i in vocabulary.items():
            self.matches.add_word(text, i)
        self.matches.make_automaton()
        self.compatible = functools.lru_cache(1 << 18)(self._compatible)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the text of ``left`` and ``right`` together gives these two tokens.

        Their merges are undone from the latest one on.  At no moment may the two tokens that
        touch have been due to merge before the next one undone.
        """
        due = len(self.merged)  # rank that the merge of the touching tokens must not be below
        from_right = False
        while True:
            rank = self.merged.get((left, right))
            if rank is not None and (rank < due or rank == due and from_right):
                return False
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:  # of equal merges the left one comes first, so the right one is undone first
                due, from_right, left = a, False, self.parts[left][1]
            else:
                due, from_right, right = b, True, self.parts[right][0]

    def word(self, text: str) -> list[int]:
        """Ids of one word in byte letters."""
        longest = [0] * len(text)
        for stop, token in self.matches.iter(text):  # of matches with one start the longest comes last
            longest[stop + 1 - self.length[token]] = token
        ids: list[int] = []
        dead = bytearray(len(text) + 1)
        at, token = 0, longest[0]
        while True:
            while token is not None:
                after = at + self.length[token]
                if not dead[after] and (not ids or self.compatible(ids[-1], token)):
                    break
                token = self.shorter[token]
            if token is None:
                dead[at] = 1
                token = ids.pop()
                at -= self.length[token]
                token = self.shorter[token]
                continue
            ids.append(token)
            at = after
            if at == len(text):
                return ids
            token = longest[at]

    def piece(self, text: str) -> bytes:
        """Ids, as bytes, of a text that starts at white space or at a document's start."""
        ids: list[int] = []
        for part in self.special_text.split(text) if self.special_text else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for word in WORD.findall(part):
                    ids += self.word(in_byte_letters(word))
        return little_endian(ids)


class OffsetTable:
    """The byte strings of all ids end to end, with the place where each starts."""

    def __init__(self, strings: list[bytes]):
        self.offsets = np.concatenate(([0], np.cumsum([len(s) for s in strings], dtype="i8")))
        self.bytes = np.frombuffer(b"".join(strings), "u1")

    def join(self, ids: np.ndarray) -> bytes:
        """The strings of ``ids`` in turn."""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        stops = np.cumsum(lengths)
        shift = np.repeat(starts - stops + lengths, lengths)
        return self.bytes[shift + np.arange(len(shift))].tobytes()


def token_bytes(path: str) -> list[bytes]:
    """The bytes of every id of a byte-level ``tokenizers`` file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of = {chr(letter): byte for byte, letter in BYTE_LETTERS.items()}
    found = {i: bytes(byte_of[c] for c in text) for text, i in spec["model"]["vocab"].items()}
    found |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [found.get(i, b"") for i in range(max(found) + 1)]



ENCODED = "doc_id long, n_tokens long, ids binary, ids_sha256 string, decoded_sha256 string"


@functools.cache
def codec(path: str) -> tuple[ByteLevelWords, OffsetTable, OffsetTable]:
    """The encoder, the table of token texts and that of decimal ids; one of each per process."""
    texts = token_bytes(path)
    return (ByteLevelWords(BacktrackingEncoder(path).piece), OffsetTable(texts),
            OffsetTable([b"%d," % i for i in range(len(texts))]))


def encode_documents(docs: DataFrame, tokenizer_path: str, with_ids: bool = True) -> DataFrame:
    """Encode whole texts, decode them again, and give both as digests next to the ids.

    ``ids`` holds little-endian unsigned 32-bit integers (NULL without ``with_ids``), ``ids_sha256`` digests the
    decimal ids joined by commas and ``decoded_sha256`` the decoded text.  A NULL text is empty; an empty one has no
    ids.  One row per row of ``docs``.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, texts, decimals = codec(tokenizer_path)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                data = encode(text.as_py())
                ids = np.frombuffer(data, "<u4")
                decoded = texts.join(ids).decode("utf-8", "replace").encode()
                rows.append((len(ids), data if with_ids else None, hashlib.sha256(decimals.join(ids)[:-1]).hexdigest(),
                             hashlib.sha256(decoded).hexdigest()))
            kinds = [pa.int64(), pa.binary(), pa.string(), pa.string()]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *map(pa.array, columns, kinds)],
                                             [c.split()[0] for c in ENCODED.split(", ")])

    return doc_texts(docs).mapInArrow(encoded, ENCODED)
