"""Finds licence statements: fixed phrases, and any block of text that contains most of a licence notice.

The second is an exact set-similarity join of text blocks with notice templates.  Words are ordered by how
many documents of the corpus have them, the rarest first.  A block that contains the required share of a
template must have one of the template's first few words (its prefix), so only blocks around these
rare words are looked at; then their size and the word's position bound the overlap, and what is left
is compared in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.tables import doc_texts

PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
# Opening notices of common licences, in lower case without punctuation.
TEMPLATES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("released under the mit license", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("you may not use this file except in compliance with the license", "apache-2"),
    ("licensed under the gnu general public license version 3", "gpl-3"),
    ("licensed under the gnu general public license version 2", "gpl-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2"),
    ("licensed under a creative commons attribution noncommercial 4 0 international license", "cc-by-nc"),
    ("licensed under a creative commons attribution sharealike 4 0 international license", "cc-by-sa"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
)
#: Share of a template's distinct words that a block must contain, in percent.
CONTAINED = 90
#: Words in a block; blocks overlap by half, so that a notice up to half as long lies whole in one.
BLOCK_WORDS = 48

LICENCES = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
            "blocks array<struct<label: string, start: long, contained: double>>")

# A-Z to lower case; what is neither an ASCII letter or digit nor part of a longer code point to a blank.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


def word_documents(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many documents each of a few given words occurs; counted where the texts are."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(words.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"])

    counts = doc_texts(docs).select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counts.collect()}


class TemplateIndex:
    """Templates by the rare words that a block containing them must have."""

    def __init__(self, templates, documents: dict[bytes, int], contained: int = CONTAINED):
        self.by_word: dict[bytes, list[tuple[int, int]]] = {}
        self.templates = []
        for text, label in templates:
            ordered = sorted(set(words_of(text)), key=lambda w: (documents.get(w, 0), w))
            needed = math.ceil(len(ordered) * contained / 100)
            for place, word in enumerate(ordered[: len(ordered) - needed + 1]):
                self.by_word.setdefault(word, []).append((len(self.templates), place))
            self.templates.append((frozenset(ordered), needed, label))

    def blocks(self, words: list[bytes], block_words: int = BLOCK_WORDS) -> list[tuple[str, int, float]]:
        """``(label, first word of the block, share contained)`` of every block that meets a template's threshold."""
        rare = self.by_word.keys() & set(words)
        if not rare:
            return []
        half, asked = block_words // 2, {}
        for place, word in enumerate(words):
            if word in rare:
                for k in (place // half - 1, place // half):
                    if k >= 0 or k == place // half:
                        asked.setdefault(max(k, 0) * half, set()).update(self.by_word[word])
        found = []
        for start, candidates in sorted(asked.items()):
            block = set(words[start : start + block_words])
            first: dict[int, int] = {}
            for template, place in candidates:
                first[template] = min(place, first.get(template, place))
            for template, place in sorted(first.items()):
                own, needed, label = self.templates[template]
                if min(len(block), len(own) - place) >= needed and (shared := len(own & block)) >= needed:
                    found.append((label, start, shared / len(own)))
        return found


def phrase_places(words: list[bytes], phrases) -> dict[str, list[int]]:
    """Per label, each word at which one of its phrases starts."""
    line, found = b" %s " % b" ".join(words), {}
    for phrase, label in phrases:
        sought, at, counted, place = b" %s " % phrase.encode(), -1, 0, 0
        while (at := line.find(sought, at + 1)) >= 0:
            place += line.count(b" ", counted, at)
            counted = at
            found.setdefault(label, []).append(place)
    return found


def find_licences(docs: DataFrame, phrases=PHRASES, templates=TEMPLATES) -> DataFrame:
    """One row per document: places and labels of the phrases, and every block that contains a template.

    Words are runs of letters and digits, counted from 0.  A NULL or empty text has no words; without a phrase
    ``first_word`` and ``last_word`` are NULL.  ``phrases`` and ``templates`` are short lists of ``(text, label)``.
    """
    index = TemplateIndex(templates, word_documents(docs, {w for text, _ in templates for w in words_of(text)}))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = words_of(text.as_py())
                places = phrase_places(words, phrases)
                every = [p for own in places.values() for p in own]
                blocks = [{"label": a, "start": b, "contained": c} for a, b, c in index.blocks(words)]
                rows.append({"doc_id": doc_id, "n_words": len(words), "n_base": len(every), "first_word": min(every, default=None),
                             "last_word": max(every, default=None), "base_labels": sorted(places), "blocks": blocks})
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return doc_texts(docs).mapInArrow(searched, LICENCES)


SCHEMA = pa.schema([(n, pa.int64()) for n in ("doc_id", "n_words", "n_base", "first_word", "last_word")] + [
    ("base_labels", pa.list_(pa.string())),
    ("blocks", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("contained", pa.float64())])))])
