"""Toxicity scores from how well short windows of a text compress with two zstandard dictionaries.

One dictionary comes from toxic text, the other from ordinary text.  A window with toxic words takes fewer
bytes with the first.  Both end in the same common words, so that ordinary windows compress alike and only what
marks toxic text makes a difference; word forms not seen in training still match in part.  A
logistic curve fitted to other labelled documents turns the differences into a score from 0 to 1.

Words are chosen by the number of different words they follow, not by how often they occur: copies of a
toxic document repeat its harmless words too, but always in the same place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.tables import doc_texts, released, stored

#: Labelled texts of each class that the model is fitted to, and the longest of them in characters: at
#: most 2 * 3000 * 20,000 characters reach the driver.  Everything else covers all documents.
FIT_ROWS = 3000
FIT_CHARS = 20_000
WINDOW_WORDS = 8
COMMON_BYTES = 1 << 16
#: Least log-likelihood ratio, and how many times likelier in toxic text, for a word of the toxic dictionary.
SIGNIFICANT = 14.0
LIKELIER = 8.0
PUNCTUATION = b".,!?;:()\"'"


def windows(text: str) -> list[bytes]:
    words = text.lower().encode().split()
    return [b" %s " % b" ".join(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)]


def contexts(texts: Iterable[str]) -> Counter:
    """For each word, after how many different words it stands."""
    pairs: set[tuple[bytes, bytes]] = set()
    for text in texts:
        words = [w.strip(PUNCTUATION) for w in text.lower().encode().split()]
        pairs.update(zip([b"", *words], words))
    return Counter(word for _, word in pairs if word)


def dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Dictionary contents for toxic and for ordinary text, the most telling words last."""
    in_toxic, in_ordinary = contexts(toxic), contexts(ordinary)
    n, m = max(1, in_toxic.total()), max(1, in_ordinary.total())

    def telling(word: bytes) -> bool:
        a, b = in_toxic[word], in_ordinary[word]
        expected = (a + b) / (n + m)
        ratio = 2 * (a * math.log(a / (expected * n)) + (b * math.log(b / (expected * m)) if b else 0))
        return a * m > LIKELIER * b * n and ratio > SIGNIFICANT

    marks = sorted(filter(telling, in_toxic), key=lambda w: (in_toxic[w], w))
    common, size = [], 0
    for word, _ in sorted(((in_ordinary - Counter(dict.fromkeys(marks, m))).items()), key=lambda x: (-x[1], x[0])):
        common.append(word)
        size += len(word) + 1
        if size > COMMON_BYTES:
            break
    shared = b" %s " % b" ".join(reversed(common))
    return b" " + b" ".join(marks) + shared, shared


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(5))

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return {"toxic": self.toxic, "ordinary": self.ordinary, "weights": self.weights, "_compressors": None}

    def _compress(self):
        if self._compressors is None:
            settings = zstandard.ZstdCompressionParameters.from_level(
                9, min_match=5, write_content_size=False, write_checksum=False, write_dict_id=False)
            made = []
            for content in (self.toxic, self.ordinary):
                dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                dictionary.precompute_compress(compression_params=settings)
                made.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary).compress)
            self._compressors = made
        return self._compressors

    def features(self, text: str) -> tuple[float, ...]:
        """Largest saving of a window, the savings that stand out, and the number of windows."""
        toxic, ordinary = self._compress()
        saved = [len(ordinary(w)) - len(toxic(w)) for w in windows(text)] or [0]
        large = sum(s for s in saved if s >= 3)
        return 1.0, max(saved), math.log1p(large), math.log(len(saved)), large / len(saved)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.features(text), self.weights), -30, 30))))


def fit(toxic: list[str], ordinary: list[str], toxic_share: float) -> ToxicityModel:
    """Two thirds of each class make the dictionaries, the rest calibrates the score.

    ``toxic_share`` is the share of toxic texts among all labelled ones, which the samples need not have.
    """
    if not toxic or not ordinary:
        share = min(max(toxic_share, 0.01), 0.99)
        return ToxicityModel(b"", b"", np.array([math.log(share / (1 - share)), 0, 0, 0, 0]))
    model = ToxicityModel(*dictionaries(*([t for i, t in enumerate(x) if i % 3] or x for x in (toxic, ordinary))))
    held = [toxic[::3], ordinary[::3]]
    x = np.array([model.features(t) for texts in held for t in texts])
    y = np.repeat([1.0, 0.0], [len(t) for t in held])
    weight = np.where(y == 1, toxic_share / len(held[0]), (1 - toxic_share) / len(held[1])) * len(y)
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.1 * w
        w = w + np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 0.1 * np.eye(len(w)), slope)
    model.weights = w
    return model


def fit_documents(docs: DataFrame, labels: DataFrame, usable) -> ToxicityModel:
    """Fit to a bounded sample, by hash, of the labelled documents for which ``usable`` holds.

    Only ids, hashes and lengths of all documents move; texts are fetched for the sample alone.  Repeated labels and rows count once.
    """
    labelled = labels.where(F.col("toxic").isNotNull() & usable).select("doc_id", "toxic").distinct()
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    texts = doc_texts(docs).where(F.length("text").between(1, FIT_CHARS)).withColumn("text_hash", F.xxhash64("text"))
    found = stored(texts.select("doc_id", "text_hash").distinct().join(labelled, "doc_id"), "labelled-texts")
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("text_hash")]
    chosen = [found.where(F.col("toxic") == label).orderBy(*order).limit(FIT_ROWS) for label in (1, 0)]
    sample = texts.join(F.broadcast(stored(chosen[0].unionByName(chosen[1]), "toxicity-sample")), ["doc_id", "text_hash"])
    rows = sample.dropDuplicates(["doc_id", "text_hash", "toxic"]).select("toxic", "text", F.struct(*order).alias("turn")).collect()
    rows.sort(key=lambda r: r["turn"])
    return fit(*([r["text"] for r in rows if r["toxic"] == label] for label in (1, 0)), counts.get(1, 0) / max(1, sum(counts.values())))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row; NULL and empty texts get the score of a text without toxic words."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            scores = pa.array([model.score(t.as_py()) for t in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), scores], ["doc_id", "score"])

    return doc_texts(docs).mapInArrow(scored, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, score: float) -> DataFrame:
    """The rows of ``docs`` whose text scores less than ``score``, unchanged and without a shuffle."""

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            yield batch.filter(pa.array([model.score(t.as_py() or "") < score for t in batch["text"]], pa.bool_()))

    return docs.mapInArrow(filtered, docs.schema)
