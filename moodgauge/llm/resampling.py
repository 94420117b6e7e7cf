"""Draws the documents that look most like a target corpus: importance resampling on hashed features.

Words and pairs of neighbouring words are features, and each falls into one of a fixed number of buckets.  A
bucket gains if the target has it more often than the documents do.  A document's weight is its mean
gain; with random noise of the right shape (Gumbel) added, the highest scores are a random draw without
replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from moodgauge.llm.tables import doc_texts, stored

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Whatever stands between words: all of ASCII but digits and lower-case letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def feature_buckets(text: str, split: pre_tokenizers.PreTokenizer) -> tuple[int, np.ndarray]:
    """The number of words, and the buckets of all words and word pairs."""
    data = text.encode().lower()  # bytes lower-case A-Z alone
    lowered = data.decode()
    offsets = [place for _, place in split.pre_tokenize_str(lowered)]
    if len(data) != len(lowered):  # offsets count characters
        parts = [lowered[a:b].encode() for a, b in offsets]
        words = list(map(crc32, parts))
        pairs = [crc32(b" " + part, word) for part, word in zip(parts[1:], words)]
    else:
        words = [crc32(data[a:b]) for a, b in offsets]
        pairs = [crc32(data[a:d]) if c - b == 1 and data[b] == 32 else crc32(b" " + data[c:d], word)
                 for (a, b), (c, d), word in zip(offsets, offsets[1:], words)]
    return len(words), (np.array(words + pairs, "u4") % BUCKETS).astype("<u2")


def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split = pre_tokenizers.Split(Regex(BETWEEN), "removed")
    for batch in batches:
        found = [feature_buckets(t.as_py(), split) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), pa.array([n for n, _ in found], pa.int64()), pa.array([b.tobytes() for _, b in found], pa.binary())],
            ["doc_id", "n_words", "buckets"])


HASHED = "doc_id long, n_words long, buckets binary"


def histogram(features: DataFrame) -> np.ndarray:
    """How many features fall into each bucket; a task sends on one row per bucket at most."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, "i8")
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["buckets"].to_pylist()), "<u2"), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    counts = np.zeros(BUCKETS, "i8")
    for row in features.select("buckets").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of how much more common it is in the target, rounded down."""
    s_all, t_all = float(source.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.astype("f8"), target.astype("f8"))], "i8")


def weighed(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(b.as_py(), "<u2") for b in batch["buckets"]]
            weights = [int(gain[b].sum()) // len(b) if len(b) else 0 for b in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], pa.array([len(b) for b in found], pa.int64()), pa.array(weights, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(summed, "doc_id long, n_words long, n_features long, weight long")


def with_rank(scored: DataFrame, percent: int) -> DataFrame:
    """``rank`` by falling ``score``, then ``doc_id``, for the first ``percent`` of the rows that are ``eligible``.

    Weight and noise are both bounded, so there are some 100,000 different scores at most, however many documents.
    Their counts say where each score's ranks begin, and only documents of one score are put in order together.
    """
    counts = stored(scored.where("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n")), "score-counts")
    drawn = (counts.agg(F.sum("n")).first()[0] or 0) * percent // 100
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("score", F.lit(True).alias("eligible"), F.coalesce(F.sum("n").over(above), F.lit(0)).alias("before")).where(F.col("before") < drawn)
    placed = scored.join(F.broadcast(begins), ["score", "eligible"], "left")
    first = placed.where("before IS NOT NULL").withColumn("turn", F.row_number().over(Window.partitionBy("score").orderBy("doc_id")))
    rank = F.col("before") + F.col("turn")
    return first.withColumn("rank", F.when(rank <= drawn, rank)).drop("turn").unionByName(
        placed.where("before IS NULL").withColumn("rank", F.lit(None).cast("long"))).drop("before")


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    The ``percent`` of the documents with at least 20 words that score highest are drawn and have a rank, from 1; ties go to
    the smaller ``doc_id``.  ``target`` has a ``text``.  NULL and empty texts have no features and weight 0.  The noise
    depends on ``seed`` and ``doc_id`` alone, so rows that repeat both id and text tie, and each has a rank of its own.
    """
    features = stored(doc_texts(docs).mapInArrow(hashed, HASHED), "feature-buckets")
    wanted = doc_texts(target.select(F.lit(None).cast("long").alias("doc_id"), "text")).mapInArrow(hashed, HASHED)
    weights = weighed(features, gains(histogram(features), histogram(wanted)))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    scored = weights.withColumn("score", F.col("weight") + noise).withColumn("eligible", F.col("n_words") >= LEAST_WORDS)
    return with_rank(stored(scored, "resampling-scores"), percent).select("doc_id", "n_features", "weight", "score", "rank")


def drawn_documents(docs: DataFrame, target: DataFrame, percent: int, seed: int) -> DataFrame:
    """The rows of ``docs`` that :func:`resample` draws, with all their columns."""
    drawn = resample(docs, target, percent, seed).where("rank IS NOT NULL").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["drawn_id"]), "left_semi")
