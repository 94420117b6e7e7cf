"""Quality rules on whole texts, judged per document and then per host.

A host whose documents mostly fail the rules is unlikely to have good ones among the rest.  Its
failure rate is shrunk towards that of all hosts by a beta prior fitted to them, so that a few
failures of a small host don't condemn it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.tables import doc_texts, stored, with_values

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
#: A host is dropped if more than this share of its documents fails, after shrinking.
HOST_LIMIT = 0.5

FIGURES = ("doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of five which occurs at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    runs = ids[:n].copy()
    for k in range(1, WINDOW):
        runs *= _MIX
        runs ^= runs >> np.uint64(29)
        runs += ids[k : k + n]
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    steps = np.zeros(len(words) + 1, "i8")
    starts = np.flatnonzero(np.isin(runs, again))
    steps[starts] += 1
    steps[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(steps)))


def text_figures(text: str) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and repeated words of a text."""
    data = text.encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    return (len(words), len(text) - len(data) + len(data.translate(None, SPACE)), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def document_figures(docs: DataFrame, host: str) -> DataFrame:
    """The figures of :func:`text_figures` for every row; a NULL text has none."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = np.array([text_figures(t.as_py()) for t in batch["text"]], "i8").reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["host"].cast(pa.string()), *map(pa.array, figures.T)],
                                             re.findall(r"(\w+) \w+", FIGURES))

    return doc_texts(docs, F.col(host).alias("host")).mapInArrow(measured, FIGURES)


def judge_documents(docs: DataFrame, host: str) -> DataFrame:
    """One row per document: its figures, ``base_failed``, ``host_rate`` and ``kept``.

    A document fails with fewer than 10 words or with over 20 % of its words in repeated runs.
    ``host_rate`` is the shrunk failure rate of its host (NULL without a host); a document is kept if
    neither it nor its host fails.
    """
    figures = stored(document_figures(docs, host), "quality-figures").withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    hosts = figures.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("base_failed").alias("failed"))
    alpha, beta = beta_prior(hosts)
    rates = hosts.select("host", ((F.col("failed") + alpha) / (F.col("n") + alpha + beta)).alias("host_rate"))
    return with_values(figures, rates, "host", F.xxhash64("doc_id", "n_words", "word_chars")).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= HOST_LIMIT))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """``alpha`` and ``beta`` by moments: the mean rate, and how much more rates differ than chance explains."""
    sums = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count(F.lit(1)).alias("hosts"),
                     F.sum(F.col("failed") ** 2 / F.col("n")).alias("squares")).first()
    if not sums["n"] or not 0 < sums["failed"] < sums["n"]:
        return (1.0, 1.0) if not sums["n"] else (sums["failed"] / sums["n"] + 0.5, 1.5 - sums["failed"] / sums["n"])
    mean = sums["failed"] / sums["n"]
    spread = (sums["squares"] - sums["n"] * mean**2) / (mean * (1 - mean))  # hosts - 1 on average by chance alone
    excess = max(spread - (sums["hosts"] - 1), 0.0) / sums["n"]
    strength = min(max(1 / excess - 1 if excess else 1000.0, 2.0), 1000.0)
    return mean * strength, (1 - mean) * strength
