"""Finds phrases whose words keep each other's company, by dynamic itemset counting.

The documents are dealt into shards that are scanned in a circle.  Words are counted from the first scan on.  A longer
phrase is counted as soon as both phrases that it consists of, without its last and without its first word, have
reached the threshold, and until every shard has been scanned once since.  So short and long phrases
are counted in the same scans, and phrases with a rare part never are.

A scan must know which phrases have reached the threshold.  There may be any number of them, so it gets a bitmap of
fixed size with a bit for each one's hash.  A bit that two phrases share can only make a scan count more than needed.
Scans count hashes of 63 bits.  With a million frequent phrases among a billion, the chance that any two share one and a
count is too high is about 1 in 10,000.
Afterwards the frequent phrases are spelled out, first from a small part of the texts and then from larger ones.  Each part is only
searched for what those before it don't have, so a phrase is sent on a few times, not once for every task that meets it.
The lowest bit of a hash tells the longest phrases, which no scan needs to know, as they are part of no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.llm.bitmaps import bitmap_of, has_bits, unpacked
from moodgauge.llm.tables import stored

#: Few, so that there are few jobs; the first phrases of two words are counted from the second shard on.
SHARDS = 2
LONGEST = 4
#: Bytes of text whose phrases are counted together, and counted occurrences that a task holds.
CHUNK_BYTES, HELD = 1 << 22, 1 << 22
#: Where the parts of the texts that phrases are spelled out from begin and end, in shares of the last number.
SPELLED_FROM = (0, 1, 8, 64)
#: Groups that each language's phrases are first ranked in.
RANKED_IN = 64

BREAK = b"\xff"  # no UTF-8 text has this byte
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * BREAK)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words, with :data:`BREAK` between pieces."""
    return text.translate(_LOWER).replace(BREAK, b" \xff ").split()


def phrase_hashes(words: list[bytes], lang: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the hashes of the runs at every place, and which of them lie within a piece."""
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))
    inside = single != np.uint64(xxhash.xxh3_64_intdigest(BREAK))
    runs = single ^ np.uint64(xxhash.xxh3_64_intdigest(BREAK + lang.encode()))
    within = inside
    for length in range(1, LONGEST + 1):
        yield runs & ~np.uint64(1) | np.uint64(length == LONGEST), within
        runs = (runs[:-1] ^ runs[:-1] >> np.uint64(29)) * _MIX + single[length:]
        within = within[:-1] & inside[length:]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined until they are large enough to be counted together."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            data = text.as_py().encode()
            held.setdefault(lang, []).append(data)
            sizes[lang] = sizes.get(lang, 0) + len(data)
            if sizes[lang] >= CHUNK_BYTES:
                yield lang, b"\n".join(held.pop(lang))
                sizes[lang] = 0
        for lang, texts in held.items():
            yield lang, b"\n".join(texts)


def count_active(bitmaps: Broadcast, with_words: bool):
    """Counts words, and phrases whose parts have all reached the threshold but hadn't one cycle ago."""

    def counted(hashes: list[np.ndarray]) -> pa.RecordBatch:
        values, n = np.unique(np.concatenate(hashes or [np.empty(0, "u8")]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values.view("i8")), pa.array(n.astype("i8"))], ["hash", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = map(unpacked, bitmaps.value)
        held, size = [], 0
        for lang, text in chunks(batches):
            parts = None
            for runs, within in phrase_hashes(words_of(text), lang):
                if parts is None:
                    active = within if with_words else np.zeros(len(runs), bool)
                elif now is None:
                    break
                else:
                    active = within & parts[0][:-1] & parts[0][1:]
                    if before is not None:
                        active &= ~(parts[1][:-1] & parts[1][1:])
                held.append(runs[active])
                size += len(held[-1])
                parts = [b is not None and has_bits(b, runs) for b in (now, before)]
            if size >= HELD:
                yield counted(held)
                held, size = [], 0
        yield counted(held)

    return run


def frequent_hashes(texts: DataFrame, least: int) -> DataFrame:
    """``hash`` and ``n`` of every phrase that occurs ``least`` times in ``texts(lang, text)``."""
    spark = texts.sparkSession
    dealt = stored(texts.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(SHARDS))), "phrase-shards", "shard")
    counts, bitmaps, turn = None, [None] * (SHARDS + 1), 0  # those after the last scans, the latest at the end
    while turn < SHARDS or bitmaps[-1] != bitmaps[0]:
        seen = spark.sparkContext.broadcast((bitmaps[-1], bitmaps[0]))
        shard = dealt.where(F.col("shard") == turn % SHARDS).select("lang", "text")
        new = shard.mapInArrow(count_active(seen, turn < SHARDS), "hash long, n long").withColumn("since", F.lit(turn))
        if counts is not None:
            new = new.unionByName(counts)
        total = new.groupBy("hash").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
        # A rare phrase that was first seen a whole cycle ago has been counted in every shard.
        counts = stored(total.where((F.col("n") >= least) | (F.col("since") > turn - SHARDS + 1)), "phrase-counts")
        seen.destroy()
        bitmaps = [*bitmaps[1:], bitmap_of(counts.where((F.col("n") >= least) & (F.col("hash") % 2 == 0)))]
        turn += 1
    return counts.where(F.col("n") >= least).select("hash", "n")


def spell_out(wanted: Broadcast):
    """Texts of the phrases whose hash is ``wanted``, once a chunk; the row without a phrase has the number of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = unpacked(wanted.value)
        for lang, text in chunks(batches):
            words = words_of(text)
            hashes, phrases, total = [], [None], 0
            for length, (runs, within) in enumerate(phrase_hashes(words, lang), 1):
                if length == 1:
                    total = np.count_nonzero(within)
                places = np.flatnonzero(within & has_bits(bitmap, runs))
                found, first = np.unique(runs[places], return_index=True)
                hashes += found.view("i8").tolist()
                phrases += [b" ".join(words[i : i + length]).decode() for i in places[first].tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(phrases)), pa.array([None, *hashes], pa.int64()), pa.array(phrases, pa.string()),
                 pa.array([total] + [None] * len(hashes), pa.int64())], ["lang", "hash", "phrase", "words"])

    return run


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for all words and phrases that occur ``least`` times; a NULL phrase has the number of all words."""
    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    frequent = frequent_hashes(texts, least)
    share, missing, parts = F.pmod(F.xxhash64("text"), F.lit(SPELLED_FROM[-1])), frequent, []
    for start, stop in pairwise(SPELLED_FROM):
        wanted = docs.sparkSession.sparkContext.broadcast(bitmap_of(missing))
        spelled = texts.where((share >= start) & (share < stop)).mapInArrow(spell_out(wanted), "lang string, hash long, phrase string, words long")
        parts.append(stored(spelled.groupBy("lang", "hash").agg(F.min("phrase").alias("phrase"), F.sum("words").alias("words")), "phrase-texts"))
        wanted.destroy()
        missing = missing.join(parts[-1], "hash", "left_anti")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    # A bit that hashes share can have a phrase spelled out again.
    found = found.groupBy("lang", "hash").agg(F.min("phrase").alias("phrase"), F.sum("words").alias("words"))
    counted = found.join(frequent, "hash", "left").select("lang", "phrase", F.coalesce("n", "words").alias("n"))
    return stored(counted.where("n IS NOT NULL"), "phrase-counts")


def _whole(numerator: Column, denominator: Column) -> Column:
    """The quotient rounded down, from products of up to 38 digits."""
    return F.call_function("div", numerator.cast("decimal(38,0)"), denominator.cast("decimal(20,0)"))


def collocations(docs: DataFrame, least: int, covered: int, most: int) -> DataFrame:
    """The ``most`` strongest phrases of 2 to 4 words per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do where it is cut into the weakest pair,
    and ``score`` is 2,000,000 a / (l + r), rounded down.  Phrases that occur fewer than ``least`` times are left out, as are those with
    ``covered`` percent of their places inside one longer phrase.  ``n`` is the number of words of the language.
    Phrases don't cross punctuation or lines.  NULL texts have no words; a NULL language counts as ``und``.
    """
    counts = phrase_counts(docs, least)
    known = counts.where("phrase IS NOT NULL")
    words = F.split("phrase", " ", -1)
    phrases = known.withColumn("words", words).where(F.size("words") > 1).withColumnRenamed("n", "a")
    cut = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, LONGEST), " ").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = _whole(F.col("a").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(10,0)"), F.col("l") + F.col("r"))
    weakest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    runs = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: F.array_join(F.slice("words", start, size), " "))))
    inside = phrases.where(F.size("words") > 2).select("lang", F.explode(runs).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    hidden = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * covered
    left = weakest.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(hidden, F.lit(False))).select("lang", "phrase", "a", "cut.*")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_IN))  # so that no task ranks a whole language
    best = left.withColumn("turn", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))).where(F.col("turn") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    totals = counts.where("phrase IS NULL").select("lang", F.col("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
