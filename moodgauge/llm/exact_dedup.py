"""Groups equal texts, with frequent ones handled apart.

Most texts are rare and a shuffle by digest brings their copies together.  A text that makes up a large
share of all rows would put that share into one task.  So frequent digests are found first, by the
Misra-Gries counters inside Spark's ``approx_top_k``: any digest with more than a small share of the rows is
sure to be among them.  They are counted exactly, the result is small by construction, and their
rows are resolved by a broadcast join without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.llm.tables import doc_texts, stored

#: Digests are counted in this many separate classes, so that no single task merges all counters.
CLASSES = 64
#: Most frequent digests to look for in each class; CLASSES * FREQUENT rows are broadcast at most.
FREQUENT = 32
#: Counters in each class: a digest is found if it has more than about 1 / COUNTERS of its class's rows.
COUNTERS = 1024


def text_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts one row with the largest ``doc_id`` stays; ``keep_id`` names it.  NULL and empty texts are equal.
    A row without a ``doc_id`` is kept only if no equal text has one.
    """
    digest = F.unhex(F.sha2(F.col("text"), 256))
    # Rows that repeat both id and text differ by their number alone.
    row = F.struct("doc_id", F.monotonically_increasing_id().alias("number"))
    digests = stored(doc_texts(docs).select(row.alias("row"), digest.alias("digest")), "text-digests")
    digests = digests.withColumn("hash", F.xxhash64("digest"))
    counters = digests.groupBy(F.pmod("hash", F.lit(CLASSES)).alias("class")).agg(
        F.expr(f"approx_top_k(hash, {FREQUENT}, {COUNTERS})").alias("top"))
    frequent = counters.select(F.explode("top.item").alias("hash"))
    largest = (
        digests.join(F.broadcast(frequent), "hash", "left_semi")
        .groupBy("digest")
        .agg(F.max("row").alias("keep"), F.count(F.lit(1)).alias("group_size"))
    )
    largest = stored(largest, "frequent-texts")
    copies = Window.partitionBy("digest")
    resolved = digests.join(F.broadcast(largest), "digest").select("row", "digest", "keep", "group_size").unionByName(
        digests.join(F.broadcast(largest), "digest", "left_anti").select(
            "row", "digest", F.max("row").over(copies).alias("keep"),
            F.count(F.lit(1)).over(copies).alias("group_size"))
    )
    return resolved.select("row.doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                           (F.col("row.number") == F.col("keep.number")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, with all its columns."""
    copies = text_copies(docs).groupBy(F.col("doc_id").alias("copied_id"), F.col("text_sha256").alias("copied_text")).agg(
        F.max("kept").alias("stays"), F.count(F.lit(1)).alias("rows")).where("rows > 1 OR NOT stays")
    copies = stored(copies, "copied-texts")
    # An id alone may stand for several texts, as a missing one does.
    text = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    same = docs["doc_id"].eqNullSafe(copies["copied_id"]) & (text == copies["copied_text"])
    repeated = docs.join(copies.where("stays"), same, "left_semi").groupBy("doc_id", text).agg(F.first(F.struct(*docs.columns)).alias("row"))
    return docs.join(copies, same, "left_anti").unionByName(repeated.select("row.*"))
