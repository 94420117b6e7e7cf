"""Groups near-duplicate documents: circulant MinHash finds candidates, whole shingle sets confirm them.

A signature needs a few hundred random orders of all shingles.  Here two permutations give them all: the
first scatters the shingles over a ring, the second ranks the ring's places, shifted by one more step for
each coordinate.  Documents that agree in a whole band of coordinates are candidates.

Documents with equal sets are one class.  In a bucket of candidates each class is first compared with the
bucket's smallest alone, which joins large groups of copies without pairing all their members.  Classes that
this leaves apart are compared with the most central member of each of their buckets.  Only what is
then still outside a bucket's main group is compared with the other groups that share one of its rarest shingles:
first with each larger group as a whole, and with its members only if all of them together have enough of its
shingles.  So no chain of similar documents is lost, and two large families that resemble each other don't pair all members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.llm.components import components
from moodgauge.llm.tables import doc_texts, released, stored

SHINGLE_WORDS = 5
#: Least similarity (shared shingles of all shingles), in percent.
SIMILAR = 75
#: Two documents of that similarity miss each other in all bands with a chance of 0.00002.
BANDS, BAND_ROWS = 40, 5

_UPPER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFTS = (np.arange(1, BANDS * BAND_ROWS + 1, dtype="u8") * np.uint64(0x9E3779B1)).astype("u4")[:, None]
_AT_ONCE = 1024


def shingles(text: str) -> np.ndarray:
    """Hashes of the distinct runs of five words, ascending; of all words if there are fewer, none without words."""
    words = text.encode().translate(_UPPER).split()
    if not words:
        return np.empty(0, "u8")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1
    runs = np.full(n, size, "u8")
    for k in range(size):
        runs = (runs ^ hashes[k : k + n]) * _MIX
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def signature(hashes: np.ndarray) -> np.ndarray:
    """All coordinates: the least rank of the shingles' places, for each shift of the ranking."""
    places = (hashes * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)).astype("u4")
    least = np.full(len(_SHIFTS), 0xFFFFFFFF, "u4")
    for i in range(0, len(places), _AT_ONCE):
        ranks = places[i : i + _AT_ONCE] + _SHIFTS
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            ranks ^= ranks >> np.uint32(shift)
            ranks *= np.uint32(factor)
        ranks ^= ranks >> np.uint32(16)
        np.minimum(least, ranks.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype="u8")
    for row in least.reshape(BANDS, BAND_ROWS).T.astype("u8"):
        keys = (keys ^ row) * _MIX
        keys ^= keys >> np.uint64(32)
    return keys.view("i8")


def set_id(found: np.ndarray) -> int:
    """A signed 64-bit number that stands for a set of shingles."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view("i8"))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        rows = []
        for text in batch["text"]:
            found = shingles(text.as_py())
            rows.append((len(found), set_id(found), band_keys(signature(found)) if len(found) else []))
        columns = zip(*rows) if rows else [[]] * 3
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), batch["text_hash"], *map(pa.array, columns, kinds)], ["doc_id", "text_hash", "n", "node", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            found = [shingles(t.as_py()) for t in part["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(set_id, found), pa.int64()), pa.array([f.view("i8") for f in found], pa.list_(pa.int64()))], ["node", "set"])


def _close(n: Column, m: Column) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * F.least(n, m) >= SIMILAR * F.greatest(n, m)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` whose whole sets are similar enough."""
    left, right = sets.select(F.col("node").alias("a"), F.col("set").alias("x")), sets.select(F.col("node").alias("b"), F.col("set").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= SIMILAR * (F.size("x") + F.size("y") - shared)).select("a", "b")


def with_group(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Bucket members with their ``group``; a node without links is a group of its own."""
    placed = members.select("band", "key", "a", "n").join(groups.select(F.col("node").alias("a"), F.col("component").alias("group")), "a", "left")
    return stored(placed.withColumn("group", F.coalesce("group", "a")), "bucket-groups")


def with_central(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Bucket members with their ``group``, and the bucket's most central member ``b`` with its size and group (``main``).

    That is the one whose buckets have the most members in all.  Among copies that were each changed in other places it is
    the text that they were made from, or the least changed one, and so the likeliest to be similar to the others.
    """
    placed = with_group(members, groups)
    crowds = stored(members.groupBy("a").agg(F.sum("members").alias("crowd")), "node-crowds")
    central = placed.join(crowds, "a").groupBy("band", "key").agg(
        F.max(F.struct("crowd", "a", "n", "group")).alias("c"), F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    central = central.select("band", "key", F.col("c.a").alias("b"), F.col("c.n").alias("m"), F.col("c.group").alias("main"))
    return stored(placed.join(stored(central, "bucket-central"), ["band", "key"]), "bucket-groups")


def apart_from_largest(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets with several groups: ``a``, its ``group``, and whether it is ``outside`` a bucket's largest one.

    Of two nodes in different groups of a bucket, one at least is outside.  Were another group the main one, all members
    of a large group would be outside because of a single stranger.
    """
    placed = with_group(members, groups)
    sizes = placed.groupBy("band", "key", "group").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("band", "key").agg(F.max(F.struct("size", "group")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    largest = stored(largest.select("band", "key", F.col("largest.group").alias("main")), "bucket-largest")
    return placed.join(largest, ["band", "key"]).groupBy("a").agg(F.max(F.col("group") != F.col("main")).alias("outside"), F.first("group").alias("group"))


def by_members(met: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``met(c, group)`` as pairs ``a, c`` where the group has one node only, and the other rows."""
    single = stored(nodes.groupBy("group").agg(F.min("a").alias("a"), F.max("a").alias("last")).where("a = last").drop("last"), "single-nodes")
    return met.join(single, "group").select("a", "c"), met.join(single, "group", "left_anti")


def sharing_rare(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of an ``outside`` node with one of another group that can be similar.

    Similar sets share most of their shingles, so they share one of the rarest quarter of each; a passage
    that many documents have isn't among these and pairs nobody.  Any order of shingles would be
    exact; by their number in these nodes it is also quick.

    A node's shingles that no member of a group has can't be shared with any of them.  That rules out most groups
    as a whole, at the cost of one comparison for each node and group.  A group of one node is left to
    the comparison of whole sets, as counting its shingles first would do the same work, a row for each.
    """
    held = stored(sets.join(nodes.withColumnRenamed("a", "node"), "node").select("node", "outside", "group", F.size("set").alias("n"), F.explode("set").alias("shingle")), "held-shingles")
    counted = held.join(stored(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("held_by")), "shingle-counts"), "shingle")
    turn = F.row_number().over(Window.partitionBy("node").orderBy("held_by", "shingle"))
    rare = counted.withColumn("turn", turn).where(F.col("turn") <= F.col("n") - F.ceil(F.col("n") * SIMILAR / 100) + 1)
    rare = stored(rare.select("shingle", F.col("node").alias("a"), "n", "group", "outside", (F.col("n") - F.col("turn") + 1).alias("rest")), "rare-shingles")
    outside = rare.where("outside").select("shingle", F.col("a").alias("c"), F.col("n").alias("k"), F.col("group").alias("own"), F.col("rest").alias("left"))

    def possible(least: Column, most: Column, rest: Column) -> Column:
        """Whether ``c`` can be similar to a set of ``least`` to ``most`` shingles, if this is the first they share."""
        size = F.greatest(least, F.ceil(F.col("k") * SIMILAR / 100))
        return (size <= most) & (100 * F.col("k") >= SIMILAR * least) & ((100 + SIMILAR) * F.least(rest, "left") >= SIMILAR * (F.col("k") + size))

    groups = rare.groupBy("group", "shingle").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max("rest").alias("rest"))
    close = possible(F.col("least"), F.col("most"), F.col("rest"))
    met = outside.join(groups, "shingle").where((F.col("group") != F.col("own")) & close).groupBy("c", "k", "group").agg(F.min("least").alias("least"))
    single, met = by_members(stored(met, "met-groups"), nodes)
    theirs = held.join(met.select("group").distinct(), "group", "left_semi").select("group", "shingle")
    shared = met.join(held.select(F.col("node").alias("c"), "shingle"), "c").join(theirs, ["group", "shingle"], "left_semi").groupBy(
        "c", "k", "group", "least").agg(F.count(F.lit(1)).alias("shared"))
    size = F.greatest("least", F.ceil(F.col("k") * SIMILAR / 100))
    similar = stored(shared.where((100 + SIMILAR) * F.col("shared") >= SIMILAR * (F.col("k") + size)).select("c", "group"), "similar-groups")

    others = rare.drop("outside").join(similar.select("group").distinct(), "group", "left_semi")
    pairs = outside.join(similar, "c").join(others, ["group", "shingle"]).where(possible(F.col("n"), F.col("n"), F.col("rest"))).select("a", "c")
    return pairs.unionByName(single).select(F.least("a", "c").alias("a"), F.greatest("a", "c").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash``.

    ``component_id`` is the smallest ``doc_id`` that similar documents lead to; that document is kept.  NULL
    and empty texts have no shingles and are linked with nothing.  Where rows share an id, each counts by its own
    text; if several in a group have the smallest id, the one with the smallest ``text_hash`` is kept, and rows that repeat
    both are kept or dropped together.  A row without an id is kept if nothing similar has one.
    """
    texts = doc_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    sketches = stored(texts.mapInArrow(_sketches, "doc_id long, text_hash long, n long, node long, keys array<long>"), "sketches")
    # Rows without an id come last, so they stand for a group only if all of it has none.
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    classes = stored(sketches.where("n > 0").groupBy("node").agg(F.min(F.struct(order.alias("first"), "n", "keys")).alias("c")).select("node", "c.*"), "shingle-classes")
    # The earliest document of a bucket is most likely the one that others were copied from.
    rows = classes.select(F.col("node").alias("a"), "n", F.coalesce("first.doc_id", F.lit((1 << 63) - 1)).alias("age"), F.posexplode("keys").alias("band", "key"))
    smallest = stored(
        rows.groupBy("band", "key").agg(F.min(F.struct("age", "a", "n")).alias("s"), F.count(F.lit(1)).alias("members")).where("members > 1").select(
            "band", "key", F.col("s.a").alias("b"), F.col("s.n").alias("m"), "members"), "bucket-smallest")
    members = stored(rows.drop("age").join(smallest, ["band", "key"]), "bucket-members")

    compared = classes.join(members.select(F.col("a").alias("node")).distinct(), "node", "left_semi").select("first.*")
    one = texts["doc_id"].eqNullSafe(compared["doc_id"]) & (texts["text_hash"] == compared["text_hash"])
    sets = stored(texts.join(compared, one, "left_semi").mapInArrow(_sets, "node long, set array<long>").dropDuplicates(["node"]), "shingle-sets")
    to_smallest = members.where((F.col("a") != F.col("b")) & _close(F.col("n"), F.col("m"))).select("a", "b").distinct()
    links = stored(confirmed(stored(to_smallest, "candidates"), sets), "near-links")
    to_central = with_central(members, components(links)).where((F.col("group") != F.col("main")) & _close(F.col("n"), F.col("m"))).select("a", "b").distinct()
    links = links.unionByName(stored(confirmed(stored(to_central, "candidates"), sets), "near-links"))
    groups = components(links)

    apart = stored(apart_from_largest(members, groups), "apart")
    links = links.unionByName(confirmed(stored(sharing_rare(apart, sets), "candidates"), sets))
    groups = components(links)

    placed = classes.select("node", "first").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("first"))
    ids = stored(placed.select("node", "component").join(firsts, "component").select("node", "first"), "class-firsts")
    found = sketches.select("doc_id", "text_hash", "n", "node").join(ids, "node", "left")
    alone = F.col("n") == 0
    return found.select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | order.eqNullSafe(F.col("first"))).alias("kept"), "text_hash")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one of each group, with all their columns."""
    dropped = near_duplicate_groups(docs).where(~F.col("kept")).select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(dropped["dropped_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == dropped["dropped_hash"])
    return docs.join(dropped, same, "left_anti")
