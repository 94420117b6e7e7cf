"""Exact search for the vectors with the largest inner products, with candidates ruled out by pivots.

Some vectors of a block serve as pivots, and every vector's distance to each of them is measured once.  By
the triangle inequality, the difference of two vectors' distances to a pivot is a lower bound of the distance between
them; the largest over all pivots is the tightest.  Candidates are evaluated in the order of these bounds, until
none left can beat the matches found.

A large inner product means a small distance once all candidates have the same length.  So each gets one more
component that brings it to the longest one's length; a query has a 0 there.

Neighbouring vectors share a bound and are evaluated together, as one matrix product.  Queries and
vectors meet block by block, so that no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors, and most queries, that one task holds; vectors are dealt over ``LEAST_BLOCKS`` tasks at least.
BLOCK_ROWS = 1 << 20
LEAST_BLOCKS = 16
PIVOTS = 32
#: Vectors that share a bound, vectors in one matrix product, and queries searched at once.
CELL, STEP, QUERIES = 256, 4096, 512

_PACKED = "width int, block int, part int, asks boolean, size int, ids binary, components binary"
_MOST = 1 << 62


def quantised(lists: pa.ListArray, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and ``floor(scale * x)`` of all usable vectors of each length."""
    lengths = np.where(lists.is_null().to_numpy(zero_copy_only=False), -1, lists.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False))
    for length in np.unique(lengths[lengths >= 0]).tolist():
        places = np.flatnonzero(lengths == length)
        values = lists.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(places), length)
        usable = np.isfinite(values).all(axis=1)
        yield places[usable], np.clip(np.floor(scale * values[usable]), -_MOST, _MOST).astype("i8")


def packed_vectors(blocks: int, parts: int, scale: float):
    """Deals vectors to blocks, once for each part of the queries, and queries to parts, once for each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            ids, asks = batch["vec_id"].to_numpy(zero_copy_only=False), batch["asks"].to_numpy(zero_copy_only=False)
            lot = batch["lot"].to_numpy(zero_copy_only=False)
            for places, vectors in quantised(batch["embedding"], scale):
                size = 1 if len(vectors) and np.abs(vectors).max(initial=0) < 128 else 8
                for own, count, others, queries in ((lot % blocks, blocks, parts, False), (lot % parts, parts, blocks, True)):
                    usable = asks[places] if queries else np.ones(len(places), bool)
                    for value in range(count):
                        chosen = usable & (own[places] == value)
                        if chosen.any():
                            data = ids[places[chosen]].astype("<i8").tobytes(), vectors[chosen].astype(f"<i{size}").tobytes()
                            rows += [(vectors.shape[1], other if queries else value, value if queries else other, queries, size, *data) for other in range(others)]
            if rows:
                kinds = [pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in _PACKED.split(", ")])

    return run


class PivotTable:
    """Vectors in cells of similar distances to the pivots, with the least and largest distance of each cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        squares = np.einsum("ij,ij->i", vectors, vectors, dtype="f8")
        self.longest = squares.max(initial=0.0)
        lifted = np.sqrt(self.longest - squares)
        chosen = np.linspace(0, len(ids) - 1, min(PIVOTS, len(ids))).astype(int)
        self.pivots, self.pivot_squares, self.pivot_lifted = vectors[chosen].astype("f8"), squares[chosen], lifted[chosen]
        table = np.concatenate([self._distances(vectors[i : i + STEP], squares[i : i + STEP], lifted[i : i + STEP]) for i in range(0, len(ids), STEP)])
        nearest = table.argmin(axis=1)
        order = np.lexsort((table[np.arange(len(ids)), nearest], nearest))
        self.ids, self.vectors, table = ids[order], vectors[order], table[order]
        starts = np.arange(0, len(ids), CELL)
        self.low, self.high = np.minimum.reduceat(table, starts), np.maximum.reduceat(table, starts)

    def distances(self, queries: np.ndarray) -> np.ndarray:
        return self._distances(queries, np.einsum("ij,ij->i", queries, queries, dtype="f8"), np.zeros(len(queries)))

    def _distances(self, vectors: np.ndarray, squares: np.ndarray, lifted: np.ndarray) -> np.ndarray:
        between = squares[:, None] + self.pivot_squares - 2 * (vectors.astype("f8") @ self.pivots.T) + (lifted - self.pivot_lifted[:, None]).T ** 2
        return np.sqrt(np.maximum(between, 0)).astype("f4")

    def most(self, queries: np.ndarray) -> np.ndarray:
        """For each query and cell, the largest inner product that the bounds allow."""
        own = self.distances(queries)
        bound = np.zeros((len(queries), len(self.low)), "f4")
        for p in range(own.shape[1]):
            np.maximum(bound, own[:, p, None] - self.high[:, p], out=bound)
            np.maximum(bound, self.low[:, p] - own[:, p, None], out=bound)
        total = np.einsum("ij,ij->i", queries, queries, dtype="f8")[:, None] + self.longest
        return (total * (1 + 1e-5) - bound.astype("f8") ** 2) / 2 + 1  # rounding must not rule out a match

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of the query, id and score of each query's ``k`` best matches."""
        largest = float(np.abs(self.vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, queries.shape[1])
        kind = "f4" if largest < 1 << 24 else "f8" if largest < 1 << 53 else "i8"  # exact for these scores
        asked, most = queries.astype(kind), self.most(queries)
        best = (np.empty(0, "i8"),) * 3
        worst = np.full(len(queries), -np.inf)
        order = np.argsort(-most.max(axis=0), kind="stable")
        for cells in (order[i : i + STEP // CELL] for i in range(0, len(order), STEP // CELL)):
            if most[:, cells[0]].max() < worst.min():
                break
            live = np.flatnonzero(most[:, cells].max(axis=1) >= worst)
            if not len(live):
                continue
            rows = (cells[:, None] * CELL + np.arange(CELL)).ravel()
            rows = rows[rows < len(self.ids)]
            scores = asked[live] @ self.vectors[rows].astype(kind).T
            least = worst[live]
            if len(rows) > k + 1 and np.isinf(least).any():
                least = np.maximum(least, np.partition(scores, -k - 1, axis=1)[:, -k - 1])
            query, column = np.nonzero(scores >= least[:, None])
            found = live[query], self.ids[rows[column]], scores[query, column].astype("i8")
            other = query_ids[found[0]] != found[1]
            place, ids, score = (np.concatenate((a, b[other])) for a, b in zip(best, found))
            ranked = np.lexsort((ids, -score, place))
            place = place[ranked]
            turn = np.arange(len(place)) - np.searchsorted(place, place)
            best = place[turn < k], ids[ranked][turn < k], score[ranked][turn < k]
            full = turn == k - 1
            worst[place[full]] = score[ranked][full]
        return best


def _unpacked(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(table["ids"].to_pylist()), "<i8")
    sizes = table["size"].to_pylist()
    kind = f"<i{max(sizes, default=1)}"
    parts = [np.frombuffer(c, f"<i{s}").astype(kind) for c, s in zip(table["components"].to_pylist(), sizes)]
    return ids, np.concatenate(parts or [np.empty(0, kind)]).reshape(len(ids), width)


def search_block(k: int):
    def run(table: pa.Table) -> pa.Table:
        width, asks = table["width"][0].as_py(), table["asks"]
        query_ids, queries = _unpacked(table.filter(asks), width)
        ids, vectors = _unpacked(table.filter(pa.compute.invert(asks)), width)
        results = [pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})]
        if len(ids) and len(queries):
            pivots = PivotTable(ids, vectors)
            alike = np.argsort(pivots.distances(queries).argmin(axis=1), kind="stable")  # they need the same cells
            query_ids, queries = query_ids[alike], queries[alike]
            for i in range(0, len(queries), QUERIES):
                own = query_ids[i : i + QUERIES]
                place, found, score = pivots.search(own, queries[i : i + QUERIES], k)
                results.append(pa.table({"query_id": own[place], "vec_id": found, "score": score}))
        return pa.concat_tables(results)

    return run


def most_similar(vectors: DataFrame, asks: Column, k: int, scale: float) -> DataFrame:
    """The ``k`` best matches of every vector for which ``asks`` holds: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` has a ``vec_id`` and an ``embedding``.  The score is the inner product of the vectors with each component taken as
    ``floor(scale * x)``; ties go to the smaller id.  All vectors but the query's own are candidates, if they have as many
    components.  Rows without an id or a vector, or with a component that is NULL or not finite, take no part.
    Rows that repeat a query's id are expected to repeat its vector, count as its own and are searched for once.
    """
    rows = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(asks, F.lit(False)).alias("asks"))
    count = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries")).first()
    blocks = max(LEAST_BLOCKS, -(-count["rows"] // BLOCK_ROWS))
    parts = max(1, -(-count["queries"] // BLOCK_ROWS))
    dealt = rows.withColumn("lot", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)))
    found = dealt.mapInArrow(packed_vectors(blocks, parts, scale), _PACKED).groupBy("width", "block", "part").applyInArrow(
        search_block(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
