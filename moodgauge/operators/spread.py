"""Joins in which one key may have a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_spread(rows: DataFrame, values: DataFrame, keys: list[str], turn: Column, how: str = "inner", lots: int = 16) -> DataFrame:
    """``rows`` joined with ``values``, the smaller table with one row per key.

    The rows of a key are dealt over ``lots`` tasks by ``turn``, any whole number that differs between them; ``values`` is repeated for each.
    """
    copies = values.withColumn("_lot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lots - 1).cast("long"))))
    dealt = rows.withColumn("_lot", F.pmod(F.xxhash64(turn), F.lit(lots).cast("long")))
    return dealt.join(copies, [*keys, "_lot"], how).drop("_lot")
