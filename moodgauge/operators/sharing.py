"""A copy of the answers for other researchers in which personal traits single nobody out.

A trait combination is safe when at least ``k`` respondents share it.  One set of traits is published, and
only for respondents who are safe under it.  Every set is judged from counts per combination of
all traits, so the respondents themselves are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.operators.spread import join_spread

TRAITS = ("country", "age", "gender", "religion", "orientation", "married", "education")


def _clean_country(people: DataFrame) -> DataFrame:
    """``country`` trimmed and in upper case; empty and NONE become NULL."""
    name = F.upper(F.trim("country"))
    return people.withColumn("country", F.when(~name.isin("", "NONE"), name))


def published_traits(counts: DataFrame, k: int) -> list[str]:
    """The set of traits with the largest product of its size and its safe respondents.

    ``counts`` has a row per combination of all traits, with its respondents ``n``.  Ties go to the smaller set,
    then to the one first in the order of ``TRAITS``.
    """
    groups = counts.cube(*TRAITS).agg(F.sum("n").alias("n"), F.grouping_id().alias("free")).where(F.col("n") >= k)
    best, chosen = 0, []
    for row in groups.groupBy("free").agg(F.sum("n").alias("safe")).collect():  # at most one row per set of traits
        traits = [t for i, t in enumerate(TRAITS) if not row["free"] >> (len(TRAITS) - 1 - i) & 1]
        value = len(traits) * row["safe"]
        order = len(traits), [TRAITS.index(t) for t in traits]
        if traits and (value > best or value == best and order < (len(chosen), [TRAITS.index(t) for t in chosen])):
            best, chosen = value, traits
    return chosen


def shareable(people: DataFrame, items: tuple[str, ...], k: int = 5) -> DataFrame:
    """The traits and answers of ``people`` (one row per ``response_id``), with traits only where ``k`` share them.

    If fewer than ``k`` rows are left without any trait, those rows are left out.
    """
    people = _clean_country(people)
    counts = people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n"))
    traits = published_traits(counts, k)
    if traits:
        safe = counts.groupBy(F.struct(*traits).alias("traits")).agg(F.sum("n").alias("n")).where(F.col("n") >= k)
        people = join_spread(people.withColumn("traits", F.struct(*traits)), safe, ["traits"], F.col("response_id"), "left")
    else:
        people = people.withColumn("n", F.lit(None).cast("long"))
    hidden = "n IS NULL" if not traits else f"n IS NULL OR coalesce({', '.join(f'CAST({t} AS STRING)' for t in traits)}) IS NULL"
    if people.where(hidden).limit(k).count() < k:
        people = people.where(f"NOT ({hidden})")
    types = dict(people.dtypes)
    return people.select(
        *[F.when(F.col("n").isNotNull(), F.col(t)).alias(t) if t in traits else F.lit(None).cast(types[t]).alias(t) for t in TRAITS],
        *items)
