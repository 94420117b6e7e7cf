"""Tabulation operators: counts, group totals, shares, prevalence and orderings.

They work on respondent tables (one row per response) or on their small
aggregates.  Counting uses ``groupBy(...).count()`` with map-side partial
aggregation, so even a group holding a third of all rows is reduced on the
map side before the shuffle; group totals come from a window over the
already aggregated cells, never from a second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodgauge.functions.rounding import hundredths, hundredths_to_whole_percent, percent
from moodgauge.functions.scoring import decode, known_code, label_rank, level_of
from moodgauge.spec import SEVERE_MIN_RANK, Instrument


# -- filters -----------------------------------------------------------------

def drop_unknown(df: DataFrame, dim: str) -> DataFrame:
    """Drop rows whose group is NULL (an unlisted or missing code after decoding)."""
    return df.where(F.col(dim).isNotNull())


def keep_known_codes(df: DataFrame, dim: str, instrument: Instrument) -> DataFrame:
    """Keep rows whose integer code has a codebook entry (0, NULL, out of range dropped).

    Codes that share a label are one group and get the same code.
    """
    known = df.where(known_code(F.col(dim), instrument.codebook(dim)))
    shared = instrument.shared_labels(dim)
    return known.replace(shared, subset=[dim]) if shared else known


def keep_severe(df: DataFrame, rank_col: str = "level_rank", min_rank: int = SEVERE_MIN_RANK) -> DataFrame:
    """Keep the top levels: severe or worse."""
    return df.where(F.col(rank_col) >= min_rank)


# -- aggregates --------------------------------------------------------------

def cross_counts(df: DataFrame, rank_col: str, *groups: str) -> DataFrame:
    """Long-form counts per (groups, level_rank); rows with NULL rank are left out, empty cells have no row."""
    return (
        df.where(F.col(rank_col).isNotNull())
        .groupBy(*groups, F.col(rank_col).alias("level_rank"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def with_group_total(counts: DataFrame, *by: str) -> DataFrame:
    """Add ``total``: the group's sum of ``n``, computed by a window over the aggregated cells."""
    return counts.withColumn("total", F.sum("n").over(Window.partitionBy(*by)).cast("long"))


def with_known_group_total(counts: DataFrame, *by: str) -> DataFrame:
    """``with_group_total`` over known groups only: cells whose group is NULL are dropped first."""
    for b in by:
        counts = drop_unknown(counts, b)
    return with_group_total(counts, *by)


def with_share(df: DataFrame, digits: int = 2, mode: str = "half_even") -> DataFrame:
    """Add ``pct`` = 100*n/total rounded on the exact fraction."""
    return df.withColumn("pct", percent("n", "total", digits, mode))


def sum_shares(shares: DataFrame, *by: str, min_rank: int = SEVERE_MIN_RANK) -> DataFrame:
    """Prevalence with the analysis's double rounding.

    Each kept level's share is rounded half to even at 2 decimals first; the
    rounded shares are added per group and rounded half to even to a whole
    percent.  Works on exact hundredths so no binary fraction creeps in.
    """
    return (
        keep_severe(shares, min_rank=min_rank)
        .withColumn("h", hundredths("n", "total"))
        .groupBy(*by)
        .agg(F.sum("h").alias("h"))
        .withColumn("pct", hundredths_to_whole_percent("h"))
        .drop("h")
    )


# -- lookups -----------------------------------------------------------------

def rank_table(spark: SparkSession, pairs: tuple[tuple[int, str], ...], rank_name: str, label_name: str) -> DataFrame:
    """A literal (rank, label) table, for example the ordered severity levels."""
    return spark.createDataFrame(list(pairs), f"`{rank_name}` int, `{label_name}` string")


def level_ranks(instrument: Instrument, spark: SparkSession, preset: str = "compat") -> DataFrame:
    return rank_table(spark, instrument.levels(preset), "level_rank", "level")


def dimension_ranks(instrument: Instrument, spark: SparkSession, dim: str) -> DataFrame:
    return rank_table(
        spark, tuple(dict.fromkeys((c.rank, c.label) for c in instrument.codebook(dim))), f"{dim}_rank", dim
    )


def label_cells(df: DataFrame, instrument: Instrument, scale: str, dims: tuple[str, ...] = (),
                preset: str = "compat", ranked_dims: tuple[str, ...] = ()) -> DataFrame:
    """Turn aggregated codes into labels: ``level`` from ``level_rank`` and each dim's label.

    Works on aggregated cells, so the labels are computed once per cell.
    """
    cols = {"level": level_of(instrument, preset, scale, F.col("level_rank"))}
    for d in ranked_dims:
        cols[f"{d}_rank"] = label_rank(F.col(d), instrument.codebook(d))
    for d in dims:
        cols[d] = decode(F.col(d), instrument.codebook(d))
    return df.withColumns(cols)


# -- orderings ---------------------------------------------------------------

def order_by_level_and_dimension(df: DataFrame, dim: str, *tie_breakers: str) -> DataFrame:
    return df.orderBy("level_rank", f"{dim}_rank", *tie_breakers)


def order_by_share(df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Ascending prevalence, with the remaining keys breaking ties."""
    return df.orderBy("pct", *tie_breakers)
