"""Native column expressions compiled from an :class:`~moodgauge.spec.Instrument`.

Scores are chains of ``+`` (NULL if any item is NULL, out-of-range answers
summed as given); severity ranks and labels are ``CASE WHEN`` chains over
inclusive score intervals; demographic labels are ``CASE WHEN`` chains over
codes.  All of it is codegen-friendly and needs no lookup join or UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodgauge.spec import Band, Code, Instrument


def scale_score(instrument: Instrument, scale: str) -> Column:
    """Plain sum of the scale's item columns; NULL when any item is NULL."""
    cols = [F.col(i.column) for i in instrument.scale_items(scale)]
    if not cols:
        raise KeyError(f"scale {scale!r} has no items")
    return reduce(lambda a, b: a + b, cols).cast("int")


def band_rank(score: Column, bands: tuple[Band, ...]) -> Column:
    """Rank of the band whose inclusive bounds hold ``score``; NULL if none does.

    Bands are (upper, lower, rank) intervals rather than thresholds, so a
    non-monotonic preset such as the analysis's stress bands is expressible.
    """
    expr = None
    for b in bands:
        cond = score.isNotNull()
        if b.low is not None:
            cond = cond & (score >= F.lit(b.low))
        if b.high is not None:
            cond = cond & (score <= F.lit(b.high))
        expr = F.when(cond, F.lit(b.rank)) if expr is None else expr.when(cond, F.lit(b.rank))
    return (expr if expr is not None else F.lit(None)).cast("int")


def rank_label(rank: Column, pairs: tuple[tuple[int, str], ...]) -> Column:
    """Label of a rank from ``(rank, label)`` pairs; NULL for other ranks."""
    expr = None
    for r, label in pairs:
        expr = F.when(rank == F.lit(r), F.lit(label)) if expr is None else expr.when(rank == F.lit(r), F.lit(label))
    return (expr if expr is not None else F.lit(None)).cast("string")


def level_of(instrument: Instrument, preset: str, scale: str, rank: Column) -> Column:
    pairs = tuple(sorted({(b.rank, b.level) for b in instrument.scale_bands(preset, scale)}))
    return rank_label(rank, pairs)


def decode(code: Column, codes: tuple[Code, ...]) -> Column:
    """Label of a demographic code; NULL for NULL, 0 or unlisted codes."""
    return rank_label(code, tuple((c.code, c.label) for c in codes))


def label_rank(code: Column, codes: tuple[Code, ...]) -> Column:
    """Order of a code's label within its codebook (for example schooling level)."""
    expr = None
    for c in codes:
        expr = F.when(code == F.lit(c.code), F.lit(c.rank)) if expr is None else expr.when(code == F.lit(c.code), F.lit(c.rank))
    return (expr if expr is not None else F.lit(None)).cast("int")


def known_code(code: Column, codes: tuple[Code, ...]) -> Column:
    """True when ``code`` has a codebook entry."""
    return code.isin([c.code for c in codes]) if codes else F.lit(False)
