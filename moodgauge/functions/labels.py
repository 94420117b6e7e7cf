"""Label and order expressions over long-form (scale, rank) and (dimension, code) columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.functions.scoring import known_code
from moodgauge.spec import DIMENSIONS, Instrument


def scale_order(instrument: Instrument, col: str = "scale") -> Column:
    """Display position of a scale name (depression, anxiety, stress, then others)."""
    expr = None
    for i, s in enumerate(instrument.scales):
        expr = F.when(F.col(col) == s, i) if expr is None else expr.when(F.col(col) == s, i)
    return expr.otherwise(len(instrument.scales))


def level_label(instrument: Instrument, preset: str = "compat", scale_col: str = "scale",
                rank_col: str = "level_rank") -> Column:
    """Level label of (scale, rank) pairs held in two columns."""
    expr = None
    for s in instrument.scales:
        for b in instrument.scale_bands(preset, s):
            cond = (F.col(scale_col) == s) & (F.col(rank_col) == b.rank)
            expr = F.when(cond, b.level) if expr is None else expr.when(cond, b.level)
    return expr


def dimension_value(instrument: Instrument, dims: tuple[str, ...] = DIMENSIONS,
                    dim_col: str = "dimension", code_col: str = "code") -> Column:
    """Codebook label of (dimension, code) pairs held in two columns."""
    expr = None
    for d in dims:
        for c in instrument.codebook(d):
            cond = (F.col(dim_col) == d) & (F.col(code_col) == c.code)
            expr = F.when(cond, c.label) if expr is None else expr.when(cond, c.label)
    return expr


def keep_known_groups(df: DataFrame, instrument: Instrument, dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Keep (``dimension``, ``code``) rows with a codebook entry; codes that share a label get the same code."""
    dimension, code = F.col("dimension"), F.col("code")
    known, group = F.lit(False), code
    for d in dims:
        known = known | ((dimension == d) & known_code(code, instrument.codebook(d)))
        for other, first in instrument.shared_labels(d).items():
            group = F.when((dimension == d) & (code == other), first).otherwise(group)
    return df.where(known).withColumn("code", group)
