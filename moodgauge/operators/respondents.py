"""Respondent-level operators: one row per response, scored, banded and labelled.

The raw ``responses`` table holds re-deliveries: rows equal in ``response_id``
are whole-row copies.  Every analysis counts a response once, so the
pipeline computes the narrow derived columns first (scores, ranks, codes)
and only then drops copies.  The de-duplication is one hash shuffle on
``response_id`` carrying a handful of integers per row, with map-side
partial aggregation; at scale it is the only wide step before the reports'
small aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodgauge.functions.scoring import band_rank, decode, level_of, scale_score
from moodgauge.spec import DIMENSIONS, Instrument

RESPONSE_KEY = "response_id"
RAW_DEMOGRAPHICS = ("gender", "age", "religion", "orientation", "married", "education")


# Column types a hash aggregation can keep the first value of in place.
FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def one_per_response(df: DataFrame, key: str = RESPONSE_KEY) -> DataFrame:
    """Keep one row per response id (copies are identical, so any one will do).

    Rows of fixed-width values keep the first row per id.  Rows carrying text
    or arrays are de-duplicated as whole rows instead: copies are whole-row
    copies, so that is equally exact, and it stays a hash aggregation where
    taking the first text or array value would sort every row.
    """
    if all(isinstance(f.dataType, FIXED_WIDTH) for f in df.schema.fields):
        return df.dropDuplicates([key])
    return df.distinct()


def distinct_responses(df: DataFrame) -> DataFrame:
    """One row per response id for whole submission rows, text and arrays included.

    Copies of a response are whole-row copies, so distinct rows are exactly one
    per id.  Keying the aggregation on the row keeps it a hash aggregation
    with map-side partial de-duplication; ``first`` over text and array
    columns would force a sort of every row instead.
    """
    return df.distinct()


def rank_columns(instrument: Instrument, preset: str = "compat", suffix: str = "_rank",
                 scales: tuple[str, ...] | None = None) -> dict[str, Column]:
    scales = scales or instrument.scales
    return {f"{s}{suffix}": band_rank(F.col(s), instrument.scale_bands(preset, s)) for s in scales}


def with_levels(df: DataFrame, instrument: Instrument, preset: str = "compat") -> DataFrame:
    """Add ``<scale>_level``, the label of ``<scale>_rank``."""
    return df.withColumns(
        {f"{s}_level": level_of(instrument, preset, s, F.col(f"{s}_rank")) for s in instrument.scales}
    )


def decode_codes(df: DataFrame, instrument: Instrument, dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Replace demographic codes by their codebook labels; unlisted codes become NULL."""
    return df.withColumns({d: decode(F.col(d), instrument.codebook(d)) for d in dims})


def scored(responses: DataFrame, instrument: Instrument, keep: tuple[str, ...] = (),
           preset: str | None = "compat") -> DataFrame:
    """One row per response: ``response_id``, kept columns, scale scores and (optionally) ranks.

    Derived columns are computed before the copies are dropped so the shuffle
    carries only what the caller keeps.  Where ``responses`` has no ``response_id``, every row is a
    respondent of its own.
    """
    cols: dict[str, Column] = {s: scale_score(instrument, s) for s in instrument.scales}
    key = [RESPONSE_KEY] if RESPONSE_KEY in responses.columns else []
    df = responses.select(*key, *keep, *[c.alias(n) for n, c in cols.items()])
    if preset is not None:
        df = df.withColumns(rank_columns(instrument, preset))
    return one_per_response(df) if key else df


def scored_respondents(responses: DataFrame, instrument: Instrument) -> DataFrame:
    """Scores on every scale and the raw demographic codes, one row per response."""
    out = scored(responses, instrument, keep=RAW_DEMOGRAPHICS, preset=None)
    return out.select(RESPONSE_KEY, *instrument.scales, *RAW_DEMOGRAPHICS)


def labelled_respondents(responses: DataFrame, instrument: Instrument, preset: str = "compat") -> DataFrame:
    """Score, rank and level per scale plus decoded demographic labels and raw age."""
    df = scored(responses, instrument, keep=RAW_DEMOGRAPHICS, preset=preset)
    df = with_levels(df, instrument, preset)
    df = decode_codes(df, instrument)
    per_scale = [c for s in instrument.scales for c in (s, f"{s}_rank", f"{s}_level")]
    return df.select(RESPONSE_KEY, *per_scale, *DIMENSIONS, "age")


def stack_scales(df: DataFrame, scales: tuple[str, ...], keep: tuple[str, ...] = (),
                 rank_suffix: str = "_rank", with_score: bool = False) -> DataFrame:
    """Long form: one row per (row, scale) with ``scale``, ``level_rank`` (and ``score``)."""
    fields = []
    for s in scales:
        parts = [F.lit(s).alias("scale")]
        if with_score:
            parts.append(F.col(s).alias("score"))
        parts.append(F.col(f"{s}{rank_suffix}").alias("level_rank"))
        fields.append(F.struct(*parts))
    return df.select(*[F.col(k) for k in keep], F.inline(F.array(*fields)))


def stack_dimensions(df: DataFrame, dims: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Long form: one row per (row, dimension) with ``dimension`` and integer ``code``."""
    fields = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("int").alias("code")) for d in dims]
    return df.select(*[F.col(k) for k in keep], F.inline(F.array(*fields)))
