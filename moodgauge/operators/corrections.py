"""Corrections made after submission, applied to give the curated responses table.

``response_changes`` holds corrections (a column of one response set to a new
value, NULL meaning "set to unknown") and consent withdrawals.  The curated
table has one row per response id, withdrawn responses erased, and for every
correctable column the value of its latest correction - latest by
``changed_at``, then ``change_id`` - or the submitted value when there is none.

Field names are matched trimmed and case-insensitively; names that are no
correctable column are ignored.  Re-sent change rows are exact copies, so
taking the greatest ``(changed_at, change_id, new_value)`` per field absorbs
them without a separate de-duplication.  The corrections are reduced to a
map per response id, at most one entry per correctable column, and joined
to the de-duplicated responses on ``response_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.operators.consent import erase, withdrawals
from moodgauge.operators.respondents import RESPONSE_KEY, distinct_responses
from moodgauge.spec import Instrument

CORRECTION = "correction"

# Demographic columns of the questionnaire that a correction may set.
CORRECTABLE_DEMOGRAPHICS = (
    "education", "urban", "gender", "engnat", "age", "hand", "religion", "orientation", "race", "voted",
    "married", "familysize",
)


def correctable_columns(responses: DataFrame, instrument: Instrument) -> list[str]:
    present = set(responses.columns)
    return [c for c in (*instrument.item_columns, *CORRECTABLE_DEMOGRAPHICS) if c in present]


def latest_corrections(changes: DataFrame, fields: list[str]) -> DataFrame:
    """``response_id, corrections``: a map from each corrected field to its latest value.

    The latest change per (response, field) is found first, reduced map-side,
    so a response with very many change rows is cut down before any shuffle;
    the map per response then holds at most one entry per correctable column.
    """
    field = F.lower(F.trim(F.col("field")))
    corr = changes.where(F.lower(F.trim(F.col("kind"))) == CORRECTION).select(
        RESPONSE_KEY, field.alias("field"), F.struct("changed_at", "change_id", "new_value").alias("change")
    ).where(F.col("field").isin(fields))
    latest = corr.groupBy(RESPONSE_KEY, "field").agg(F.max("change").alias("change"))
    return latest.groupBy(RESPONSE_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("field", F.col("change.new_value")))).alias("corrections")
    )


def apply_corrections(responses: DataFrame, changes: DataFrame, instrument: Instrument) -> DataFrame:
    """The curated responses: one row per id, withdrawn ids erased, latest corrections applied.

    Adds ``corrections_applied``: how many columns of the row a correction set.
    """
    return correct_rows(distinct_responses(responses), changes, instrument)


def correct_rows(rows: DataFrame, changes: DataFrame, instrument: Instrument) -> DataFrame:
    """:func:`apply_corrections` for a table that already has one row per response id."""
    fields = correctable_columns(rows, instrument)
    types = dict(rows.dtypes)
    joined = erase(rows, withdrawals(changes)).join(latest_corrections(changes, fields), RESPONSE_KEY, "left")
    # SQL text per column: the ~54 corrected columns are built in one call each.
    corrected = {
        c: f"CASE WHEN map_contains_key(corrections, '{c}') THEN CAST(corrections['{c}'] AS {types[c]}) "
           f"ELSE `{c}` END AS `{c}`"
        for c in fields
    }
    return joined.selectExpr(
        *[corrected.get(c, f"`{c}`") for c in rows.columns],
        "coalesce(size(corrections), 0) AS corrections_applied",
    )
