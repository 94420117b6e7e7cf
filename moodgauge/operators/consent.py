"""Consent withdrawal: erase responses whose respondents withdrew, keep an audit.

The audit has one row per withdrawn response id, whether or not the id is
present; it says when consent was first withdrawn and how many stored rows
(copies counted) were removed.  ``erase`` removes those ids from any table
keyed by ``response_id`` - the curated responses and every stored respondent
table - with an anti-join against the audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.operators.respondents import RESPONSE_KEY

WITHDRAWAL = "withdrawal"


def withdrawals(changes: DataFrame) -> DataFrame:
    """Earliest withdrawal per response id (re-sent change rows count once)."""
    kind = F.lower(F.trim(F.col("kind")))
    return (
        changes.where(kind == WITHDRAWAL)
        .select("change_id", RESPONSE_KEY, "changed_at")
        .dropDuplicates(["change_id"])
        .groupBy(RESPONSE_KEY)
        .agg(F.min("changed_at").alias("withdrawn_at"))
    )


def erasure_audit(responses: DataFrame, changes: DataFrame) -> DataFrame:
    """``response_id, withdrawn_at, rows_removed`` for every withdrawn response id.

    Only rows of withdrawn ids are counted: responses are semi-joined to the
    withdrawals first, so the count aggregates a small subset.
    """
    withdrawn = withdrawals(changes)
    removed = (
        responses.select(RESPONSE_KEY)
        .join(withdrawn.select(RESPONSE_KEY), RESPONSE_KEY, "left_semi")
        .groupBy(RESPONSE_KEY)
        .agg(F.count(F.lit(1)).alias("rows_removed"))
    )
    return withdrawn.join(removed, RESPONSE_KEY, "left").select(
        RESPONSE_KEY, "withdrawn_at", F.coalesce(F.col("rows_removed"), F.lit(0)).alias("rows_removed")
    )


def erase(table: DataFrame, audit: DataFrame) -> DataFrame:
    """``table`` without the rows of withdrawn response ids."""
    return table.join(audit.select(RESPONSE_KEY), RESPONSE_KEY, "left_anti")
