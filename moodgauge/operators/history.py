"""Severity as it was known at the end of each month, so that past reports can be reproduced.

A response counts from the month in which it arrived.  A correction or withdrawal changes it from the month in which
that became known.  So each response has one or more versions, each valid from one month up to the next version's.
Versions are counted where they begin and taken off where they end, and running sums over the months give every
month's distribution.  No response is repeated for the months in which nothing happened to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.functions.labels import level_label
from moodgauge.functions.scoring import scale_score
from moodgauge.functions.timeparts import utc_month
from moodgauge.operators.consent import WITHDRAWAL
from moodgauge.operators.corrections import CORRECTION
from moodgauge.operators.respondents import RESPONSE_KEY, one_per_response, rank_columns, stack_scales
from moodgauge.spec import Instrument


def known_changes(changes: DataFrame, received: DataFrame, instrument: Instrument) -> DataFrame:
    """``response_id``, ``month``, ``field`` and ``change``: the latest change of each field that became known in a month.

    A change made before the response arrived is known once it arrives.  A withdrawal has no field.
    """
    kind, field = F.lower(F.trim("kind")), F.lower(F.trim("field"))
    relevant = changes.select(RESPONSE_KEY, F.when(kind == CORRECTION, field).alias("field"), kind.alias("kind"), utc_month("changed_at").alias("changed"),
                              F.struct("changed_at", "change_id", "new_value").alias("change"))
    relevant = relevant.where((F.col("kind") == WITHDRAWAL) | F.col("field").isin(list(instrument.item_columns)))
    return relevant.join(received, RESPONSE_KEY).groupBy(RESPONSE_KEY, F.greatest("changed", "month").alias("month"), "field").agg(F.max("change").alias("change"))


def versions(known: DataFrame, received: DataFrame) -> DataFrame:
    """Each changed response's versions: first ``month``, month of the next version (``until``), ``withdrawn`` and a map of ``corrections``."""
    starts = known.select(RESPONSE_KEY, "month").unionByName(received.join(known.select(RESPONSE_KEY), RESPONSE_KEY, "left_semi")).distinct()
    earlier = known.select(RESPONSE_KEY, F.col("month").alias("since"), "field", "change")
    latest = starts.join(earlier, RESPONSE_KEY).where("since <= month").groupBy(RESPONSE_KEY, "month", "field").agg(F.max("change").alias("change"))
    entries = F.collect_list(F.when(F.col("field").isNotNull(), F.struct("field", F.col("change.new_value"))))
    state = latest.groupBy(RESPONSE_KEY, "month").agg(F.map_from_entries(entries).alias("corrections"), F.bool_or(F.col("field").isNull()).alias("withdrawn"))
    following = F.lead("month").over(Window.partitionBy(RESPONSE_KEY).orderBy("month"))
    return starts.join(state, [RESPONSE_KEY, "month"], "left").withColumn("until", following).where("NOT coalesce(withdrawn, false)")


def severity_by_month_end(responses: DataFrame, changes: DataFrame, instrument: Instrument, preset: str = "compat") -> DataFrame:
    """``month``, ``scale``, ``level``, ``level_rank`` and ``n`` respondents, for every month from the first arrival to the latest event."""
    items = list(instrument.item_columns)
    rows = one_per_response(responses.select(RESPONSE_KEY, utc_month("received_at").alias("month"), *items))
    received = rows.select(RESPONSE_KEY, "month")
    known = known_changes(changes, received, instrument)
    unchanged = rows.join(known.select(RESPONSE_KEY), RESPONSE_KEY, "left_anti").withColumn("until", F.lit(None).cast("date"))
    changed = versions(known, received).join(rows.drop("month"), RESPONSE_KEY).select(RESPONSE_KEY, "month", "until", *[
        F.expr(f"CASE WHEN map_contains_key(corrections, '{c}') THEN corrections['{c}'] ELSE `{c}` END").alias(c) for c in items])

    def steps(table: DataFrame) -> DataFrame:
        """Respondents gained (or lost) by each scale and level in a month."""
        scored = table.select("month", "until", *[scale_score(instrument, s).alias(s) for s in instrument.scales]).withColumns(rank_columns(instrument, preset))
        long = stack_scales(scored, instrument.scales, keep=("month", "until")).where("level_rank IS NOT NULL")
        ends = F.array(F.struct("month", F.lit(1).alias("step")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("step")))
        return long.select("scale", "level_rank", F.inline(ends)).where("month IS NOT NULL").groupBy("scale", "level_rank", "month").agg(F.sum("step").alias("step"))

    gained = steps(unchanged).unionByName(steps(changed)).groupBy("scale", "level_rank", "month").agg(F.sum("step").alias("step"))
    span = responses.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).join(changes.agg(F.max("changed_at").alias("changed")))
    months = span.select(F.explode(F.sequence(utc_month("first"), F.greatest(utc_month("last"), utc_month("changed")), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    levels = [(s, b.rank) for s in instrument.scales for b in instrument.scale_bands(preset, s)]
    cells = F.explode(F.array(*[F.struct(F.lit(s).alias("scale"), F.lit(r).alias("level_rank")) for s, r in sorted(set(levels))]))
    every = months.select("month", cells.alias("cell")).select("cell.*", "month")
    up_to = Window.partitionBy("scale", "level_rank").orderBy("month")
    return every.join(gained, ["scale", "level_rank", "month"], "left").withColumn("n", F.sum(F.coalesce("step", F.lit(0))).over(up_to)).where("n > 0").select(
        "month", "scale", level_label(instrument, preset).alias("level"), "level_rank", "n")
