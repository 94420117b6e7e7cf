"""Record linkage: the same submission seen twice, or one person submitting repeatedly.

``near_duplicate_groups`` links responses with identical complete answers
through the same link, submitted within a time window of each other, and
returns the connected components.  Time is one-dimensional, so no iterative
graph algorithm is needed.  Cut time into buckets exactly one window wide:

* two responses of one bucket are less than a window apart, so every
  bucket is linked through and through;
* responses two or more buckets apart are more than a window apart;
* two adjacent buckets are linked exactly when the first time of the later
  one is within a window of the last time of the earlier one.

So the work is an aggregation per (link, answers, bucket) - first and last
time, count, smallest response id, reduced map-side, so even a key holding
a third of all rows is cut down before any shuffle - then a running sum over
those bucket summaries per key (bounded by the key's time span, not its
rows) to number the components, and one join that labels each response with
its group and deals the rows of a burst over several tasks.  No task ever holds the rows of a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.operators.quality import all_items_present
from moodgauge.operators.respondents import RESPONSE_KEY, one_per_response
from moodgauge.operators.spread import join_spread
from moodgauge.spec import Instrument

DEMOGRAPHIC_COMPARE = ("gender", "age", "religion", "orientation", "married", "education")


def near_duplicate_groups(responses: DataFrame, instrument: Instrument, window_seconds: int = 600) -> DataFrame:
    """``response_id, group_id, group_size`` for responses in near-duplicate groups of two or more."""
    items = list(instrument.item_columns)
    window_us = window_seconds * 1_000_000
    key = ["collector_id", "answers"]

    rows = one_per_response(
        responses.where(F.col("collector_id").isNotNull() & all_items_present(instrument)).select(
            RESPONSE_KEY, "collector_id", F.array(*[F.col(c) for c in items]).alias("answers"),
            F.unix_micros("submitted_at").alias("ts"),
        )
    ).withColumn("bucket", F.floor(F.col("ts") / window_us))

    buckets = rows.groupBy(*key, "bucket").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n"), F.min(RESPONSE_KEY).alias("min_id"),
    )
    by_key = Window.partitionBy(*key).orderBy("bucket")
    continues = (
        (F.lag("bucket").over(by_key) == F.col("bucket") - 1)
        & (F.col("first_ts") - F.lag("last_ts").over(by_key) <= window_us)
    )
    starts = (~F.coalesce(continues, F.lit(False))).cast("long")
    buckets = buckets.withColumn(
        "component", F.sum(starts).over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    )
    groups = buckets.groupBy(*key, "component").agg(
        F.min("min_id").alias("group_id"), F.sum("n").alias("group_size")
    ).where(F.col("group_size") >= 2)
    labelled = buckets.join(groups, [*key, "component"]).select(*key, "bucket", "group_id", "group_size")
    return join_spread(rows, labelled, [*key, "bucket"], F.col(RESPONSE_KEY)).select(RESPONSE_KEY, "group_id", "group_size")


def _null_safe_all_equal(cols: list[str], left: str, right: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def cross_source_duplicates(responses: DataFrame, parsed_exports: DataFrame, instrument: Instrument) -> DataFrame:
    """Submissions present both in ``responses`` and in parsed export files, and whether they agree.

    Both sides are one row per response id; the join shuffles on the id,
    which the de-duplication of ``responses`` already partitioned by.
    """
    items = list(instrument.item_columns)
    form = one_per_response(responses.select(RESPONSE_KEY, *items, *DEMOGRAPHIC_COMPARE)).alias("f")
    exp = parsed_exports.select(RESPONSE_KEY, *items, *DEMOGRAPHIC_COMPARE, "file_name", "line_no").alias("e")
    joined = form.join(exp, F.col(f"f.{RESPONSE_KEY}") == F.col(f"e.{RESPONSE_KEY}"))
    return joined.select(
        F.col(f"f.{RESPONSE_KEY}").alias(RESPONSE_KEY),
        _null_safe_all_equal(items, "f", "e").alias("same_answers"),
        _null_safe_all_equal(list(DEMOGRAPHIC_COMPARE), "f", "e").alias("same_demographics"),
        F.col("e.file_name").alias("file_name"),
        F.col("e.line_no").alias("line_no"),
    )


def merge_sources(responses: DataFrame, parsed_exports: DataFrame, columns: list[str]) -> DataFrame:
    """One row per response id found in either source: ``response_id``, ``origin`` and ``columns``.

    ``origin`` is ``form``, ``export`` or ``both``.  All columns of a row come from the same source: the
    form if it has the response, else the export files.
    """
    types = dict(responses.dtypes)
    form = one_per_response(responses.select(RESPONSE_KEY, *columns)).select(RESPONSE_KEY, F.struct(*columns).alias("form"))
    export = parsed_exports.select(RESPONSE_KEY, F.struct(*[F.col(c).cast(types[c]).alias(c) for c in columns]).alias("export"))
    origin = F.when(F.col("form").isNull(), "export").when(F.col("export").isNull(), "form").otherwise("both")
    merged = form.join(export, RESPONSE_KEY, "full").select(RESPONSE_KEY, origin.alias("origin"), F.coalesce("form", "export").alias("row"))
    return merged.select(RESPONSE_KEY, "origin", "row.*")
