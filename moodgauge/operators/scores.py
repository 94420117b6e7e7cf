"""Score distributions: histograms, norm tables, percentile ranks and group summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodgauge.functions.labels import dimension_value, keep_known_groups
from moodgauge.operators.respondents import RESPONSE_KEY, scored, stack_dimensions
from moodgauge.spec import DIMENSIONS, Instrument


def scale_scores_long(resp: DataFrame, instrument: Instrument, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(kept..., scale, score)`` with NULL scores left out."""
    fields = [F.struct(F.lit(s).alias("scale"), F.col(s).alias("score")) for s in instrument.scales]
    return resp.select(*keep, F.inline(F.array(*fields))).where(F.col("score").isNotNull())


def score_histogram(responses: DataFrame, instrument: Instrument) -> DataFrame:
    """Respondents at every observed score of each scale (out-of-range scores kept)."""
    resp = scored(responses, instrument, preset=None)
    return scale_scores_long(resp, instrument).groupBy("scale", "score").agg(F.count(F.lit(1)).alias("n"))


def norms_from_histogram(hist: DataFrame) -> DataFrame:
    """Percentile rank of each score: ``100 * (n_below + n/2) / N`` per scale.

    The window runs over the histogram - one row per observed score - never
    over respondents.
    """
    by_scale = Window.partitionBy("scale")
    below = by_scale.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    return (
        hist.withColumn("n_below", F.coalesce(F.sum("n").over(below), F.lit(0)).cast("long"))
        .withColumn("scale_total", F.sum("n").over(by_scale))
        .withColumn("percentile", (F.col("n_below") + F.col("n") / 2.0) * 100.0 / F.col("scale_total"))
        .select("scale", "score", "n", "n_below", "percentile")
    )


def score_norms(responses: DataFrame, instrument: Instrument) -> DataFrame:
    return norms_from_histogram(score_histogram(responses, instrument))


def respondent_percentiles(spark: SparkSession, responses: DataFrame, instrument: Instrument) -> DataFrame:
    """Each respondent's percentile rank on each scale (NULL where the score is NULL).

    The norm table has one row per observed score and is joined once per scale; Spark picks the join
    by its measured size.
    """
    resp = scored(responses, instrument, preset=None)
    norms = norms_from_histogram(
        scale_scores_long(resp, instrument).groupBy("scale", "score").agg(F.count(F.lit(1)).alias("n"))
    ).select("scale", "score", "percentile")
    out = resp.select(RESPONSE_KEY, *instrument.scales)
    for s in instrument.scales:
        side = norms.where(F.col("scale") == s).select(
            F.col("score").alias(s), F.col("percentile").alias(f"{s}_percentile")
        )
        out = out.join(side, on=s, how="left")
    return out.select(RESPONSE_KEY, *[f"{s}_percentile" for s in instrument.scales])


def score_summary_by_group(responses: DataFrame, instrument: Instrument,
                           dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Mean, sample SD, min and max of each scale's score per known group of each demographic."""
    resp = scored(responses, instrument, keep=dims, preset=None)
    long = stack_dimensions(scale_scores_long(resp, instrument, keep=dims), dims, keep=("scale", "score"))
    long = keep_known_groups(long, instrument, dims)
    agg = long.groupBy("scale", "dimension", "code").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_score"),
        F.stddev_samp("score").alias("sd_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    return agg.select(
        "scale", "dimension", dimension_value(instrument, dims).alias("value"),
        "n", "mean_score", F.when(F.col("n") > 1, F.col("sd_score")).alias("sd_score"),
        "min_score", "max_score",
    )
