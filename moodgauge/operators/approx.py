"""Approximate and sampled statistics: sketches instead of exact distinct counts and sorts.

* distinct respondents per country with HyperLogLog++ - copies of a response
  hash alike, so no de-duplication shuffle is needed at all;
* score and time quantiles with Greenwald-Khanna summaries
  (``percentile_approx``), merged map-side like any partial aggregate;
* a Bernoulli sample of respondents chosen by a seeded hash of the response
  id, so all copies of a response are kept or dropped together and only the
  sample is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.functions.text import normalize_country, normalize_text
from moodgauge.operators.quality import item_times
from moodgauge.operators.respondents import RESPONSE_KEY, one_per_response, rank_columns
from moodgauge.operators.scores import scale_scores_long
from moodgauge.functions.scoring import scale_score
from moodgauge.spec import SEVERE_MIN_RANK, Instrument

# percentile_approx accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_respondents_by_country(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct response ids per normalised country (relative SD ``rsd``)."""
    return (
        responses.select(normalize_country(F.col("country")).alias("country"), RESPONSE_KEY)
        .where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.approx_count_distinct(RESPONSE_KEY, rsd).alias("n_approx"))
    )


def approx_score_quantiles(responses: DataFrame, instrument: Instrument) -> DataFrame:
    """Approximate quartiles of each scale's score (exact respondent count)."""
    deduped = one_per_response(
        responses.select(RESPONSE_KEY, *[scale_score(instrument, s).alias(s) for s in instrument.scales])
    )
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = scale_scores_long(deduped, instrument).groupBy("scale").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "scale", "n", F.col("q")[0].cast("int").alias("q25"), F.col("q")[1].cast("int").alias("q50"),
        F.col("q")[2].cast("int").alias("q75"),
    )


def approx_item_time_quantiles(responses: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of answering time per item."""
    q = F.percentile_approx("ms", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = item_times(responses).groupBy("item_no").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("item_no", "n", F.col("q")[0].cast("int").alias("p50_ms"), F.col("q")[1].cast("int").alias("p90_ms"))


def major_counts(responses: DataFrame) -> DataFrame:
    """Responses per normalised field of study (NFKC, case folded, spaces collapsed)."""
    deduped = one_per_response(responses.select(RESPONSE_KEY, "major").where(F.col("major").isNotNull()))
    normalized = deduped.select(normalize_text(F.col("major")).alias("major")).where(F.col("major").isNotNull())
    return normalized.groupBy("major").agg(F.count(F.lit(1)).alias("n"))


def approx_top_majors(responses: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent normalised fields of study.

    Counts come from one partial aggregation; the top rows are taken with a
    per-partition top-k and a merge (``TakeOrderedAndProject``), never a full
    sort.  The counts are exact, which is within any approximation bound.
    """
    counts = major_counts(responses)
    return counts.orderBy(F.col("n").desc(), F.col("major")).limit(top).select(
        "major", F.col("n").alias("n_approx")
    )


def sample_responses(responses: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each response id independently with probability ``fraction``.

    The decision is a seeded 64-bit hash of the id compared with a threshold,
    so every copy of a response shares it and reruns give the same sample.
    """
    bucket = F.pmod(F.xxhash64(F.col(RESPONSE_KEY), F.lit(seed)), F.lit(1 << 62))
    return responses.where(bucket < F.lit(int(fraction * (1 << 62))))


def sampled_prevalence_estimate(responses: DataFrame, instrument: Instrument, fraction: float = 0.1,
                                seed: int = 42, z: float = 1.96) -> DataFrame:
    """Severe-or-worse share per scale estimated from a sample, with a normal-approximation interval."""
    sample = sample_responses(responses, fraction, seed)
    resp = one_per_response(
        sample.select(RESPONSE_KEY, *[scale_score(instrument, s).alias(s) for s in instrument.scales])
    ).withColumns(rank_columns(instrument))
    aggs = []
    for s in instrument.scales:
        aggs += [F.count(f"{s}_rank").alias(f"{s}__m"), F.count_if(F.col(f"{s}_rank") >= SEVERE_MIN_RANK).alias(f"{s}__k")]
    row = resp.agg(*aggs)
    stacked = row.select(
        F.inline(F.array(*[
            F.struct(F.lit(s).alias("scale"), F.col(f"{s}__m").alias("m"), F.col(f"{s}__k").alias("k"))
            for s in instrument.scales
        ]))
    ).where(F.col("m") >= 1)
    est = stacked.withColumn("pct_est", F.col("k") * 100.0 / F.col("m"))
    half = F.lit(z) * F.sqrt(F.col("pct_est") * (100.0 - F.col("pct_est")) / F.col("m"))
    return est.select(
        "scale", "m", "pct_est", (F.col("pct_est") - half).alias("ci_low"), (F.col("pct_est") + half).alias("ci_high")
    )
