"""Fair comparisons between demographic groups: severity beyond what ages explain, and biased items.

Both reduce the respondents to counts and sums per group first; joins and windows see only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodgauge.functions.labels import dimension_value, keep_known_groups
from moodgauge.functions.scoring import scale_score
from moodgauge.operators import explained
from moodgauge.operators.respondents import RESPONSE_KEY, decode_codes, one_per_response, stack_dimensions
from moodgauge.plans.reports import severe_counts
from moodgauge.plans.survey import Survey
from moodgauge.spec import DIMENSIONS


def age_adjusted_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Severe cases of each group against those expected if only its respondents' ages mattered.

    The expectation gives each respondent the severe share of everybody of the same age.
    """
    s = Survey(spark, folder)
    resp = s.respondents(keep=(*DIMENSIONS, "age")).where("age IS NOT NULL")
    ranks = tuple(f"{scale}_rank" for scale in s.instrument.scales)
    groups = keep_known_groups(stack_dimensions(resp, DIMENSIONS, keep=(*ranks, "age")), s.instrument)
    by_age = severe_counts(resp, s.instrument, ["age"]).select("scale", "age", (F.col("n_severe") / F.col("total")).alias("share"))
    cells = severe_counts(groups, s.instrument, ["dimension", "code", "age"]).join(by_age, ["scale", "age"])
    sums = cells.groupBy("scale", "dimension", "code").agg(
        F.sum("n_severe").alias("n_severe"), F.sum("total").alias("total"), F.sum(F.col("total") * F.col("share")).alias("expected"))
    return sums.select(
        "scale", "dimension", dimension_value(s.instrument).alias("value"), "n_severe", "total", "expected",
        F.when(F.col("expected") > 0, F.col("n_severe") / F.col("expected")).alias("ratio"))


def item_bias_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """How much higher a group answers an item than others with the same score on the item's scale.

    Respondents are first summed per scale, score and combination of demographic codes, so that each is
    expanded to one row per scale only.
    """
    s = Survey(spark, folder)
    columns = [RESPONSE_KEY, *s.instrument.item_columns, *DIMENSIONS]
    resp = one_per_response(s.responses.select(*columns))
    scales = [
        F.struct(F.lit(scale).alias("scale"), scale_score(s.instrument, scale).alias("score"),
                 F.array(*[F.col(i.column) for i in s.instrument.scale_items(scale)]).alias("items"))
        for scale in s.instrument.scales
    ]
    width = max(len(s.instrument.scale_items(scale)) for scale in s.instrument.scales)
    answers = resp.select(*DIMENSIONS, F.inline(F.array(*scales))).where("score IS NOT NULL")
    cells = answers.groupBy("scale", "score", *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.get("items", F.lit(i))).alias(f"sum_{i}") for i in range(width)])
    sums = ["n", *[f"sum_{i}" for i in range(width)]]
    groups = keep_known_groups(stack_dimensions(cells, DIMENSIONS, keep=("scale", "score", *sums)), s.instrument)
    groups = groups.groupBy("scale", "dimension", "score", "code").agg(*[F.sum(c).alias(c) for c in sums])
    everybody = Window.partitionBy("scale", "dimension", "score")
    groups = groups.withColumns({f"all_{c}": F.sum(c).over(everybody) for c in sums}).where("all_n > n")
    bias = groups.groupBy("scale", "dimension", "code").agg(F.sum("n").alias("n_matched"), *[
        F.expr(f"sum(n * (sum_{i} / n - (all_sum_{i} - sum_{i}) / (all_n - n))) / sum(n)").alias(f"bias_{i}") for i in range(width)])
    items = None
    for scale in s.instrument.scales:
        rows = F.array(*[F.struct(F.lit(item.item_no).alias("item_no"), F.col(f"bias_{i}").alias("bias"))
                         for i, item in enumerate(s.instrument.scale_items(scale))])
        items = F.when(F.col("scale") == scale, rows) if items is None else items.when(F.col("scale") == scale, rows)
    value = dimension_value(s.instrument).alias("value")
    return bias.select("scale", "dimension", value, "n_matched", F.inline(items)).select(
        "item_no", "scale", "dimension", "value", "n_matched", "bias")


def most_affected_subgroups(spark: SparkSession, folder: str, min_total: int = 100, top: int = 20) -> DataFrame:
    """Combinations of personal factors with the largest severe-or-worse share on each scale.

    A subgroup fixes the values of some factors; the others are NULL.  It needs ``min_total`` respondents and a
    larger share than each group that fixes one factor less, so factors that add nothing are left out.

    Respondents are counted per combination of all factors first; the subgroups are sums of those counts.  A group with one
    factor less has at least as many respondents, so it is never missing where its subgroup is large enough.
    """
    s = Survey(spark, folder)
    factors = [*DIMENSIONS, "age"]
    cells = decode_codes(severe_counts(s.respondents(keep=tuple(factors)), s.instrument, factors), s.instrument)
    # A flag beside each factor tells a free one from one without a value.
    sums = cells.cube("scale", *factors).agg(
        F.sum("n_severe").alias("n_severe"), F.sum("total").alias("total"), F.grouping("scale").alias("all_scales"),
        *[F.grouping(f).alias(f"{f}_free") for f in factors])
    groups = sums.where(F.col("total") >= min_total).where("all_scales = 0")
    for f in factors:
        groups = groups.where((F.col(f"{f}_free") == 1) | F.col(f).isNotNull())
    groups = groups.select("scale", *factors, "n_severe", "total")
    for f in factors:
        family = Window.partitionBy("scale", *[other for other in factors if other != f])
        wider = F.max(F.when(F.col(f).isNull(), F.struct("n_severe", "total"))).over(family)
        groups = groups.withColumn(f"without_{f}", wider)
    for f in factors:
        # Shares are compared as n/total > m/all <=> n*all > m*total, in whole numbers.
        adds = F.expr(f"CAST(n_severe AS DECIMAL(19)) * without_{f}.total > CAST(without_{f}.n_severe AS DECIMAL(19)) * total")
        groups = groups.where(F.col(f).isNull() | adds)
    share = (F.col("n_severe") / F.col("total")).alias("share")
    found = groups.where(F.coalesce(*[F.col(f).cast("string") for f in factors]).isNotNull()).select(
        "scale", *factors, "n_severe", "total", share)
    rank = F.rank().over(Window.partitionBy("scale").orderBy(F.desc("share"))).cast("long")
    return found.withColumn("share_rank", rank).where(F.col("share_rank") <= top).select(
        "scale", "gender", "religion", "orientation", "married", "education", "age", "n_severe", "total", "share", "share_rank")


def factor_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each score the personal factors explain, each alone and beyond the other five."""
    s = Survey(spark, folder)
    resp = decode_codes(s.respondents(keep=(*DIMENSIONS, "age"), preset=None), s.instrument).dropna(subset=[*DIMENSIONS, "age"])
    scores = F.array(*[F.struct(F.lit(scale).alias("scale"), F.col(scale).alias("score")) for scale in s.instrument.scales])
    return explained.factor_contributions(resp.select(*DIMENSIONS, "age", F.inline(scores)).where("score IS NOT NULL"), DIMENSIONS, "age")
