"""Severity reports: the analysis's result tables and their generalisations.

Every public function here takes ``(spark, folder)`` - the folder holding the
survey tables - and returns a lazy DataFrame.  The ``*_of`` variants take an
already built respondent table so callers (the report suite, tests) can
reuse one de-duplicated table across many reports.

Shapes:

* distribution - respondents per scale and level;
* counts       - respondents per level within each known group of one demographic;
* shares       - counts plus the group total and the rounded share;
* prevalence   - per group, rounded shares of the severe levels added and rounded again;
* long tables  - the same for every scale crossed with every coded demographic.

All of them aggregate the one-row-per-response table with partial
aggregation; windows and joins only ever see the aggregated cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodgauge.functions.rounding import percent, percent_sql, rounded_div_sql
from moodgauge.functions.scoring import band_rank, decode, known_code
from moodgauge.functions.labels import (
    dimension_value,
    keep_known_groups,
    level_label,
    scale_order,
)
from moodgauge.functions.timeparts import utc_month
from moodgauge.operators import tabulate as tab
from moodgauge.operators.respondents import (
    labelled_respondents as labelled_table,
    scored_respondents as scored_table,
    stack_dimensions,
    stack_scales,
)
from moodgauge.plans.survey import Survey
from moodgauge.spec import DIMENSIONS, SEVERE_MIN_RANK, Instrument

LABELLED_VIEW = "labelled_respondents"


# -- helpers -----------------------------------------------------------------

def severe_counts(resp: DataFrame, instrument: Instrument, keys: list[str | Column],
                  min_rank: int = SEVERE_MIN_RANK) -> DataFrame:
    """Per key and scale: ``total`` respondents with a level and ``n_severe`` at ``min_rank`` or above.

    One aggregation with two conditional counts per scale, then a stack of
    the (small) result into long form - no per-respondent row explosion.
    """
    aggs = []
    for s in instrument.scales:
        aggs.append(F.count(f"{s}_rank").alias(f"{s}__total"))
        aggs.append(F.count_if(F.col(f"{s}_rank") >= min_rank).alias(f"{s}__severe"))
    agg = resp.groupBy(*keys).agg(*aggs)
    key_names = [k for k in agg.columns if "__" not in k]
    stacked = agg.select(
        *key_names,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("scale"),
                        F.col(f"{s}__severe").cast("long").alias("n_severe"),
                        F.col(f"{s}__total").cast("long").alias("total"),
                    )
                    for s in instrument.scales
                ]
            )
        ),
    )
    return stacked.where(F.col("total") >= 1)


# -- row-level tables ----------------------------------------------------------

def scored_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores per scale and the raw demographic codes, one row per response."""
    s = Survey(spark, folder)
    return scored_table(s.responses, s.instrument)


def labelled_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """Score, rank and level per scale with decoded demographic labels and age; also a view for SQL."""
    s = Survey(spark, folder)
    labelled = labelled_table(s.responses, s.instrument)
    register_view(labelled)
    return labelled


def register_view(df: DataFrame, name: str = LABELLED_VIEW) -> str:
    """Expose a table to SQL under ``name`` (session-scoped temporary view)."""
    df.createOrReplaceTempView(name)
    return name


# -- distribution ------------------------------------------------------------------

def severity_distribution_of(resp: DataFrame, instrument: Instrument, preset: str = "compat") -> DataFrame:
    cells = (
        stack_scales(resp, instrument.scales)
        .where(F.col("level_rank").isNotNull())
        .groupBy("scale", "level_rank")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        cells.withColumn("level", level_label(instrument, preset))
        .orderBy("level_rank", scale_order(instrument))
        .select("scale", "level", "level_rank", "n")
    )


def severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents per severity level of each scale (analysis bands), by rank."""
    s = Survey(spark, folder)
    return severity_distribution_of(s.respondents(keep=()), s.instrument)


def published_severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`severity_distribution` under the manual's published bands."""
    s = Survey(spark, folder)
    return severity_distribution_of(s.respondents(keep=(), preset="published"), s.instrument, "published")


def severe_share_by_scale_of(resp: DataFrame, instrument: Instrument) -> DataFrame:
    counts = severe_counts(resp, instrument, keys=[])
    return counts.where(F.col("n_severe") >= 1).select(
        "scale",
        F.expr(f"CAST({rounded_div_sql('n_severe * 100', 'total')} AS DOUBLE)").alias("pct"),
    )


def severe_share_by_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Share of respondents at the two top levels of each scale, in whole percent.

    The two level shares are added unrounded, so this is the exact fraction
    rounded half to even once (19 + 19 of 51 gives 75).
    """
    s = Survey(spark, folder)
    return severe_share_by_scale_of(s.respondents(keep=()), s.instrument)


# -- one scale by one demographic ---------------------------------------------------

def level_counts_of(resp: DataFrame, instrument: Instrument, scale: str, dim: str,
                    preset: str = "compat") -> DataFrame:
    """Respondents per (known group of ``dim``, level of ``scale``), labelled."""
    rank = f"{scale}_rank"
    cells = tab.cross_counts(tab.keep_known_codes(resp, dim, instrument), rank, dim)
    return tab.label_cells(cells, instrument, scale, preset=preset, ranked_dims=(dim,), dims=(dim,))


def counts_report_of(resp: DataFrame, instrument: Instrument, scale: str, dim: str) -> DataFrame:
    cells = level_counts_of(resp, instrument, scale, dim)
    return cells.orderBy("level_rank", f"{dim}_rank").select(dim, "level", "level_rank", "n")


def ranked_counts_report_of(resp: DataFrame, instrument: Instrument, scale: str, dim: str) -> DataFrame:
    cells = level_counts_of(resp, instrument, scale, dim)
    return tab.order_by_level_and_dimension(cells, dim).select(dim, "level", "level_rank", f"{dim}_rank", "n")


def shares_of(resp: DataFrame, instrument: Instrument, scale: str, dim: str) -> DataFrame:
    cells = level_counts_of(resp, instrument, scale, dim)
    return tab.with_share(tab.with_known_group_total(cells, dim))


def shares_report_of(resp: DataFrame, instrument: Instrument, scale: str, dim: str) -> DataFrame:
    return (
        shares_of(resp, instrument, scale, dim)
        .orderBy("level_rank", f"{dim}_rank")
        .select(dim, "level", "level_rank", "n", "total", "pct")
    )


def prevalence_report_of(resp: DataFrame, instrument: Instrument, scale: str, dim: str) -> DataFrame:
    shares = shares_of(resp, instrument, scale, dim)
    prev = tab.sum_shares(shares, dim, f"{dim}_rank")
    return tab.order_by_share(prev, f"{dim}_rank").select(dim, "pct")


def _counts(scale: str, dim: str, ranked: bool = False):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        s = Survey(spark, folder)
        resp = s.respondents(keep=(dim,))
        if ranked:
            return ranked_counts_report_of(resp, s.instrument, scale, dim)
        return counts_report_of(resp, s.instrument, scale, dim)

    return run


def _shares(scale: str, dim: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        s = Survey(spark, folder)
        return shares_report_of(s.respondents(keep=(dim,)), s.instrument, scale, dim)

    return run


def _prevalence(scale: str, dim: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        s = Survey(spark, folder)
        return prevalence_report_of(s.respondents(keep=(dim,)), s.instrument, scale, dim)

    return run


def anxiety_by_orientation(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each anxiety level within each known orientation group."""
    return _shares("anxiety", "orientation")(spark, folder)


def severe_anxiety_by_orientation(spark: SparkSession, folder: str) -> DataFrame:
    """Severe-or-worse anxiety per orientation group, level shares rounded first; by share."""
    return _prevalence("anxiety", "orientation")(spark, folder)


def anxiety_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents per anxiety level within each known gender group."""
    return _counts("anxiety", "gender")(spark, folder)


def anxiety_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents per anxiety level within each education group, in schooling order."""
    return _counts("anxiety", "education", ranked=True)(spark, folder)


def anxiety_by_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents per anxiety level within each known marital status."""
    return _counts("anxiety", "married")(spark, folder)


def depression_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents per depression level within each known gender group."""
    return _counts("depression", "gender")(spark, folder)


def depression_by_religion(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each depression level within each known religion group."""
    return _shares("depression", "religion")(spark, folder)


def severe_depression_by_religion(spark: SparkSession, folder: str) -> DataFrame:
    """Severe-or-worse depression per religion group, level shares rounded first."""
    return _prevalence("depression", "religion")(spark, folder)


def depression_by_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents per depression level within each known marital status."""
    return _counts("depression", "married")(spark, folder)


def stress_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents per stress level within each education group, in schooling order."""
    return _counts("stress", "education", ranked=True)(spark, folder)


def stress_by_religion(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each stress level within each known religion group."""
    return _shares("stress", "religion")(spark, folder)


def severe_stress_by_religion(spark: SparkSession, folder: str) -> DataFrame:
    """Severe-or-worse stress per religion group, level shares rounded first."""
    return _prevalence("stress", "religion")(spark, folder)


# -- SQL over the labelled view ------------------------------------------------------

def severe_by_age_sql(view: str, scale: str = "anxiety", min_total: int = 2) -> str:
    """SQL: share of each age at the top two levels of ``scale``, one row per level.

    Ages are used as given; NULL ages are left out; only ages with at least
    ``min_total`` respondents that have a level count.  Rounded half up.
    """
    pct = percent_sql("n", "total", 2, "half_up")
    return f"""
        SELECT level, age, pct FROM (
            SELECT {scale}_level AS level, {scale}_rank AS level_rank, age, n, total, {pct} AS pct
            FROM (
                SELECT {scale}_rank, {scale}_level, age, count(*) AS n,
                       sum(count(*)) OVER (PARTITION BY age) AS total
                FROM {view}
                WHERE age IS NOT NULL AND {scale}_rank IS NOT NULL
                GROUP BY {scale}_rank, {scale}_level, age
            ) cells
        ) shares
        WHERE total >= {min_total} AND level_rank >= {SEVERE_MIN_RANK}
        ORDER BY age, level_rank
    """


def severe_anxiety_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each age at the two top anxiety levels, via SQL over the labelled view."""
    view = register_view(labelled_respondents(spark, folder))
    return spark.sql(severe_by_age_sql(view, "anxiety"))


# -- rank lookups -------------------------------------------------------------------

def severity_level_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered severity levels of the analysis bands."""
    s = Survey(spark, folder)
    return tab.level_ranks(s.instrument, spark).orderBy("level_rank")


def education_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Education labels in schooling order."""
    s = Survey(spark, folder)
    ranks = tab.dimension_ranks(s.instrument, spark, "education")
    return ranks.orderBy("education_rank").select("education_rank", "education")


# -- every scale by every demographic -------------------------------------------------

def dimension_cells_of(resp: DataFrame, instrument: Instrument, dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Counts per (scale, dimension, code, level_rank) for known codes, in one aggregation."""
    long = stack_scales(resp, instrument.scales, keep=dims).where(F.col("level_rank").isNotNull())
    long = stack_dimensions(long, dims, keep=("scale", "level_rank"))
    return (
        keep_known_groups(long, instrument, dims)
        .groupBy("scale", "dimension", "code", "level_rank")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def level_counts_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents per level for every scale crossed with every coded demographic."""
    s = Survey(spark, folder)
    cells = dimension_cells_of(s.respondents(), s.instrument)
    return cells.select(
        "scale", "dimension", dimension_value(s.instrument).alias("value"),
        level_label(s.instrument).alias("level"), "level_rank", "n",
    )


def level_shares_of(resp: DataFrame, instrument: Instrument) -> DataFrame:
    cells = dimension_cells_of(resp, instrument)
    cells = tab.with_share(tab.with_group_total(cells, "scale", "dimension", "code"))
    return cells


def level_shares_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Within-group share of each level for every scale and coded demographic."""
    s = Survey(spark, folder)
    cells = level_shares_of(s.respondents(), s.instrument)
    return cells.select(
        "scale", "dimension", dimension_value(s.instrument).alias("value"),
        level_label(s.instrument).alias("level"), "level_rank", "n", "total", "pct",
    )


def group_prevalence_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Severe-or-worse share per group, every scale and demographic, level shares rounded first."""
    s = Survey(spark, folder)
    prev = tab.sum_shares(level_shares_of(s.respondents(), s.instrument), "scale", "dimension", "code")
    return prev.select("scale", "dimension", dimension_value(s.instrument).alias("value"), "pct")


def prevalence_profile_of(resp: DataFrame, instrument: Instrument, dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """``scale, dimension, code, n_severe, total`` for every known group, zeros included."""
    long = stack_dimensions(resp, dims, keep=tuple(f"{s}_rank" for s in instrument.scales))
    long = keep_known_groups(long, instrument, dims)
    return severe_counts(long, instrument, keys=["dimension", "code"])


def prevalence_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Severe-or-worse count, total and share for every scale and known group."""
    s = Survey(spark, folder)
    prof = prevalence_profile_of(s.respondents(), s.instrument)
    return prof.select(
        "scale", "dimension", dimension_value(s.instrument).alias("value"),
        "n_severe", "total", percent("n_severe", "total").alias("pct"),
    )


def prevalence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage-point gap in severe-or-worse share between every two groups of a demographic.

    The pairs come from a self-join of the aggregated profile on (scale,
    dimension); its size is bounded by the codebooks, not by the data.
    """
    s = Survey(spark, folder)
    prof = prevalence_profile_of(s.respondents(), s.instrument).select(
        "scale", "dimension", dimension_value(s.instrument).alias("value"),
        (F.col("n_severe") * 100.0 / F.col("total")).alias("pct"),
    )
    a, b = prof.alias("a"), prof.alias("b")
    return a.join(b, ["scale", "dimension"]).where(F.col("a.value") != F.col("b.value")).select(
        "scale", "dimension",
        F.col("a.value").alias("value_a"), F.col("b.value").alias("value_b"),
        F.col("a.pct").alias("pct_a"), F.col("b.pct").alias("pct_b"),
        (F.col("a.pct") - F.col("b.pct")).alias("gap"),
    )


def extreme_groups(spark: SparkSession, folder: str, min_total: int = 2) -> DataFrame:
    """Most and least affected groups per scale and demographic, ties kept.

    Shares are compared as exact fractions: a group is "most" when no group
    of its dimension has ``n_b * t_a > n_a * t_b`` (decimal products, no
    overflow), "least" symmetrically.  The comparison is a self-join of the
    aggregated profile, bounded by the codebook sizes.
    """
    s = Survey(spark, folder)
    prof = prevalence_profile_of(s.respondents(), s.instrument).where(F.col("total") >= min_total)
    prof = prof.withColumn("value", dimension_value(s.instrument))
    a, b = prof.alias("a"), prof.alias("b")
    dec = "decimal(38,0)"
    lhs = F.col("b.n_severe").cast(dec) * F.col("a.total").cast(dec)
    rhs = F.col("a.n_severe").cast(dec) * F.col("b.total").cast(dec)
    cmp = (
        a.join(b, ["scale", "dimension"])
        .groupBy("scale", "dimension", "a.value", "a.n_severe", "a.total")
        .agg(
            F.count_if(lhs > rhs).alias("n_higher"),
            F.count_if(lhs < rhs).alias("n_lower"),
        )
    )
    most = cmp.where(F.col("n_higher") == 0).withColumn("extreme", F.lit("most"))
    least = cmp.where(F.col("n_lower") == 0).withColumn("extreme", F.lit("least"))
    return most.unionByName(least).select(
        "scale", "dimension", "extreme", "value", "n_severe", "total",
        (F.col("n_severe") * 100.0 / F.col("total")).alias("pct"),
    )


# -- prevalence by other keys ------------------------------------------------------------

def _with_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("pct", percent("n_severe", "total"))


def severity_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Severe-or-worse share per scale and country (trimmed, upper-cased; NONE/empty dropped)."""
    s = Survey(spark, folder)
    resp = s.respondents(keep=("country",)).withColumn("country", F.upper(F.trim("country")))
    resp = resp.where(F.col("country").isNotNull() & ~F.col("country").isin("", "NONE"))
    return _with_pct(severe_counts(resp, s.instrument, ["country"])).select(
        "scale", "country", "n_severe", "total", "pct"
    )


def prevalence_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Severe-or-worse share per scale and recruitment channel of the collector link.

    Respondents are first reduced to counts per collector link; only that
    small table meets ``collectors`` in the join.
    """
    s = Survey(spark, folder)
    per_link = severe_counts(s.respondents(keep=("collector_id",)), s.instrument, ["collector_id"])
    links = s.collectors.select("collector_id", "channel")
    joined = per_link.join(links, "collector_id", "inner")
    out = joined.groupBy("scale", "channel").agg(
        F.sum("n_severe").cast("long").alias("n_severe"), F.sum("total").cast("long").alias("total")
    )
    return _with_pct(out).select("scale", "channel", "n_severe", "total", "pct")


def monthly_prevalence_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Severe-or-worse share per scale and UTC month of submission."""
    s = Survey(spark, folder)
    resp = s.respondents(keep=("submitted_at",))
    month = utc_month(F.col("submitted_at")).alias("month")
    return _with_pct(severe_counts(resp, s.instrument, [month])).select(
        "month", "scale", "n_severe", "total", "pct"
    )


def prevalence_by_gender_and_education(spark: SparkSession, folder: str) -> DataFrame:
    """Severe-or-worse share per scale for every known gender and education combination."""
    s = Survey(spark, folder)
    resp = s.respondents(keep=("gender", "education"))
    resp = tab.keep_known_codes(tab.keep_known_codes(resp, "gender", s.instrument), "education", s.instrument)
    out = _with_pct(severe_counts(resp, s.instrument, ["gender", "education"]))
    return out.select(
        "scale",
        decode(F.col("gender"), s.instrument.codebook("gender")).alias("gender"),
        decode(F.col("education"), s.instrument.codebook("education")).alias("education"),
        "n_severe", "total", "pct",
    )


def severe_share_by_age_all_scales(spark: SparkSession, folder: str, min_total: int = 2) -> DataFrame:
    """Severe-or-worse share at every age with two or more respondents, zeros included; half up."""
    s = Survey(spark, folder)
    resp = s.respondents(keep=("age",)).where(F.col("age").isNotNull())
    out = severe_counts(resp, s.instrument, ["age"]).where(F.col("total") >= min_total)
    return out.select(
        "scale", "age", "n_severe", "total", percent("n_severe", "total", 2, "half_up").alias("pct")
    )


def comorbidity_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """How often respondents are severe or worse on several scales at once."""
    s = Survey(spark, folder)
    resp = s.respondents(keep=())
    ranks = [F.col(f"{sc}_rank") for sc in s.instrument.scales]
    all_levels = ranks[0].isNotNull()
    for r in ranks[1:]:
        all_levels = all_levels & r.isNotNull()
    flags = {f"{sc}_severe": F.col(f"{sc}_rank") >= SEVERE_MIN_RANK for sc in s.instrument.scales}
    cells = resp.where(all_levels).groupBy(*[v.alias(k) for k, v in flags.items()]).agg(
        F.count(F.lit(1)).alias("n")
    )
    cells = cells.withColumn("total", F.sum("n").over(Window.partitionBy()).cast("long"))
    return cells.select(*flags, "n", percent("n", "total").alias("pct"))


def band_preset_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-count of levels under the analysis bands and the published bands, per scale."""
    s = Survey(spark, folder)
    inst = s.instrument
    resp = s.respondents(keep=(), preset=None)
    stacked = resp.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(sc).alias("scale"),
                        band_rank(F.col(sc), inst.scale_bands("compat", sc)).alias("compat_rank"),
                        band_rank(F.col(sc), inst.scale_bands("published", sc)).alias("published_rank"),
                    )
                    for sc in inst.scales
                ]
            )
        )
    )
    return (
        stacked.where(F.col("compat_rank").isNotNull() & F.col("published_rank").isNotNull())
        .groupBy("scale", "compat_rank", "published_rank")
        .agg(F.count(F.lit(1)).alias("n"))
    )

