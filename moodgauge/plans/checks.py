"""Data-quality, distribution, psychometric and approximate queries over a folder of tables.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame (the
model fits run their Spark aggregations when called and return the small
fitted result).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodgauge.operators import approx, missing_answers, psychometrics, quality, scores
from moodgauge.plans.survey import Survey


def duplicate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions delivered more than once and how many distinct versions they have."""
    return quality.duplicate_submissions(Survey(spark, folder).responses)


def straightlined_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses with the same answer to all items."""
    s = Survey(spark, folder)
    return quality.straightlined_responses(s.responses, s.instrument)


def fast_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses whose median time per item is under a second."""
    return quality.fast_responses(Survey(spark, folder).responses)


def collector_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repeats, incomplete and straight-lined responses per collector link."""
    s = Survey(spark, folder)
    return quality.collector_quality(s.responses, s.collectors, s.instrument)


def orphan_collector_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Collector ids used by responses but not registered."""
    s = Survey(spark, folder)
    return quality.orphan_collector_refs(s.responses, s.collectors)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: responses, late responses (over a day) and the longest delay."""
    return quality.late_arrivals(Survey(spark, folder).responses)


def response_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and out-of-set values per answer and coded demographic column."""
    s = Survey(spark, folder)
    return quality.response_validation_summary(s.responses, s.instrument)


def invalid_values(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of every out-of-set answer or code, one row per value."""
    s = Survey(spark, folder)
    return quality.invalid_values(s.responses, s.instrument)


def item_answer_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every answer value, NULL included, per item."""
    s = Survey(spark, folder)
    return quality.item_answer_distribution(s.responses, s.instrument)


def item_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Median and mean answering time per item."""
    return quality.item_response_times(Survey(spark, folder).responses)


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents at each score of each scale."""
    s = Survey(spark, folder)
    return scores.score_histogram(s.responses, s.instrument)


def score_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Percentile rank of every observed score of each scale."""
    s = Survey(spark, folder)
    return scores.score_norms(s.responses, s.instrument)


def respondent_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each respondent's percentile rank on each scale."""
    s = Survey(spark, folder)
    return scores.respondent_percentiles(spark, s.responses, s.instrument)


def score_summary_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, SD and range of each scale's score per known demographic group."""
    s = Survey(spark, folder)
    return scores.score_summary_by_group(s.responses, s.instrument)


def scale_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between each two scale scores."""
    s = Survey(spark, folder)
    return psychometrics.scale_correlations(s.responses, s.instrument)


def cronbach_alpha(spark: SparkSession, folder: str) -> DataFrame:
    """Internal consistency of each scale."""
    s = Survey(spark, folder)
    return psychometrics.cronbach_alpha(s.responses, s.instrument)


def item_total_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected item-total correlation of every item."""
    s = Survey(spark, folder)
    return psychometrics.item_total_correlations(s.responses, s.instrument)


def item_principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """The three leading principal components of the items."""
    s = Survey(spark, folder)
    return psychometrics.item_principal_components(spark, s.responses, s.instrument)


def item_factor_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Varimax-rotated loadings of a three-factor model of the items."""
    s = Survey(spark, folder)
    return psychometrics.item_factor_loadings(spark, s.responses, s.instrument)


def rasch_item_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Partial-credit Rasch difficulties and step thresholds per item."""
    s = Survey(spark, folder)
    return psychometrics.rasch_item_difficulty(spark, s.responses, s.instrument)


def improbable_answer_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each respondent's answers contradict their own score on each scale."""
    s = Survey(spark, folder)
    return psychometrics.improbable_answer_patterns(spark, s.responses, s.instrument)


def scores_with_missing_items(spark: SparkSession, folder: str) -> DataFrame:
    """Expected scale scores of respondents who left items unanswered."""
    s = Survey(spark, folder)
    return missing_answers.scores_with_missing_items(s.responses, s.instrument)


def short_form_items(spark: SparkSession, folder: str) -> DataFrame:
    """The seven items of each scale that stand in best for all of them."""
    s = Survey(spark, folder)
    return psychometrics.short_form_items(spark, s.responses, s.instrument)


def answer_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of similar answer profiles that each complete response belongs to."""
    s = Survey(spark, folder)
    return psychometrics.answer_profile_clusters(s.responses, s.instrument)


def answer_profile_cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, mean scores and centroid of each cluster of answer profiles."""
    s = Survey(spark, folder)
    return psychometrics.cluster_summary(s.responses, s.instrument)


def severe_depression_odds_model(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic model of severe-or-worse depression on gender, orientation, marital status and education."""
    s = Survey(spark, folder)
    dims = ("gender", "orientation", "married", "education")
    return psychometrics.severe_odds_model(spark, s.respondents(keep=dims), s.instrument, "depression", dims)


def major_text_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents per normalised field of study."""
    return approx.major_counts(Survey(spark, folder).responses)


def approx_top_majors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent normalised fields of study."""
    return approx.approx_top_majors(Survey(spark, folder).responses)


def approx_distinct_respondents_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct respondents per country."""
    return approx.approx_distinct_respondents_by_country(Survey(spark, folder).responses)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of each scale's score."""
    s = Survey(spark, folder)
    return approx.approx_score_quantiles(s.responses, s.instrument)


def approx_item_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of answering time per item."""
    return approx.approx_item_time_quantiles(Survey(spark, folder).responses)


def sampled_prevalence_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Severe-or-worse share per scale from a 10% sample of respondents, with a 95% interval."""
    s = Survey(spark, folder)
    return approx.sampled_prevalence_estimate(s.responses, s.instrument)
