"""Intake queries: export-file parsing, cross-source matches, near-duplicates, corrections and erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodgauge.operators import consent, corrections, history, linkage, sharing
from moodgauge.operators.respondents import RESPONSE_KEY, scored
from moodgauge.plans.reports import severity_distribution_of
from moodgauge.plans.survey import Survey
from moodgauge.session import scratch_folder
from moodgauge.sources import tables
from moodgauge.sources.export_files import ingest_export_lines, write_export_ingest


def ingest_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed submissions parsed from the raw export files, one row per response id.

    They are written as a table, with the rejected lines and the counts per file beside them.
    """
    return write_export_ingest(tables.export_lines(spark, folder), scratch_folder(spark, "export-files")).parsed


def export_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of export lines that failed validation, with the reason."""
    return ingest_export_lines(tables.export_lines(spark, folder)).rejected


def export_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: lines read, skipped, accepted and rejected."""
    return ingest_export_lines(tables.export_lines(spark, folder)).file_counts


def cross_source_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions that came both through the form and in an export file, and whether they agree."""
    s = Survey(spark, folder)
    parsed = ingest_export_lines(tables.export_lines(spark, folder)).parsed
    return linkage.cross_source_duplicates(s.responses, parsed, s.instrument)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical complete answers through one link within ten minutes of each other."""
    s = Survey(spark, folder)
    return linkage.near_duplicate_groups(s.responses, s.instrument)


def erase_withdrawn_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Erasure audit: every response id whose consent was withdrawn and the rows removed."""
    s = Survey(spark, folder)
    return consent.erasure_audit(s.responses, tables.response_changes(spark, folder))


def corrected_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The curated responses: one row per id, withdrawn ids erased, latest corrections applied."""
    s = Survey(spark, folder)
    return corrections.apply_corrections(s.responses, tables.response_changes(spark, folder), s.instrument)


def corrected_severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents per scale and severity level, counted on the curated responses."""
    s = Survey(spark, folder)
    curated = corrections.apply_corrections(s.responses, tables.response_changes(spark, folder), s.instrument)
    return severity_distribution_of(scored(curated, s.instrument), s.instrument)


def severity_as_known_then(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents per month, scale and severity level, from what was known at each month's end."""
    s = Survey(spark, folder)
    return history.severity_by_month_end(s.responses, tables.response_changes(spark, folder), s.instrument)


def shareable_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Answers that can be given to other researchers: no withdrawn responses, and nobody singled out by personal traits.

    The copy is written as a table.
    """
    s = Survey(spark, folder)
    curated = corrections.apply_corrections(
        s.responses.select(RESPONSE_KEY, *s.instrument.item_columns, *sharing.TRAITS), tables.response_changes(spark, folder), s.instrument)
    out = f"{scratch_folder(spark, 'shareable')}/responses"
    sharing.shareable(curated, s.instrument.item_columns).write.parquet(out)
    return spark.read.parquet(out)
