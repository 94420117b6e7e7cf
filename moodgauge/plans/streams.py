"""Streaming queries run over a folder's ``responses`` to completion.

Each call streams the table in micro-batches into a fresh checkpoint and
upsert log under the session's checkpoint folder, then returns the stored
result.  Deployments call :mod:`moodgauge.streaming.queries` with fixed
checkpoint and sink paths so that restarts resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodgauge.session import scratch_folder
from moodgauge.sources import tables
from moodgauge.sources.instrument import load_instrument
from moodgauge.streaming import queries as Q
from moodgauge.streaming.sinks import UpsertLog


# A backlog is worked through in micro-batches of at most this many files, so one batch (and the
# state it adds) stays bounded however much has piled up.
MAX_FILES_PER_BATCH = 1000


def _run(spark: SparkSession, folder: str, name: str, keys: list[str]) -> tuple[Q.StreamRun, DataFrame]:
    path = tables.table_path(spark, folder, tables.RESPONSES)
    schema = spark.read.parquet(path).schema
    base = scratch_folder(spark, name)
    run = Q.StreamRun(f"{base}/checkpoint", UpsertLog(f"{base}/sink", keys))
    return run, Q.response_stream(spark, path, schema, max_files_per_trigger=MAX_FILES_PER_BATCH)


def streaming_severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Severity distribution kept current from the stream of submissions."""
    inst = load_instrument(spark, folder)
    run, stream = _run(spark, folder, "severity-counts", ["scale", "level_rank"])
    Q.run_available(Q.severity_counts_stream(stream, inst), run, "severity_counts")
    return Q.stored_severity_counts(spark, run.sink, inst)


def streaming_daily_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Daily respondents and severe-or-worse respondents per scale, kept current."""
    inst = load_instrument(spark, folder)
    run, stream = _run(spark, folder, "daily-prevalence", ["day"])
    Q.run_available(Q.daily_prevalence_stream(stream, inst), run, "daily_prevalence")
    return Q.stored_daily_prevalence(spark, run.sink, inst)


def streaming_collector_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly arrivals per collector link, kept current."""
    run, stream = _run(spark, folder, "collector-hourly", ["collector_id", "hour"])
    Q.run_available(Q.collector_hourly_stream(stream), run, "collector_hourly")
    return Q.stored_collector_hourly(spark, run.sink)
