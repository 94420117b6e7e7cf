"""Streaming queries: final results equal batch results, across stops and restarts."""

import os
import uuid

import pytest

from compare import check_against_sql
from moodgauge.plans import streams
from moodgauge.plans import streams_sql as S
from moodgauge.sources.instrument import load_instrument
from moodgauge.streaming import queries as Q
from moodgauge.streaming.sinks import UpsertLog


@pytest.mark.parametrize("name", ["streaming_severity_counts", "streaming_daily_prevalence",
                                  "streaming_collector_hourly_counts"])
def test_stream_matches_sql(spark, sf001, name):
    check_against_sql(getattr(streams, name)(spark, sf001), getattr(S, name.upper()), sf001)


@pytest.mark.parametrize("name", ["severity", "daily", "hourly"])
def test_restart_resumes_without_recounting(spark, odd, name):
    """Stream half the files, stop, add the rest, restart: counts equal those of the whole table."""
    from pyspark.sql import functions as F

    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"restart-{uuid.uuid4().hex[:8]}")
    responses = spark.read.parquet(f"{odd}/responses.parquet")
    # Spread the copies of each response over both halves of the stream.
    numbered = responses.withColumn("half", (F.rand(7) < 0.5).cast("int"))
    src = f"{base}/source"
    numbered.where("half = 0").drop("half").repartition(3).write.parquet(f"{src}/a")
    inst = load_instrument(spark, odd)
    keys, counted, stored, sql = {
        "severity": (["scale", "level_rank"], lambda s: Q.severity_counts_stream(s, inst),
                     lambda k: Q.stored_severity_counts(spark, k, inst), S.STREAMING_SEVERITY_COUNTS),
        "daily": (["day"], lambda s: Q.daily_prevalence_stream(s, inst),
                  lambda k: Q.stored_daily_prevalence(spark, k, inst), S.STREAMING_DAILY_PREVALENCE),
        "hourly": (["collector_id", "hour"], Q.collector_hourly_stream,
                   lambda k: Q.stored_collector_hourly(spark, k), S.STREAMING_COLLECTOR_HOURLY_COUNTS),
    }[name]
    sink = UpsertLog(f"{base}/sink", keys)
    run = Q.StreamRun(f"{base}/checkpoint", sink)

    def run_once():
        stream = Q.response_stream(spark, f"{src}/*", responses.schema, max_files_per_trigger=1)
        Q.run_available(counted(stream), run, "restart_test")

    run_once()
    numbered.where("half = 1").drop("half").repartition(3).write.parquet(f"{src}/b")
    run_once()
    check_against_sql(stored(sink), sql, odd)
    batches = [d for d in os.listdir(f"{base}/sink") if d.startswith("batch_id=")]
    assert len(batches) >= 4


def test_sink_reads_back_from_a_uri(spark, tmp_path):
    sink = UpsertLog(f"file:{tmp_path}/sink", ["k"])
    assert sink.latest(spark, "k int, n long").count() == 0
    for batch, n in enumerate((5, 7)):
        sink.write_batch(spark.createDataFrame([(1, n)], "k int, n long"), batch)
    assert [tuple(r) for r in sink.latest(spark, "k int, n long").collect()] == [(1, 7)]
