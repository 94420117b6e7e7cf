"""Streaming queries over submissions as they arrive.

Each query reads ``responses`` files as a stream, drops repeats of a response
id across all batches (``dropDuplicates`` keeps the ids seen so far in the
checkpointed state store), and keeps a running aggregate in update mode.
Results go to an :class:`~moodgauge.streaming.sinks.UpsertLog`; the
checkpoint makes a restarted query resume after the last committed batch
without counting anything twice.  No watermark is set: rows count toward
their day or hour however late they arrive, so aggregate state is kept per
key (days x scales, links x hours, levels x scales).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.functions.labels import level_label
from moodgauge.functions.scoring import scale_score
from moodgauge.functions.timeparts import utc_day, utc_hour
from moodgauge.operators.respondents import RESPONSE_KEY, rank_columns
from moodgauge.sources.tables import path_status
from moodgauge.spec import SEVERE_MIN_RANK, Instrument
from moodgauge.streaming.sinks import UpsertLog


def response_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, or one file) in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.rstrip("/").endswith(".parquet") and path_status(spark, path) != "folder":
        # A single file: a one-file glob keeps the parent folder as base path.
        path = path.rstrip("/")[:-1] + "[t]"
    return reader.parquet(path)


def _scored_once(stream: DataFrame, instrument: Instrument, keep: list) -> DataFrame:
    """Ranks per scale and kept columns, one row per response id across all batches."""
    narrowed = stream.select(
        RESPONSE_KEY, *keep, *[scale_score(instrument, s).alias(s) for s in instrument.scales]
    ).withColumns(rank_columns(instrument))
    return narrowed.dropDuplicates([RESPONSE_KEY])


def severity_counts_stream(stream: DataFrame, instrument: Instrument) -> DataFrame:
    """Running respondents per (scale, level_rank)."""
    once = _scored_once(stream, instrument, [])
    stacked = once.select(
        F.inline(F.array(*[
            F.struct(F.lit(s).alias("scale"), F.col(f"{s}_rank").alias("level_rank")) for s in instrument.scales
        ]))
    ).where(F.col("level_rank").isNotNull())
    return stacked.groupBy("scale", "level_rank").agg(F.count(F.lit(1)).alias("n"))


def daily_prevalence_stream(stream: DataFrame, instrument: Instrument) -> DataFrame:
    """Running respondents with a level, and severe or worse, per UTC day of submission."""
    once = _scored_once(stream, instrument, [utc_day(F.col("submitted_at")).alias("day")])
    aggs = []
    for s in instrument.scales:
        aggs += [F.count(f"{s}_rank").alias(f"{s}__total"),
                 F.count_if(F.col(f"{s}_rank") >= SEVERE_MIN_RANK).alias(f"{s}__severe")]
    return once.groupBy("day").agg(*aggs)


def collector_hourly_stream(stream: DataFrame) -> DataFrame:
    """Running distinct responses per collector link and UTC hour of arrival."""
    once = stream.select(RESPONSE_KEY, "collector_id", utc_hour(F.col("received_at")).alias("hour")).dropDuplicates(
        [RESPONSE_KEY]
    )
    return once.groupBy("collector_id", "hour").agg(F.count(F.lit(1)).alias("n"))


@dataclass
class StreamRun:
    checkpoint: str
    sink: UpsertLog


def run_available(running: DataFrame, run: StreamRun, name: str) -> None:
    """Process everything available now (in micro-batches), then stop; resumable from the checkpoint."""
    query = (
        running.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(run.sink.write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_severity_counts(spark: SparkSession, sink: UpsertLog, instrument: Instrument) -> DataFrame:
    counts = sink.latest(spark, "scale string, level_rank int, n long")
    return counts.select("scale", level_label(instrument).alias("level"), "level_rank", "n").orderBy(
        "level_rank", "scale"
    )


def stored_daily_prevalence(spark: SparkSession, sink: UpsertLog, instrument: Instrument) -> DataFrame:
    cols = ", ".join(f"{s}__total long, {s}__severe long" for s in instrument.scales)
    days = sink.latest(spark, f"day date, {cols}")
    return days.select(
        "day",
        F.inline(F.array(*[
            F.struct(F.lit(s).alias("scale"), F.col(f"{s}__total").alias("total"), F.col(f"{s}__severe").alias("n_severe"))
            for s in instrument.scales
        ])),
    ).where(F.col("total") >= 1)


def stored_collector_hourly(spark: SparkSession, sink: UpsertLog) -> DataFrame:
    return sink.latest(spark, "collector_id long, hour timestamp, n long")
