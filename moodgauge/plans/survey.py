"""Entry object tying a folder of survey tables to its instrument.

``Survey(spark, folder)`` reads the instrument once and hands out lazy
respondent tables; report functions take ``(spark, folder)`` and build on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodgauge.operators.respondents import scored
from moodgauge.sources import tables
from moodgauge.sources.instrument import load_instrument
from moodgauge.spec import DIMENSIONS, Instrument


class Survey:
    def __init__(self, spark: SparkSession, folder: str, instrument: Instrument | None = None):
        self.spark = spark
        self.folder = folder
        self.instrument = instrument or load_instrument(spark, folder)

    @property
    def responses(self) -> DataFrame:
        return tables.responses(self.spark, self.folder)

    @property
    def collectors(self) -> DataFrame:
        return tables.collectors(self.spark, self.folder)

    def respondents(self, keep: tuple[str, ...] = DIMENSIONS, preset: str | None = "compat") -> DataFrame:
        """One row per response with scores, ranks under ``preset`` and the kept columns."""
        return scored(self.responses, self.instrument, keep=keep, preset=preset)
