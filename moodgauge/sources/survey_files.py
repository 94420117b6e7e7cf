"""Answers from tab-separated survey files, whose columns are found by each file's own header.

These files have no respondent key: every line after the header is one respondent, equal lines too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.operators.respondents import RAW_DEMOGRAPHICS
from moodgauge.spec import Instrument


def read_survey_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name``, ``line_no`` and ``line`` of text files; ``line_no`` only tells the lines' order."""
    block = F.col("_metadata.file_block_start").alias("block")
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.struct(block, F.monotonically_increasing_id().alias("line")).alias("line_no"),
        F.col("value").alias("line"),
    )


def parse_survey_lines(lines: DataFrame, instrument: Instrument) -> DataFrame:
    """One row per non-blank data line: the instrument's items and the demographic codes as integers.

    The first line of each file is its header; names match trimmed and in any case, other columns are
    left out.  A field that is missing or no 32-bit integer is NULL.
    """
    wanted = [*instrument.item_columns, *RAW_DEMOGRAPHICS]
    headers = lines.groupBy("file_name").agg(F.min("line_no").alias("first"), F.min_by("line", "line_no").alias("header"))
    names = F.transform(F.split("header", "\t"), lambda name: F.lower(F.regexp_replace(name, r"^\s+|\s+$", "")))
    places = headers.withColumn("names", names).select(
        "file_name", "first", F.array(*[F.array_position("names", c).cast("int") for c in wanted]).alias("places"))
    data = lines.join(places, "file_name").where((F.col("line_no") > F.col("first")) & F.col("line").rlike(r"\S"))
    fields = data.select("places", F.split("line", "\t").alias("fields"))
    return fields.selectExpr(*[
        rf"try_cast(regexp_extract(get(fields, places[{i}] - 1), r'^\s*(-?[0-9]+)\s*$', 1) AS INT) AS `{c}`"
        for i, c in enumerate(wanted)])
