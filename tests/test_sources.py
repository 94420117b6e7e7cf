"""Delimited submissions read back exactly as written, and score like the Parquet table."""

import tempfile

from pyspark.sql import functions as F

from compare import rows_equal
from moodgauge.operators.respondents import scored
from moodgauge.plans import reports
from moodgauge.plans.survey import Survey
from moodgauge.sources import tables
from moodgauge.sources.instrument import load_instrument


def _write_tsv(df):
    path = tempfile.mkdtemp(prefix="tsv-") + "/responses"
    (df.write.option("header", True).option("sep", "\t")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def _flat_responses(spark, folder):
    # Delimited text holds no arrays: keep every scalar column.
    df = tables.responses(spark, folder)
    return df.select([c for c, t in df.dtypes if not t.startswith("array")])


def test_tab_separated_round_trip_with_schema(spark, odd):
    flat = _flat_responses(spark, odd)
    back = tables.read_responses(spark, _write_tsv(flat), schema=flat.schema, multiline=True)
    ok, why = rows_equal([tuple(r) for r in back.collect()], [tuple(r) for r in flat.collect()], flat.columns)
    assert ok, why


def test_inferred_types_score_like_parquet(spark, sf001):
    flat = _flat_responses(spark, sf001)
    back = tables.read_responses(spark, _write_tsv(flat), multiline=True)
    assert dict(back.dtypes)["q1a"] == "int"
    instrument = Survey(spark, sf001).instrument
    got = reports.severity_distribution_of(scored(back, instrument), instrument)
    want = reports.severity_distribution(spark, sf001)
    ok, why = rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], want.columns)
    assert ok, why
    assert back.where(F.col("q1a").isNull()).count() == flat.where(F.col("q1a").isNull()).count()


def test_schema_binds_columns_by_header_name(spark, tmp_path):
    (tmp_path / "answers.tsv").write_text("B\tnote\ta\n1\tsome, text\t2\n")
    back = tables.read_responses(spark, str(tmp_path / "answers.tsv"), schema="a int, b int")
    assert [tuple(r) for r in back.collect()] == [(2, 1)]


def test_instrument_follows_its_tables(spark, odd, tmp_path):
    for name in ("instrument_items", "severity_bands", "codebook_entries"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(str(tmp_path / name))
    before = load_instrument(spark, str(tmp_path))
    bands = spark.read.parquet(f"{odd}/severity_bands.parquet")
    bands.withColumn("level", F.upper("level")).write.mode("overwrite").parquet(f"file:{tmp_path}/severity_bands")
    spark.catalog.refreshByPath(str(tmp_path))
    after = load_instrument(spark, f"file:{tmp_path}")
    assert before.bands != after.bands
