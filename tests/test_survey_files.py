"""Reports from survey files without a respondent key, and on corrected responses."""

import random
import tempfile

import pytest
from compare import rows_equal

from moodgauge.__main__ import main
from moodgauge.operators.respondents import RAW_DEMOGRAPHICS
from moodgauge.plans import intake, reports, suite
from moodgauge.sources.survey_files import parse_survey_lines
from moodgauge.spec import dass42


def same(got, want):
    assert got.columns == want.columns
    ok, why = rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns)
    assert ok, why


def test_files_with_shuffled_columns_give_the_reports_of_the_same_answers(spark, sf0001):
    columns = [*dass42().item_columns, *RAW_DEMOGRAPHICS]
    answers = spark.read.parquet(f"{sf0001}/responses.parquet").dropDuplicates(["response_id"]).select(columns).collect()
    folder, out, pick = tempfile.mkdtemp(prefix="files-"), tempfile.mkdtemp(prefix="files-") + "/out", random.Random(1)
    for part in range(3):
        order = [*columns, "remark"]
        pick.shuffle(order)
        with open(f"{folder}/{part}.csv", "w") as f:
            f.write("\t".join(f" {c.upper()}" for c in order) + "\n")
            for row in answers[part::3]:
                f.write("\t".join('made up, "quoted' if c == "remark" else "" if row[c] is None else str(row[c]) for c in order) + "\n")
    assert main(["files", folder, out]) == 0
    for name in ("severity_distribution", "anxiety_by_education", "severe_anxiety_by_age", "severe_stress_by_religion"):
        same(spark.read.parquet(f"{out}/{name}"), getattr(reports, name)(spark, sf0001))


def test_fields_that_are_no_integers_are_null_and_equal_lines_count_each(spark):
    # Made-up lines: a blank one, a short one, fields that are no 32-bit integer.
    lines = ["Q1A\tage \tq2a", "1\t30\t2", "1\t30\t2", " \t ", " 3 \t2,5\tx", "-1", "4\t99999999999\tNA\t7"]
    table = spark.createDataFrame([("f", i + 3, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    got = parse_survey_lines(table, dass42()).select("q1a", "q2a", "age", "q3a").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 2, 30, None), (1, 2, 30, None), (3, None, None, None), (-1, None, None, None), (4, None, None, None)], key=str)


def test_stored_lines_give_all_fifteen_reports(spark, sf0001):
    got = suite.raw_file_reports(spark, sf0001)
    assert got.select("report").distinct().count() == 15
    key = ["report", "scale", "value", "level", "level_rank"]
    assert got.count() == got.select(key).distinct().count()


def test_corrected_reports_count_the_curated_responses(spark, sf0001):
    got = suite.corrected_reports(spark, sf0001).where("report = 'severity_distribution'")
    want = intake.corrected_severity_distribution(spark, sf0001)
    same(got.select(want.columns), want)


@pytest.fixture
def shared_label(spark, sf0001):
    """The tables with four religions under one label (made up)."""
    folder = tempfile.mkdtemp(prefix="shared-label-")
    for name in ("responses", "instrument_items", "severity_bands"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}")
    codes = spark.read.parquet(f"{sf0001}/codebook_entries.parquet")
    codes.selectExpr("dimension", "code", "if(dimension = 'religion' AND code BETWEEN 4 AND 7, 'Christian', label) AS label",
                     "label_rank").write.parquet(f"{folder}/codebook_entries")
    return folder


def test_codes_with_one_label_are_one_group(spark, shared_label, sf0001):
    for name, key in (("depression_by_religion", ["religion", "level"]), ("prevalence_profile", ["scale", "dimension", "value"]),
                      ("level_shares_by_dimension", ["scale", "dimension", "value", "level"])):
        got, before = (getattr(reports, name)(spark, folder) for folder in (shared_label, sf0001))
        total = "n_severe" if "n_severe" in got.columns else "n"
        assert got.count() == got.select(key).distinct().count() < before.count()
        assert got.agg({total: "sum"}).first() == before.agg({total: "sum"}).first()
