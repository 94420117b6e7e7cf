"""The report suite writes every result table, and erases withdrawn responses first."""

import os
import uuid

import pytest
from compare import rows_equal

from moodgauge.plans import comparisons, intake, reports, suite
from moodgauge.sources import tables


def test_suite_tables_equal_standalone_reports(spark, sf001):
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"suite-{uuid.uuid4().hex[:8]}")
    manifest = {r.report: r for r in suite.run_report_suite(spark, sf001, out, erase_withdrawn=False).collect()}
    assert len(manifest) == 17
    for name in ("severity_distribution", "severe_share_by_scale", "anxiety_by_education",
                 "severe_stress_by_religion", "severe_anxiety_by_age", "labelled_respondents"):
        got = spark.read.parquet(manifest[name].path)
        expected = getattr(reports, name)(spark, sf001)
        ok, why = rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], got.columns)
        assert ok, f"{name}: {why}"
    ordered = [tuple(r) for r in spark.read.parquet(manifest["anxiety_by_education"].path).collect()]
    assert [(r[2], r[3]) for r in ordered] == sorted((r[2], r[3]) for r in ordered)


def test_suite_erases_withdrawn_responses(spark, sf001):
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"suite-{uuid.uuid4().hex[:8]}")
    manifest = {r.report: r for r in suite.run_report_suite(spark, sf001, out).collect()}
    kept = {r.response_id for r in spark.read.parquet(manifest["scored_respondents"].path).collect()}
    withdrawn = {r.response_id for r in intake.erase_withdrawn_responses(spark, sf001).collect()}
    everyone = {r.response_id for r in spark.read.parquet(f"{sf001}/responses.parquet").select("response_id").collect()}
    assert kept == everyone - withdrawn
    assert withdrawn & everyone


def test_later_withdrawals_leave_every_stored_table(spark, sf0001):
    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"suite-{uuid.uuid4().hex[:8]}")
    suite.run_report_suite(spark, sf0001, f"{base}/first", erase_withdrawn=False)
    manifest = suite.erase_from_reports(spark, f"{base}/first", tables.response_changes(spark, sf0001), f"{base}/later").collect()
    assert len(manifest) == 17
    expected = {r.report: r for r in suite.run_report_suite(spark, sf0001, f"{base}/erased").collect()}
    for r in manifest:
        got, want = spark.read.parquet(r.path), spark.read.parquet(expected[r.report].path)
        ok, why = rows_equal([tuple(x) for x in got.collect()], [tuple(x) for x in want.collect()], got.columns)
        assert ok, f"{r.report}: {why}"
    audit = {r.response_id for r in spark.read.parquet(f"{base}/later/erasure_audit").where("rows_removed > 0").collect()}
    assert audit and not audit & {r.response_id for r in spark.read.parquet(f"{base}/later/respondents").collect()}


def test_further_reports_are_written_on_corrected_responses(spark, sf0001):
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"corrected-{uuid.uuid4().hex[:8]}")
    suite.write_corrected_reports(spark, sf0001, out)
    for report in (reports.prevalence_by_channel, comparisons.age_adjusted_prevalence):
        got, want = spark.read.parquet(f"{out}/{report.__name__}"), report(spark, f"{out}/tables")
        ok, why = rows_equal([tuple(x) for x in got.collect()], [tuple(x) for x in want.collect()], got.columns)
        assert ok and got.count(), f"{report.__name__}: {why}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_sources_hold_every_submission_once(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"sources-{uuid.uuid4().hex[:8]}")
    table = suite.write_all_sources(spark, folder, out)
    columns = [c for c in table.columns if c != "origin"]
    form = {r.response_id: r.asDict() for r in tables.responses(spark, folder).select(columns).collect()}
    export = {r.response_id: r.asDict() for r in intake.ingest_export_files(spark, folder).select(columns).collect()}
    expected = export | form
    changes = {r.change_id: r for r in tables.response_changes(spark, folder).collect()}
    for change in sorted(changes.values(), key=lambda r: (r.changed_at, r.change_id)):
        field = (change.field or "").strip().lower()
        if change.kind == "correction" and change.response_id in expected and field in columns[4:-1]:
            expected[change.response_id][field] = change.new_value
    for change in changes.values():
        if change.kind == "withdrawal":
            expected.pop(change.response_id, None)
    rows = [r.asDict() for r in table.collect()]
    assert len(rows) == len(expected)
    for row in rows:
        i = row["response_id"]
        assert row.pop("origin") == ("both" if i in form and i in export else "form" if i in form else "export")
        assert row == expected[i]
    assert not reports.severity_distribution(spark, out).isEmpty()
