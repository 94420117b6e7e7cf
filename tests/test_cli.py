"""The command line writes a query's result and the report suite."""

import tempfile

from compare import rows_equal
from moodgauge.__main__ import main
from moodgauge.plans import reports


def test_query_command_writes_the_result(spark, sf0001, capsys):
    out = tempfile.mkdtemp(prefix="cli-") + "/severity"
    assert main(["query", "severity_distribution", sf0001, out]) == 0
    got = spark.read.parquet(out)
    want = reports.severity_distribution(spark, sf0001)
    ok, why = rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], want.columns)
    assert ok, why


def test_suite_command_prints_the_manifest(spark, sf0001, capsys):
    out = tempfile.mkdtemp(prefix="cli-") + "/reports"
    assert main(["suite", sf0001, out]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 17
    assert all(line.split("\t")[2].startswith(out) for line in lines)
