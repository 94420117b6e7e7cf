"""Export parsing, cross-source matching, near-duplicate groups, corrections and erasure."""

import datetime as dt
import re
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import check_against_sql, duck, rows_equal
from moodgauge.operators import corrections
from moodgauge.operators.linkage import near_duplicate_groups as near_groups_op
from moodgauge.plans import intake
from moodgauge.plans import intake_sql as S
from moodgauge.sources.export_files import EXPORT_SCHEMA, ingest_export_lines, write_export_ingest
from moodgauge.sources import tables
from moodgauge.spec import dass42

INT_RE = re.compile(r"^-?[0-9]+$")
TS_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$")
NULLS = {"", "NA", "NULL"}


def brute_force_parse(lines):
    """Plain-Python reading of the export format, line by line, file by file."""
    files = {}
    for file_name, line_no, line in lines:
        files.setdefault(file_name, {})[line_no] = line.removesuffix("\r")
    best = {}
    for file_name, by_no in files.items():
        if 1 not in by_no:
            continue
        header = by_no[1]
        names = [h.strip().lower() for h in header.split("\t")]
        for line_no in sorted(by_no):
            if line_no == 1:
                continue
            text = by_no[line_no]
            if text.strip() == "" or text == header:
                continue
            fields = text.split("\t")
            if len(fields) != len(names):
                continue
            row, ok = {}, True
            for name, kind in EXPORT_SCHEMA:
                raw = fields[names.index(name)] if name in names else None
                if kind == "string":
                    row[name] = None if raw is None or raw in NULLS else raw
                    continue
                t = None if raw is None else raw.strip()
                if t is None or t in NULLS:
                    row[name] = None
                elif kind == "timestamp":
                    try:
                        ok = ok and bool(TS_RE.match(t))
                        row[name] = dt.datetime.strptime(t.replace("T", " "), "%Y-%m-%d %H:%M:%S")
                    except ValueError:
                        ok = False
                else:
                    limit = 2**31 if kind == "int" else 2**63
                    if INT_RE.match(t) and -limit <= int(t) < limit:
                        row[name] = int(t)
                    else:
                        ok = False
            if not ok or row["response_id"] is None:
                continue
            key = (file_name, line_no)
            rid = row["response_id"]
            if rid not in best or key < best[rid][0]:
                best[rid] = (key, row)
    out = []
    for rid, ((file_name, line_no), row) in best.items():
        out.append(tuple(row[n] for n, _ in EXPORT_SCHEMA) + (file_name, line_no))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    lines = spark.read.parquet(f"{folder}/export_lines.parquet")
    got = intake.ingest_export_files(spark, folder)
    expected = brute_force_parse([tuple(r) for r in lines.select("file_name", "line_no", "line").collect()])
    ok, why = rows_equal([tuple(r) for r in got.collect()], expected, got.columns)
    assert ok, why


def test_ingest_rules_on_made_up_file(spark):
    # Made-up export file exercising the parsing rules.
    header = "RESPONSE_ID\t q1a \tsubmitted_at\tnote\tage"
    rows = [
        ("f1", 1, header + "\r"),
        ("f1", 2, "10\t1\t2019-01-02T03:04:05\tfine, \"quoted\"\t30\r"),
        ("f1", 3, ""),
        ("f1", 4, header),
        ("f1", 5, "11\tx\t2019-01-02 03:04:05\tNA\t30"),
        ("f1", 6, "12\t 3 \t2019-13-02 03:04:05\tok\t30"),
        ("f1", 7, "13\t2\tNULL\t\tNA"),
        ("f1", 8, "14\t2"),
        ("f1", 9, "NA\t2\t\t\t"),
        ("f1", 10, "10\t4\t\tlater copy\t31"),
        ("f0", 1, "response_id\tq1a"),
        ("f0", 7, "10\t3"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    res = ingest_export_lines(lines)
    parsed = {r.response_id: r for r in res.parsed.collect()}
    assert sorted(parsed) == [10, 13]
    assert (parsed[10].file_name, parsed[10].line_no, parsed[10].q1a) == ("f0", 7, 3)
    assert parsed[13].submitted_at is None and parsed[13].note is None and parsed[13].age is None
    reasons = {r.line_no: r.reason for r in res.rejected.collect()}
    assert reasons == {5: "invalid q1a", 6: "invalid submitted_at", 8: "field count", 9: "missing response_id"}
    counts = {r.file_name: tuple(r)[1:] for r in res.file_counts.collect()}
    assert counts["f1"] == (10, 2, 3, 4)


def test_cross_source_duplicates_agree_with_brute_force(spark, sf001):
    got = intake.cross_source_duplicates(spark, sf001).collect()
    parsed = {r.response_id: r for r in intake.ingest_export_files(spark, sf001).collect()}
    form = {r.response_id: r for r in spark.read.parquet(f"{sf001}/responses.parquet").collect()}
    items = [f"q{i}a" for i in range(1, 43)]
    demo = ["gender", "age", "religion", "orientation", "married", "education"]
    expected = []
    for rid, e in parsed.items():
        if rid in form:
            f = form[rid]
            expected.append((rid, all(f[c] == e[c] for c in items), all(f[c] == e[c] for c in demo), e.file_name, e.line_no))
    assert sorted(tuple(r) for r in got) == sorted(expected)
    assert expected


def _made_up_responses(spark, rows):
    items = {f"q{i}a": 1 for i in range(1, 43)}
    data = []
    for rid, collector, minute, first_answer in rows:
        r = dict(items)
        r["q1a"] = first_answer
        data.append((rid, collector, dt.datetime(2018, 1, 1) + dt.timedelta(minutes=minute), *r.values()))
    schema = "response_id bigint, collector_id bigint, submitted_at timestamp, " + ", ".join(f"q{i}a int" for i in range(1, 43))
    return spark.createDataFrame(data, schema)


def test_near_duplicate_chains_cross_buckets(spark):
    # Made-up submissions: a chain spanning midnight (and so two day buckets), a copy row,
    # a different link, a different answer and a gap that is one second too long.
    rows = [
        (1, 7, 1430, 1), (2, 7, 1438, 1), (3, 7, 1446, 1), (3, 7, 1446, 1), (4, 7, 1454, 1),
        (5, 8, 1431, 1), (6, 7, 1432, 2), (7, 7, 1475, 1), (8, 7, 1485, 1),
    ]
    df = _made_up_responses(spark, rows)
    got = sorted(tuple(r) for r in near_groups_op(df, dass42()).collect())
    assert got == [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (7, 7, 2), (8, 7, 2)]


def brute_force_groups(rows, window_us):
    """Union-find over every linked pair: the definition, without any bucketing."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    unique = {r[0]: r for r in rows}
    for rid in unique:
        parent[rid] = rid
    for a in unique.values():
        for b in unique.values():
            if a[0] < b[0] and a[1] == b[1] and a[3] == b[3] and abs(a[2] - b[2]) <= window_us:
                parent[find(a[0])] = find(b[0])
    members = {}
    for rid in unique:
        members.setdefault(find(rid), []).append(rid)
    return sorted((rid, min(m), len(m)) for m in members.values() if len(m) >= 2 for rid in m)


def test_near_duplicate_groups_match_union_find(spark):
    # Made-up submissions: two links, two answer patterns, times clustered so that gaps
    # land on, just inside and just outside the ten-minute window, plus copies.
    import random

    rnd = random.Random(11)
    window_us = 600 * 1_000_000
    base = int(dt.datetime(2018, 1, 1).timestamp()) * 1_000_000
    rows, rid = [], 0
    for _ in range(400):
        rid += 1
        t = base + rnd.choice([0, 3, 7]) * 3_600_000_000 + rnd.randrange(0, 90) * 60_000_000
        t += rnd.choice([0, 1, -1, 0, 0])
        rows.append((rid, rnd.choice([7, 8]), t, rnd.choice([1, 2])))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    for a, b, link, extra in ((1000, 1001, 9, 0), (1002, 1003, 10, 1)):
        rows.append((a, link, base, 1))
        rows.append((b, link, base + window_us + extra, 1))
    data = []
    for r_id, collector, t, first in rows:
        answers = [1] * 42
        answers[0] = first
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=t)
        data.append((r_id, collector, ts, *answers))
    schema = "response_id bigint, collector_id bigint, submitted_at timestamp, " + ", ".join(
        f"q{i}a int" for i in range(1, 43)
    )
    df = spark.createDataFrame(data, schema)
    got = sorted(tuple(r) for r in near_groups_op(df, dass42()).collect())
    expected = brute_force_groups([(r[0], r[1], r[2], r[3]) for r in rows], window_us)
    assert got == expected
    assert (1000, 1000, 2) in got and (1002, 1002, 2) not in got


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "erase_withdrawn_responses", "corrected_responses", "corrected_severity_distribution",
             "severity_as_known_then"]
)
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_intake_matches_sql(spark, data_root, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    check_against_sql(getattr(intake, name)(spark, folder), getattr(S, name.upper()), folder)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_file_counts_add_up(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    counts = intake.export_file_counts(spark, folder)
    lines = spark.read.parquet(f"{folder}/export_lines.parquet")
    totals = counts.agg(*[F.sum(c).alias(c) for c in counts.columns[1:]]).first()
    assert totals[0] == lines.count()
    assert totals[3] == intake.export_rejected_lines(spark, folder).count()
    assert counts.count() == lines.select("file_name").distinct().count()


def brute_force_curated(folder):
    """Curated responses computed row by row in pandas: dedupe, erase, apply latest corrections."""
    resp = pd.read_parquet(f"{folder}/responses.parquet").drop_duplicates("response_id")
    changes = pd.read_parquet(f"{folder}/response_changes.parquet").drop_duplicates("change_id")
    items = pd.read_parquet(f"{folder}/instrument_items.parquet")
    kind = changes.kind.str.strip().str.lower()
    withdrawn = set(changes.response_id[kind == "withdrawal"])
    resp = resp[~resp.response_id.isin(withdrawn)].set_index("response_id")
    fields = [c for c in list(items.column_name) + list(corrections.CORRECTABLE_DEMOGRAPHICS) if c in resp.columns]
    corr = changes[kind == "correction"].copy()
    corr["f"] = corr.field.str.strip().str.lower()
    corr = corr[corr.f.isin(fields)].sort_values(["changed_at", "change_id"])
    latest = corr.groupby(["response_id", "f"]).tail(1)
    out = {rid: dict(row) for rid, row in resp.drop(columns=["elapsed_ms"]).iterrows()}
    applied = dict.fromkeys(out, 0)
    for r in latest.itertuples():
        if r.response_id in out:
            out[r.response_id][r.f] = None if pd.isna(r.new_value) else int(r.new_value)
            applied[r.response_id] += 1
    return out, applied


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_corrected_responses_match_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    expected, applied = brute_force_curated(folder)
    got = intake.corrected_responses(spark, folder).drop("elapsed_ms").collect()
    assert len(got) == len(expected)
    assert sum(applied.values()) > 0
    for row in got:
        d = row.asDict()
        rid = d.pop("response_id")
        assert d.pop("corrections_applied") == applied[rid]
        want = expected[rid]
        for k, v in d.items():
            w = want[k]
            w = None if (w is None or (isinstance(w, float) and np.isnan(w))) else w
            if isinstance(v, dt.datetime):
                w = w.to_pydatetime().replace(tzinfo=None)
            assert v == w, (rid, k, v, w)


def test_corrected_distribution_matches_brute_force(spark, sf001):
    expected, _ = brute_force_curated(sf001)
    items = pd.read_parquet(f"{sf001}/instrument_items.parquet")
    bands = pd.read_parquet(f"{sf001}/severity_bands.parquet")
    bands = bands[bands.preset == "compat"]
    counts = {}
    for row in expected.values():
        for scale, grp in items.groupby("scale"):
            values = [row[c] for c in grp.column_name]
            if any(v is None or (isinstance(v, float) and np.isnan(v)) for v in values):
                continue
            score = sum(int(v) for v in values)
            for b in bands[bands.scale == scale].itertuples():
                if (pd.isna(b.low_score) or score >= b.low_score) and (pd.isna(b.high_score) or score <= b.high_score):
                    counts[(scale, b.level, b.level_rank)] = counts.get((scale, b.level, b.level_rank), 0) + 1
                    break
    got = intake.corrected_severity_distribution(spark, sf001)
    assert got.columns == ["scale", "level", "level_rank", "n"]
    assert {(r.scale, r.level, r.level_rank): r.n for r in got.collect()} == counts


def test_export_tables_are_stored_together(spark, odd):
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/exports-{uuid.uuid4().hex[:8]}"
    lines = tables.export_lines(spark, odd)
    write_export_ingest(lines, folder)
    expected = ingest_export_lines(lines)
    for name, want in {"export_submissions": expected.parsed, "export_rejected_lines": expected.rejected,
                       "export_file_counts": expected.file_counts}.items():
        got = spark.read.parquet(f"{folder}/{name}")
        assert got.dtypes == want.dtypes
        ok, why = rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns)
        assert ok and got.count(), f"{name}: {why}"
