"""Report laws: known traps on made-up respondents, output order, totals, shares and plans."""

import re
import tempfile

import pandas as pd
import pytest

from compare import rows_equal
from moodgauge.plans import reports as R

# The seventeen result tables of the analysis.
REPORTS = [
    "scored_respondents", "labelled_respondents", "severity_distribution", "severe_share_by_scale",
    "anxiety_by_orientation", "severe_anxiety_by_orientation", "anxiety_by_gender", "anxiety_by_education",
    "anxiety_by_marital_status", "severe_anxiety_by_age", "depression_by_gender", "depression_by_religion",
    "severe_depression_by_religion", "depression_by_marital_status", "stress_by_education",
    "stress_by_religion", "severe_stress_by_religion",
]
INSTRUMENT_TABLES = ("instrument_items", "severity_bands", "codebook_entries")


def _answers(score, n=14):
    out, rest = [1] * n, score - n
    for i in range(n):
        add = min(3, rest)
        out[i] += add
        rest -= add
    assert rest == 0
    return out


def _folder_with(spark, src, responses_df):
    """A new folder holding the instrument tables of ``src`` and the given responses."""
    out = tempfile.mkdtemp(prefix="tables-")
    for t in INSTRUMENT_TABLES:
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{out}/{t}.parquet")
    responses_df.write.parquet(f"{out}/responses.parquet")
    return out


@pytest.fixture(scope="module")
def made_up(spark, sf001):
    # Made-up respondents, each built to hit one known trap of the analysis.
    items = pd.read_parquet(f"{sf001}/instrument_items.parquet")
    scale_items = {s: list(g.sort_values("item_no").column_name) for s, g in items.groupby("scale")}
    people = []  # (depression, anxiety, stress, orientation, religion, age)
    people.append((24, 14, 40, 1, 1, 30))           # stress 40 and depression 24: the band quirks
    people.append((30, None, 14, 1, 1, 30))         # an unanswered anxiety item
    people += [(14, 30, 14, 2, 1, 40)] * 19         # 19 + 19 severe of 51: rounding twice gives 74
    people += [(14, 40, 14, 2, 1, 40)] * 19
    people += [(14, 14, 14, 2, 1, 40)] * 13
    people += [(14, 14, 14, 3, 1, 50)] * 5          # a group with no severe anxiety at all
    people += [(42, 40, 14, 1, 5, 20)]              # 1 of 32: 3.12 half-even, 3.13 half-up
    people += [(14, 14, 14, 1, 5, 20)] * 31
    people += [(14, 14, 14, 1, 1, None)] * 3        # unknown age
    rows = []
    for rid, (dep, anx, stress, orientation, religion, age) in enumerate(people, start=1):
        answers = {}
        for scale, score in (("depression", dep), ("anxiety", anx), ("stress", stress)):
            values = _answers(score) if score is not None else [None] + _answers(14)[1:]
            answers.update(zip(scale_items[scale], values))
        rows.append((rid, 1, 2, religion, orientation, 1, age, *[answers[f"q{i}a"] for i in range(1, 43)]))
    schema = "response_id bigint, gender int, education int, religion int, orientation int, married int, age int, " + (
        ", ".join(f"q{i}a int" for i in range(1, 43))
    )
    return _folder_with(spark, sf001, spark.createDataFrame(rows, schema))


def _label(folder, dim, code):
    book = pd.read_parquet(f"{folder}/codebook_entries.parquet")
    return book[(book.dimension == dim) & (book.code == code)].label.iloc[0]


def test_band_quirks_and_presets(spark, made_up):
    r1 = {r.response_id: r for r in R.labelled_respondents(spark, made_up).collect()}[1]
    assert (r1.stress_rank, r1.stress_level) == (5, "Extremely severe")
    assert (r1.depression_rank, r1.depression_level) == (1, "Normal")
    cross = {tuple(r)[:3]: r.n for r in R.band_preset_disagreements(spark, made_up).collect()}
    assert cross[("stress", 5, 4)] == 1 and cross[("depression", 1, 2)] == 1


def test_unanswered_item_leaves_only_that_scale_out(spark, made_up):
    totals = {}
    for r in R.severity_distribution(spark, made_up).collect():
        totals[r.scale] = totals.get(r.scale, 0) + r.n
    assert totals == {"depression": 93, "anxiety": 92, "stress": 93}
    r2 = {r.response_id: r for r in R.labelled_respondents(spark, made_up).collect()}[2]
    assert r2.anxiety_level is None and r2.depression_rank == 3


def test_prevalence_rounds_twice_and_drops_groups_without_severe(spark, made_up):
    prev = {r.orientation: r.pct for r in R.severe_anxiety_by_orientation(spark, made_up).collect()}
    bisexual, homosexual = _label(made_up, "orientation", 2), _label(made_up, "orientation", 3)
    assert prev[bisexual] == 74.0
    assert homosexual not in prev
    profile = {
        (r.scale, r.dimension, r.value): (r.n_severe, r.pct) for r in R.prevalence_profile(spark, made_up).collect()
    }
    assert profile[("anxiety", "orientation", homosexual)] == (0, 0.0)


def test_age_report_rounds_half_up_and_skips_unknown_age(spark, made_up):
    rows = R.severe_anxiety_by_age(spark, made_up).collect()
    assert all(r.age is not None for r in rows)
    assert [(r.level, r.pct) for r in rows if r.age == 20] == [("Extremely severe", 3.13)]
    shares = R.depression_by_religion(spark, made_up).collect()
    religion = _label(made_up, "religion", 5)
    assert [(r.n, r.total, r.pct) for r in shares if r.religion == religion and r.level_rank == 5] == [(1, 32, 3.12)]


def _non_decreasing(keys):
    return all(a <= b for a, b in zip(keys, keys[1:]))


def test_reports_come_out_in_order(spark, sf001):
    assert _non_decreasing([r.level_rank for r in R.severity_distribution(spark, sf001).collect()])
    assert _non_decreasing([r.level_rank for r in R.anxiety_by_gender(spark, sf001).collect()])
    edu = R.anxiety_by_education(spark, sf001).collect()
    assert _non_decreasing([(r.level_rank, r.education_rank) for r in edu])
    assert _non_decreasing([r.pct for r in R.severe_anxiety_by_orientation(spark, sf001).collect()])
    assert _non_decreasing([r.age for r in R.severe_anxiety_by_age(spark, sf001).collect()])


@pytest.mark.parametrize("name", ["anxiety_by_orientation", "depression_by_religion", "stress_by_religion"])
def test_shares_add_up(spark, sf001, name):
    df = getattr(R, name)(spark, sf001).toPandas()
    dim = df.columns[0]
    for _, g in df.groupby(dim):
        assert g.n.sum() == g.total.iloc[0]
        assert abs(g.pct.sum() - 100) <= 0.005 * len(g) + 1e-9


def test_repartitioning_changes_nothing(spark, sf001):
    shuffled = spark.read.parquet(f"{sf001}/responses.parquet").repartition(13)
    folder = _folder_with(spark, sf001, shuffled)
    for name in ("severity_distribution", "depression_by_religion", "severe_anxiety_by_age", "prevalence_profile"):
        a = getattr(R, name)(spark, sf001)
        b = getattr(R, name)(spark, folder)
        ok, why = rows_equal([tuple(r) for r in b.collect()], [tuple(r) for r in a.collect()], a.columns)
        assert ok, (name, why)


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_scans_once_without_python(spark, sf001, name):
    plan = getattr(R, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas|PythonUDF", plan)
