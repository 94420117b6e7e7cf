"""Psychometric models, sketches and text counts against brute-force versions in numpy and Python.

These queries have no exact SQL form: each is checked against an independent
computation on the same Parquet tables (read with pandas, copies dropped), or
against the error bounds and laws its result must satisfy.
"""

import itertools
import math
import unicodedata

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from moodgauge.plans import checks as C

FOLDERS = ["sf0.01", "odd"]


def _tables(folder):
    resp = pd.read_parquet(f"{folder}/responses.parquet").drop_duplicates("response_id")
    items = pd.read_parquet(f"{folder}/instrument_items.parquet").sort_values("item_no")
    bands = pd.read_parquet(f"{folder}/severity_bands.parquet")
    codebook = pd.read_parquet(f"{folder}/codebook_entries.parquet").drop_duplicates(["dimension", "code"])
    return resp, items, bands, codebook


def _scores(resp, items):
    out = {}
    for scale, grp in items.groupby("scale"):
        out[scale] = resp[list(grp.column_name)].sum(axis=1, skipna=False, min_count=len(grp))
    return pd.DataFrame(out, index=resp.index)


def _compat_rank(score, bands, scale):
    rows = bands[(bands.preset == "compat") & (bands.scale == scale)]
    for r in rows.itertuples():
        lo_ok = pd.isna(r.low_score) or score >= r.low_score
        hi_ok = pd.isna(r.high_score) or score <= r.high_score
        if lo_ok and hi_ok:
            return r.level_rank
    return None


def _normalize(text):
    if text is None:
        return None
    t = " ".join(unicodedata.normalize("NFKC", text).casefold().split())
    return t or None


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_principal_components_match_numpy(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    resp, items, _, _ = _tables(folder)
    x = resp[list(items.column_name)].dropna().to_numpy(dtype=float)
    vals, vecs = np.linalg.eigh(np.corrcoef(x, rowvar=False))
    order = np.argsort(vals)[::-1][:3]
    got = C.item_principal_components(spark, folder).toPandas()
    for c, idx in enumerate(order, start=1):
        load = vecs[:, idx] * math.sqrt(vals[idx])
        load = -load if load.sum() < 0 else load
        part = got[got.component == c].sort_values("item_no")
        assert list(part.item_no) == list(items.item_no)
        assert np.allclose(part.eigenvalue, vals[idx], rtol=1e-9)
        assert np.allclose(part.loading, load, atol=1e-8)
        assert math.isclose((part.loading ** 2).sum(), vals[idx], rel_tol=1e-9)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_factor_loadings_keep_communalities(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = C.item_factor_loadings(spark, folder).toPandas()
    assert sorted(got.factor.unique()) == [1, 2, 3]
    per_item = got.groupby("item_no").agg(ss=("loading", lambda v: float((v ** 2).sum())), h2=("communality", "first"))
    assert len(per_item) == 42
    # An orthogonal rotation keeps each item's communality.
    assert np.allclose(per_item.ss, per_item.h2, atol=1e-8)
    assert ((per_item.h2 >= 0) & (per_item.h2 <= 1)).all()


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_odds_model_solves_likelihood_equations(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    resp, items, bands, codebook = _tables(folder)
    dep = _scores(resp, items)["depression"]
    rank = dep.map(lambda s: None if pd.isna(s) else _compat_rank(s, bands, "depression"))
    dims = ["gender", "orientation", "married", "education"]
    keep = rank.notna()
    labels = {}
    for d in dims:
        book = codebook[codebook.dimension == d]
        labels[d] = resp[d].map(dict(zip(book.code, book.label)))
        keep &= labels[d].notna()
    y = (rank[keep] >= 4).astype(float).to_numpy()
    cols, names = [np.ones(keep.sum())], ["intercept"]
    for d in dims:
        book = codebook[codebook.dimension == d].sort_values("label_rank")
        seen = set(labels[d][keep])
        for lab in book.label.iloc[1:]:
            if lab in seen:
                cols.append((labels[d][keep] == lab).astype(float).to_numpy())
                names.append(f"{d}={lab}")
    x = np.column_stack(cols)
    got = C.severe_depression_odds_model(spark, folder).toPandas().set_index("term")
    assert sorted(got.index) == sorted(names)
    beta = got.loc[names, "coefficient"].to_numpy()
    p = 1.0 / (1.0 + np.exp(-(x @ beta)))
    # At the maximum-likelihood estimate the score equations X'(y - p) = 0 hold.
    assert np.max(np.abs(x.T @ (y - p))) < 1e-4 * len(y)
    assert np.allclose(got.odds_ratio, np.exp(got.coefficient))
    # Newton's method from zero reaches the same estimate.
    b = np.zeros(x.shape[1])
    for _ in range(50):
        q = 1.0 / (1.0 + np.exp(-(x @ b)))
        b = b + np.linalg.solve(x.T @ (x * (q * (1 - q))[:, None]), x.T @ (y - q))
    assert np.allclose(beta, b, atol=1e-4)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_major_text_counts_match_python(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    resp, _, _, _ = _tables(folder)
    expected = pd.Series([_normalize(m) for m in resp.major if m is not None]).dropna().value_counts()
    got = {r.major: r.n for r in C.major_text_counts(spark, folder).collect()}
    assert got == expected.to_dict()


def test_major_normalization_laws(spark):
    from pyspark.sql import functions as F

    from moodgauge.functions.text import normalize_text

    # Made-up spellings of one field of study.
    forms = ["Psychology", " PSYCHOLOGY\t", "ｐｓｙｃｈｏｌｏｇｙ", "psychology  ", "Psy­chology"]
    accents = ["café studies", "café studies", "CAFÉ   Studies"]
    df = spark.createDataFrame([(f,) for f in forms + accents + ["   ", None]], "m string")
    out = [r.n for r in df.select(normalize_text(F.col("m")).alias("n")).collect()]
    assert out[:4] == ["psychology"] * 4
    assert len(set(out[5:8])) == 1 and out[5] == "café studies"
    assert out[8] is None and out[9] is None


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_top_majors_within_bounds(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    resp, _, _, _ = _tables(folder)
    exact = pd.Series([_normalize(m) for m in resp.major if m is not None]).dropna().value_counts()
    m = int(exact.sum())
    got = {r.major: r.n_approx for r in C.approx_top_majors(spark, folder).collect()}
    assert len(got) <= 20
    for major, n in got.items():
        assert abs(n - exact.get(major, 0)) <= 0.01 * m
    twentieth = exact.iloc[min(19, len(exact) - 1)]
    for major, n in exact.items():
        if n > twentieth + 0.02 * m:
            assert major in got


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_distinct_by_country_within_bounds(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    resp, _, _, _ = _tables(folder)
    country = resp.country.dropna().str.strip().str.upper()
    exact = country[(country != "") & (country != "NONE")].value_counts()
    got = {r.country: r.n_approx for r in C.approx_distinct_respondents_by_country(spark, folder).collect()}
    assert set(got) == set(exact.index)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    lo = np.searchsorted(sorted_values, value, side="left")
    hi = np.searchsorted(sorted_values, value, side="right") - 1
    if lo > hi:
        return False
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_score_quantiles_within_rank_bounds(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    resp, items, _, _ = _tables(folder)
    scores = _scores(resp, items)
    got = {r.scale: r for r in C.approx_score_quantiles(spark, folder).collect()}
    assert set(got) == set(scores.columns)
    for scale in scores.columns:
        values = np.sort(scores[scale].dropna().to_numpy())
        row = got[scale]
        assert row.n == len(values)
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert _rank_ok(values, v, q), (scale, q, v)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_item_time_quantiles_within_rank_bounds(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    resp, _, _, _ = _tables(folder)
    per_item = {}
    for lst in resp.elapsed_ms:
        if lst is None:
            continue
        for i, v in enumerate(lst, start=1):
            if v is not None:
                per_item.setdefault(i, []).append(v)
    got = {r.item_no: r for r in C.approx_item_time_quantiles(spark, folder).collect()}
    assert set(got) == set(per_item)
    for i, values in per_item.items():
        values = np.sort(np.array(values))
        row = got[i]
        assert row.n == len(values)
        assert _rank_ok(values, row.p50_ms, 0.5) and _rank_ok(values, row.p90_ms, 0.9)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_sampled_prevalence_within_bound(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    resp, items, bands, _ = _tables(folder)
    scores = _scores(resp, items)
    got = {r.scale: r for r in C.sampled_prevalence_estimate(spark, folder).collect()}
    for scale in scores.columns:
        ranks = scores[scale].dropna().map(lambda s: _compat_rank(s, bands, scale)).dropna()
        p = 100.0 * float((ranks >= 4).mean())
        row = got[scale]
        half = 1.96 * math.sqrt(row.pct_est * (100 - row.pct_est) / row.m)
        assert math.isclose(row.ci_low, row.pct_est - half, abs_tol=1e-9)
        assert math.isclose(row.ci_high, row.pct_est + half, abs_tol=1e-9)
        assert abs(row.pct_est - p) <= 4 * math.sqrt(p * (100 - p) / row.m) + 1e-9
        n = len(ranks)
        assert abs(row.m - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 1


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_clusters_cover_complete_respondents(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    resp, items, _, _ = _tables(folder)
    complete = resp[list(items.column_name)].dropna()
    got = C.answer_profile_cluster_summary(spark, folder).toPandas()
    assert got.n.sum() == len(complete)
    assert all(len(c) == 42 for c in got.centroid)
    scores = _scores(resp.loc[complete.index], items)
    for scale in scores.columns:
        pooled = float((got[f"mean_{scale}"] * got.n).sum() / got.n.sum())
        assert math.isclose(pooled, float(scores[scale].mean()), rel_tol=1e-9)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_rasch_difficulties_are_centred(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = C.rasch_item_difficulty(spark, folder).toPandas()
    assert len(got) == 42
    for _, grp in got.groupby("scale"):
        assert abs(grp.difficulty.mean()) < 1e-6
        assert np.isfinite(grp.difficulty).all()


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_short_forms_correlate_highest(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    resp, items, _, _ = _tables(folder)
    got = C.short_form_items(spark, folder).toPandas()
    assert len(got) == 21
    for scale, grp in items.groupby("scale"):
        x = resp[list(grp.column_name)].dropna().to_numpy(dtype=float)
        sets = list(itertools.combinations(range(14), 7))
        chosen = np.zeros((14, len(sets)))
        for j, s in enumerate(sets):
            chosen[list(s), j] = 1
        cov = np.cov(x.T)
        r = cov.sum(axis=0) @ chosen / np.sqrt((chosen * (cov @ chosen)).sum(axis=0) * cov.sum())
        own = got[got.scale == scale].sort_values("item_no")
        assert list(own.item_no) == [int(grp.item_no.iloc[j]) for j in sets[int(np.argmax(r))]]
        picked = x[:, list(sets[int(np.argmax(r))])].sum(axis=1)
        assert np.allclose(own.correlation, np.corrcoef(picked, x.sum(axis=1))[0, 1]) and set(own.n) == {len(x)}


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_misfit_follows_the_item_model(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    resp, items, _, _ = _tables(folder)
    model = C.rasch_item_difficulty(spark, folder).toPandas().set_index("item_no")
    got = {(r.response_id, r.scale): r for r in C.improbable_answer_patterns(spark, folder).collect()}
    expected_rows = 0
    for scale, grp in items.groupby("scale"):
        x = resp.set_index("response_id")[list(grp.column_name)].dropna()
        x = x[((x >= 1) & (x <= 4)).all(axis=1)] - 1
        x = x[(x.sum(axis=1) > 0) & (x.sum(axis=1) < 42)]
        expected_rows += len(x)
        steps = model.loc[grp.item_no, ["threshold_1", "threshold_2", "threshold_3"]].to_numpy()

        def chances(a):
            weights = [[math.exp(c * a - sum(t[:c])) for c in range(4)] for t in steps]
            return [[w / sum(row) for w in row] for row in weights]

        for rid, answers in x.iloc[:: max(1, len(x) // 40)].iterrows():
            low, high = -30.0, 30.0
            for _ in range(80):
                a = (low + high) / 2
                low, high = (a, high) if sum(c * p for row in chances(a) for c, p in enumerate(row)) < answers.sum() else (low, a)
            misfit = 0.0
            for v, row in zip(answers, chances(a)):
                e = sum(c * p for c, p in enumerate(row))
                misfit += (v - e) ** 2 / sum(p * (c - e) ** 2 for c, p in enumerate(row)) / 14
            assert got[rid, scale].score == answers.sum() + 14 and math.isclose(got[rid, scale].misfit, misfit, rel_tol=1e-6)
    assert len(got) == expected_rows
