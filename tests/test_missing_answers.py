"""Expected scores of incomplete respondents against plain numpy."""

import numpy as np
import pandas as pd
import pytest

from moodgauge.operators.missing_answers import scores_with_missing_items
from moodgauge.plans import checks
from moodgauge.spec import dass42

INSTRUMENT = dass42()
ITEMS = list(INSTRUMENT.item_columns)


def log_likelihood(x, mean, cov):
    total = 0.0
    for row in x:
        given = ~np.isnan(row)
        if given.any():
            off, part = row[given] - mean[given], cov[np.ix_(given, given)]
            total -= (np.linalg.slogdet(part)[1] + off @ np.linalg.solve(part, off)) / 2
    return total


def most_likely(x):
    """Expectation maximisation, one respondent at a time."""
    full = x[~np.isnan(x).any(axis=1)]
    mean, cov = full.mean(axis=0), np.cov(full.T, bias=True)
    rows = [r for r in x if np.isnan(r).any() and not np.isnan(r).all()]
    for _ in range(60):
        filled, unsure = [], np.zeros_like(cov)
        for row in rows:
            m = np.isnan(row)
            w = np.linalg.solve(cov[~m][:, ~m], cov[~m][:, m])
            guess = row.copy()
            guess[m] = mean[m] + (row[~m] - mean[~m]) @ w
            filled.append(guess)
            unsure[np.ix_(m, m)] += cov[m][:, m] - cov[m][:, ~m] @ w
        every = np.vstack([full, *filled])
        before, mean = mean, every.mean(axis=0)
        cov = np.cov(every.T, bias=True) + unsure / len(every)
        if np.abs(mean - before).max() < 1e-11:
            break
    return mean, cov


def made_up(spark, x):
    rows = [(n, *[None if np.isnan(v) else int(v) for v in row]) for n, row in enumerate(x)]
    return spark.createDataFrame(rows, "response_id bigint, " + ", ".join(f"{c} int" for c in ITEMS))


def test_given_tables_match_a_plain_fit(spark, sf001):
    people = pd.read_parquet(f"{sf001}/responses.parquet").drop_duplicates("response_id").set_index("response_id")
    x = people[ITEMS].to_numpy("float64", na_value=np.nan)
    mean, cov = most_likely(x)
    best = log_likelihood(x, mean, cov)
    rng = np.random.default_rng(5)
    for _ in range(4):  # any other means and covariances nearby are less likely
        shift, change = rng.normal(0, 1e-3, 42), rng.normal(0, 1e-3, (42, 42))
        assert log_likelihood(x, mean + shift, cov) < best and log_likelihood(x, mean, cov + change + change.T) < best
    want = {}
    for key, row in zip(people.index, x):
        m = np.isnan(row)
        if m.any():
            guess = row.copy()
            guess[m] = mean[m] + (row[~m] - mean[~m]) @ np.linalg.solve(cov[~m][:, ~m], cov[~m][:, m])
            for scale in INSTRUMENT.scales:
                inside = np.isin(ITEMS, [i.column for i in INSTRUMENT.scale_items(scale)])
                if (inside & m).any():
                    want[key, scale] = ((inside & m).sum(), guess[inside].sum())
    got = {(r.response_id, r.scale): (r.n_missing, r.expected_score) for r in checks.scores_with_missing_items(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == n and abs(got[k][1] - score) < 1e-5 for k, (n, score) in want.items())


def test_one_item_left_out_is_predicted_by_least_squares(spark):
    # Made-up answers: only the first item is ever missing, so the most likely prediction is the complete respondents' regression.
    rng = np.random.default_rng(3)
    x = np.clip(rng.integers(1, 4, (300, 1)) + rng.integers(-1, 2, (300, 42)), 1, 4).astype(float)
    x[:40, 0] = np.nan
    x[1] = x[0]
    design = np.hstack([np.ones((300, 1)), x[:, 1:]])
    weights = np.linalg.lstsq(design[40:], x[40:, 0])[0]
    scale = next(i.scale for i in INSTRUMENT.items if i.column == ITEMS[0])
    others = [ITEMS.index(i.column) for i in INSTRUMENT.scale_items(scale) if i.column != ITEMS[0]]
    got = {r.response_id: r for r in scores_with_missing_items(made_up(spark, x), INSTRUMENT).collect()}
    assert sorted(got) == list(range(40)) and got[0].expected_score == got[1].expected_score
    for n, row in got.items():
        assert (row.scale, row.n_missing) == (scale, 1)
        assert abs(row.expected_score - x[n, others].sum() - design[n] @ weights) < 1e-6


@pytest.mark.parametrize("case", ["nobody answered an item", "nobody is complete", "few alike", "empty"])
def test_scores_that_the_answers_leave_open(spark, case):
    # Made-up answers: everybody answers 2 throughout, but for what each case changes.
    x = np.full((6, 42), 2.0)
    if case == "nobody answered an item":
        x[:, 0] = np.nan
        x[0, 1:] = np.nan
    elif case == "nobody is complete":
        x[np.arange(6), np.arange(6)] = np.nan
    elif case == "few alike":
        x[:3, 0] = np.nan
        x[0, 1] = 4  # no complete respondent tells what follows from a 4
        x[1] = np.nan
    df = made_up(spark, x)
    got = {(r.response_id, r.scale): r for r in scores_with_missing_items(df.limit(0) if case == "empty" else df, INSTRUMENT).collect()}
    first = next(i.scale for i in INSTRUMENT.items if i.column == ITEMS[0])
    if case == "empty":
        assert not got
    elif case == "few alike":
        assert got[0, first].expected_score is None
        second = next(i.scale for i in INSTRUMENT.items if i.column == ITEMS[1])  # the 4 raises this item's mean to 2.4
        for s in INSTRUMENT.scales:
            assert abs(got[1, s].expected_score - (28.4 if s == second else 28)) < 1e-6 and got[1, s].n_missing == 14
        assert abs(got[2, first].expected_score - 28) < 1e-6
    elif case == "nobody is complete":
        assert len(got) == 6 and all(r.expected_score is None for r in got.values())
    else:
        assert len(got) == 8 and all((r.expected_score is None) == (s == first) for (_, s), r in got.items())
