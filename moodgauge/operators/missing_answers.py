"""Expected scale scores of respondents who left items unanswered.

The answers are taken as jointly normal.  Their means and covariances are those under which all given answers, also those of
incomplete respondents, are most likely (expectation maximisation).  Respondents who answered everything are summed
once; each step then goes over the stored incomplete ones alone.  The driver handles matrices of the instrument's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.operators.moments import gram_matrices
from moodgauge.operators.respondents import RESPONSE_KEY, one_per_response
from moodgauge.session import scratch_folder
from moodgauge.spec import Instrument

#: The fit ends when no mean or covariance moves by more than this, or after so many steps.
SETTLED, STEPS = 1e-9, 500
#: Share of the largest eigenvalue below which a direction counts as one without any spread.
FLAT = 1e-10


def _by_gaps(x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The missing columns of ``x`` and the rows that lack just these, for each such set."""
    patterns, which = np.unique(np.isnan(x), axis=0, return_inverse=True)
    order = np.argsort(which, kind="stable")
    yield from zip(patterns, np.split(order, np.cumsum(np.bincount(which, minlength=len(patterns)))[:-1]))


def _regression(cov: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Weights that predict the missing columns from the given ones."""
    return np.linalg.pinv(cov[np.ix_(~gaps, ~gaps)], FLAT, hermitian=True) @ cov[np.ix_(~gaps, gaps)]


def _expected_products(columns: list[str], mean: np.ndarray, cov: np.ndarray):
    """Sums over incomplete rows of what the products of ``[1, answers]`` are expected to be."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(columns) + 1, len(columns) + 1))
        for batch in batches:
            x = batch[columns].to_numpy("float64", na_value=np.nan)
            x = x[np.isnan(x).any(axis=1) & ~np.isnan(x).all(axis=1)]
            for gaps, rows in _by_gaps(x):
                weights = _regression(cov, gaps)
                x[np.ix_(rows, gaps)] = mean[gaps] + (x[np.ix_(rows, ~gaps)] - mean[~gaps]) @ weights
                unsure = np.flatnonzero(gaps) + 1
                total[np.ix_(unsure, unsure)] += len(rows) * (cov[np.ix_(gaps, gaps)] - cov[np.ix_(gaps, ~gaps)] @ weights)
            z = np.hstack([np.ones((len(x), 1)), x])
            total += z.T @ z
        i, j = np.triu_indices(len(total))
        yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})

    return run


def _moments(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = products[0, 1:] / products[0, 0]
    return mean, products[1:, 1:] / products[0, 0] - np.outer(mean, mean)


def fit_answers(incomplete: DataFrame, complete: np.ndarray, columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Most likely means and covariances of ``columns``; ``complete`` has the products summed over the complete rows."""
    mean, cov = _moments(complete)
    for _ in range(STEPS):
        products = complete.copy()
        parts = incomplete.select(*columns).mapInPandas(_expected_products(columns, mean, cov), "i int, j int, value double")
        for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():
            products[i, j] += value
            products[j, i] = products[i, j]
        before, (mean, cov) = (mean, cov), _moments(products)
        if max(np.abs(mean - before[0]).max(), np.abs(cov - before[1]).max()) <= SETTLED:
            break
    return mean, cov


def _scores(instrument: Instrument, columns: list[str], mean: np.ndarray, cov: np.ndarray, complete: np.ndarray):
    scales = {s: [i.column for i in instrument.scale_items(s)] for s in instrument.scales}
    in_scale = {s: np.isin(columns, items) for s, items in scales.items()}
    spread = np.linalg.eigvalsh(complete)
    flat = spread[0] <= FLAT * spread[-1]

    def determined(given: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Whether each row combines rows of complete respondents, as far as its given answers go."""
        if not flat:
            return np.ones(len(x), bool)
        used = np.concatenate(([True], given))
        values, directions = np.linalg.eigh(complete[np.ix_(used, used)])
        unseen = directions[:, values <= FLAT * values[-1]]
        return (np.abs(np.hstack([np.ones((len(x), 1)), x]) @ unseen) < 1e-4).all(axis=1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[columns].to_numpy("float64", na_value=np.nan)
            expected = {s: np.full(len(x), np.nan) for s in scales}
            for gaps, rows in _by_gaps(x):
                given = x[np.ix_(rows, ~gaps)]
                weights, known = _regression(cov, gaps), determined(~gaps, given)
                for s, inside in in_scale.items():
                    if inside.sum() == len(scales[s]):
                        # One weight per given answer, so that equal answers get equal scores whatever rows are beside them.
                        each = inside[~gaps] + weights[:, inside[gaps]].sum(axis=1)
                        base = mean[inside & gaps].sum() - (mean[~gaps] * weights[:, inside[gaps]].sum(axis=1)).sum()
                        expected[s][rows] = np.where(known, (given * each).sum(axis=1) + base, np.nan)
            for s, items in scales.items():
                missing = batch[items].isna().sum(axis=1)
                found = pd.DataFrame({RESPONSE_KEY: batch[RESPONSE_KEY], "scale": s, "n_missing": missing, "expected_score": expected[s]})
                yield found[missing > 0]

    return run


def scores_with_missing_items(responses: DataFrame, instrument: Instrument) -> DataFrame:
    """``response_id``, ``scale``, ``n_missing`` and ``expected_score`` for every scale that a respondent didn't fully answer.

    The expected score is the sum of the given answers and of what the others are expected to be, given all answers on any
    scale; it is neither rounded nor kept within the answers' range.  It is NULL where the answers don't determine it: if nobody answered
    one of the scale's items, if nobody answered all the others, or if the given answers
    lie outside of all that complete respondents, being few or alike, can predict from.
    """
    spark, items = responses.sparkSession, list(instrument.item_columns)
    people = one_per_response(responses.select(RESPONSE_KEY, *items))
    answered = responses.select(*[F.count(c).alias(c) for c in items]).first()
    columns = [c for c in items if answered[c]]
    path = scratch_folder(spark, "incomplete-answers")
    any_missing = F.array_contains(F.array(*[F.col(c).isNull() for c in items]), True)
    people.where(any_missing).write.parquet(path)
    incomplete = spark.read.schema(people.schema).parquet(path)
    complete = gram_matrices(people, {"all": columns})["all"] if columns else np.zeros((1, 1))
    schema = f"{RESPONSE_KEY} bigint, scale string, n_missing int, expected_score double"
    if not complete[0, 0]:
        counts = [F.struct(F.lit(s).alias("scale"), sum(F.col(i.column).isNull().cast("int") for i in instrument.scale_items(s)).alias("n_missing"))
                  for s in instrument.scales]
        none = incomplete.select(RESPONSE_KEY, F.inline(F.array(*counts))).where("n_missing > 0")
        return none.withColumn("expected_score", F.lit(None).cast("double"))
    mean, cov = fit_answers(incomplete, complete, columns)
    scored = incomplete.mapInPandas(_scores(instrument, columns, mean, cov, complete), schema)
    return scored.withColumn("expected_score", F.nanvl("expected_score", F.lit(None).cast("double")))
