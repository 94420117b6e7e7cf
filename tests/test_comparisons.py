"""Comparisons between groups equal their reference SQL, and biases cancel within a scale."""

import numpy as np
import pytest
from compare import check_against_sql

from moodgauge.operators import explained
from moodgauge.plans import comparisons, comparisons_sql, reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["age_adjusted_prevalence", "item_bias_by_group", "most_affected_subgroups"])
def test_comparison_matches_sql(spark, data_root, name, folder):
    folder = f"{data_root}/{folder}"
    check_against_sql(getattr(comparisons, name)(spark, folder), getattr(comparisons_sql, name.upper()), folder)


def test_biases_of_a_scale_cancel(spark, sf0001):
    sums = comparisons.item_bias_by_group(spark, sf0001).groupBy("scale", "dimension", "value").agg({"bias": "sum"})
    assert all(abs(row[3]) < 1e-9 for row in sums.collect())


def test_factor_contributions_equal_plain_least_squares(spark, sf0001):
    found = {(r.scale, r.factor): r for r in comparisons.factor_contributions(spark, sf0001).collect()}
    people = reports.labelled_respondents(spark, sf0001).toPandas()
    factors = ["gender", "religion", "orientation", "married", "education", "age"]
    people = people.dropna(subset=factors)

    def r2(rows, scale, used):
        x = np.column_stack([np.ones(len(rows)), *[(rows[f] == v).astype(float) for f in used for v in rows[f].unique()]])
        y = rows[scale].to_numpy(float)
        return 1 - ((y - x @ np.linalg.lstsq(x, y)[0]) ** 2).sum() / ((y - y.mean()) ** 2).sum()

    assert len(found) == 18
    for (scale, factor), row in found.items():
        rows = people.dropna(subset=[scale])
        every = r2(rows, scale, factors)
        expected = r2(rows, scale, [factor]), every - r2(rows, scale, [f for f in factors if f != factor]), every
        assert row.n == len(rows) and np.allclose((row.r2_alone, row.r2_unique, row.r2_all), expected, atol=1e-9)


def test_factor_contributions_without_spread_or_rows(spark):
    people = spark.createDataFrame([("stress", 20, "a", 30), ("stress", 20, "b", 31)], "scale string, score int, gender string, age int")
    assert {tuple(r) for r in explained.factor_contributions(people, ("gender",), "age").collect()} == {
        ("stress", "gender", 2, None, None, None), ("stress", "age", 2, None, None, None)}
    assert explained.factor_contributions(people.limit(0), ("gender",), "age").isEmpty()
