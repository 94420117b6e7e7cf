"""Data-quality and distribution queries equal their reference SQL in DuckDB."""

import pytest

from compare import check_against_sql
from moodgauge.plans import checks as C
from moodgauge.plans import checks_sql as S

PAIRS = {
    name: getattr(S, name.upper())
    for name in dir(C)
    if callable(getattr(C, name)) and isinstance(getattr(S, name.upper(), None), str)
}


def test_every_listed_check_has_sql():
    assert len(PAIRS) >= 16


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_check_matches_sql(spark, data_root, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    check_against_sql(getattr(C, name)(spark, folder), PAIRS[name], folder)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_invalid_values_agree_with_summary(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    per_column = {
        r.column_name: r.n for r in C.invalid_values(spark, folder).groupBy("column_name").count()
        .withColumnRenamed("count", "n").collect()
    }
    summary = {r.column_name: r.n_invalid for r in C.response_validation_summary(spark, folder).collect()}
    assert {k: v for k, v in summary.items() if v} == per_column
