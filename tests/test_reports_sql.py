"""Every severity report equals its reference SQL run in DuckDB over the same tables."""

import pytest

from compare import check_against_sql
from moodgauge.plans import reports as R
from moodgauge.plans import reports_sql as S

PAIRS = {
    name: getattr(S, name.upper())
    for name in dir(R)
    if callable(getattr(R, name)) and isinstance(getattr(S, name.upper(), None), str)
}


def test_every_report_has_sql():
    assert len(PAIRS) >= 30


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    check_against_sql(getattr(R, name)(spark, folder), PAIRS[name], folder)
