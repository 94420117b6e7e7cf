"""Free-text and code cleaning.

``normalize_text`` is the one Python helper in the library: Unicode NFKC and
full case folding have no Spark SQL built-in, so they run in an Arrow-batched
pandas UDF (whole columns per call, never row-at-a-time pickling).  White
space is collapsed in the same pass with Python's Unicode notion of white
space, which Java regular expressions do not share.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _normalize_udf():
    # Built inside a function so the worker receives the code itself and does
    # not need this package installed.
    @F.pandas_udf(StringType())
    def normalize_batch(values: pd.Series) -> pd.Series:
        def one(s):
            out = " ".join(unicodedata.normalize("NFKC", s).casefold().split())
            return out or None

        return values.map(one, na_action="ignore")

    return normalize_batch


def normalize_text(col: Column) -> Column:
    """NFKC, case folded (``"Straße"`` -> ``"strasse"``), white space collapsed and trimmed."""
    return _normalize_udf()(col)


def normalize_country(col: Column) -> Column:
    """Two-letter country code trimmed and upper-cased; NULL, empty and ``NONE`` give NULL."""
    code = F.upper(F.trim(col))
    return F.when(code.isNotNull() & ~code.isin("", "NONE"), code)
