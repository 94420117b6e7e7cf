"""Cross-product (Gram) matrices of numeric column sets, summed over all rows by Spark.

The 42 x 42 item correlation matrix behind the principal components and the
factor model derives from the count, sums and cross-products of the answer
columns: 903 products per row, which numpy's matrix product does far faster
than as separate SQL aggregates.  Each task
multiplies its Arrow batch with numpy (``[1, x] ^T [1, x]`` over the rows
where every column of the set is present) and emits the upper triangle as
rows; one ``groupBy`` sums them.  What leaves the executors is
``k*(k+1)/2`` numbers per set and task - bounded by the instrument, not by
the number of respondents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _partition_gram(column_sets: dict[str, list[str]]):
    # Defined inside a function so executors receive the code by value.
    def gram(batches):
        import numpy as np
        import pandas as pd

        acc = {name: None for name in column_sets}
        for pdf in batches:
            for name, cols in column_sets.items():
                x = pdf[cols].to_numpy(dtype="float64", na_value=np.nan)
                x = x[~np.isnan(x).any(axis=1)]
                z = np.hstack([np.ones((x.shape[0], 1)), x])
                g = z.T @ z
                acc[name] = g if acc[name] is None else acc[name] + g
        rows = []
        for name, g in acc.items():
            if g is None:
                continue
            iu, ju = np.triu_indices(g.shape[0])
            rows.append(pd.DataFrame({"set": name, "i": iu.astype("int32"), "j": ju.astype("int32"), "value": g[iu, ju]}))
        if rows:
            yield pd.concat(rows, ignore_index=True)

    return gram


def gram_matrices(df: DataFrame, column_sets: dict[str, list[str]]) -> dict[str, np.ndarray]:
    """``{set: G}`` with ``G = [1, x]^T [1, x]`` summed over rows complete on that set.

    ``G[0, 0]`` is the row count, ``G[0, 1:]`` the column sums and
    ``G[1:, 1:]`` the cross-products.
    """
    needed = sorted({c for cols in column_sets.values() for c in cols})
    parts = df.select(*[F.col(c).cast("double") for c in needed]).mapInPandas(
        _partition_gram(column_sets), "set string, i int, j int, value double"
    )
    sums = parts.groupBy("set", "i", "j").agg(F.sum("value").alias("value")).collect()
    out: dict[str, np.ndarray] = {}
    for name, cols in column_sets.items():
        out[name] = np.zeros((len(cols) + 1, len(cols) + 1))
    for r in sums:
        g = out[r["set"]]
        g[r["i"], r["j"]] = g[r["j"], r["i"]] = r["value"]
    return out


def covariance(g: np.ndarray) -> tuple[np.ndarray, int]:
    """Sample covariance matrix and row count from a Gram matrix."""
    n = g[0, 0]
    s = g[0, 1:]
    if n < 2:
        return np.full((len(s), len(s)), np.nan), int(n)
    return (g[1:, 1:] - np.outer(s, s) / n) / (n - 1), int(n)


def correlation(cov: np.ndarray) -> np.ndarray:
    sd = np.sqrt(np.diag(cov))
    with np.errstate(divide="ignore", invalid="ignore"):
        return cov / np.outer(sd, sd)
