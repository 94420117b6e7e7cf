"""How much of a score categorical factors explain, alone and together, from one small matrix per score.

A least-squares fit on indicators of categories needs only sums over pairs of indicators.  Spark adds
these up over respondents counted per combination of categories.  One factor may have very many categories
(ages as typed): it gets no indicators, its group means are taken out of all sums instead, which is the
same fit.  So only sums over the other factors' few labels reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTRIBUTIONS = "scale string, factor string, n bigint, r2_alone double, r2_unique double, r2_all double"


def pair_sums(respondents: DataFrame, labelled: tuple[str, ...], many: str) -> DataFrame:
    """``scale``, terms ``a`` and ``b``, the sum of their product and the part of it that group means of ``many`` give.

    Terms are ``factor=label``, ``=1`` for the constant and ``=score``.
    """
    cells = respondents.groupBy("scale", many, *labelled).agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"), F.sum(F.col("score") * F.col("score")).alias("squares"))
    # ``power`` is the power of the score in a term, so it tells which sum a product of two terms takes.
    terms = F.array(F.struct(F.lit("=1").alias("a"), F.lit(0).alias("power")), F.struct(F.lit("=score").alias("a"), F.lit(1).alias("power")), *[
        F.struct(F.concat(F.lit(f"{f}="), f).alias("a"), F.lit(0).alias("power")) for f in labelled])
    one = cells.select("scale", many, "n", "total", "squares", terms.alias("terms"), F.inline(terms))
    two = one.select("scale", "a", "power", "n", "total", "squares", F.inline("terms").alias("b", "other"))
    product = F.get(F.array("n", "total", "squares"), F.col("power") + F.col("other"))
    whole = two.groupBy("scale", "a", "b").agg(F.sum(product).cast("double").alias("whole"))

    groups = one.groupBy("scale", many, "a").agg(F.sum(F.when(F.col("power") == 1, F.col("total")).otherwise(F.col("n"))).alias("x"))
    size = groups.where("a = '=1'").select("scale", many, F.col("x").alias("size"))
    other = groups.select("scale", many, F.col("a").alias("b"), F.col("x").alias("y"))
    between = groups.join(size, ["scale", many]).join(other, ["scale", many]).groupBy("scale", "a", "b").agg(
        F.sum(F.col("x") / F.col("size") * F.col("y")).alias("between"))
    # Two labels that no respondent has together can still meet in a group, so neither side has all pairs.
    return whole.join(between, ["scale", "a", "b"], "full").na.fill(0.0, ["whole", "between"])


def unexplained(sums: np.ndarray, score: int, terms: list[int]) -> float:
    """What is left of the score's sum of squares after a fit on ``terms``, all centred."""
    if not terms:
        return float(sums[score, score])
    size = np.sqrt(np.diag(sums)[terms])
    own, with_score = sums[np.ix_(terms, terms)] / np.outer(size, size), sums[terms, score] / size
    return float(sums[score, score] - with_score @ np.linalg.pinv(own, rcond=1e-10, hermitian=True) @ with_score)


def factor_contributions(respondents: DataFrame, labelled: tuple[str, ...], many: str) -> DataFrame:
    """One row per scale and factor: the share of the score's variance that it explains alone, that only it
    explains, and that all explain together; NULL where scores have no spread.

    ``respondents`` has ``scale``, ``score``, the ``labelled`` factors as text and the factor ``many``, none NULL.
    """
    by_scale: dict[str, list] = {}
    for row in pair_sums(respondents, labelled, many).collect():
        by_scale.setdefault(row["scale"], []).append(row)
    result = []
    for scale, rows in sorted(by_scale.items()):
        names = sorted({r["a"] for r in rows})
        at = {name: i for i, name in enumerate(names)}
        whole, between = np.zeros((2, len(names), len(names)))
        for r in rows:
            whole[at[r["a"]], at[r["b"]]], between[at[r["a"]], at[r["b"]]] = r["whole"], r["between"]
        one, score = at["=1"], at["=score"]
        n = whole[one, one]
        centred, within = whole - np.outer(whole[one], whole[one]) / n, whole - between
        spread = centred[score, score]

        def r2(factors: set[str]) -> float:
            sums = within if many in factors else centred
            terms = [i for name, i in at.items() if name.split("=")[0] in factors and sums[i, i] > 1e-9 * whole[i, i]]
            return min(max(1 - unexplained(sums, score, terms) / float(spread), 0.0), 1.0)

        factors = {*labelled, many}
        for factor in (*labelled, many):
            shares = (None, None, None)
            if spread > 0.25:  # scores are whole numbers, so any spread is at least 0.5
                every = r2(factors)
                shares = (min(r2({factor}), every), max(every - r2(factors - {factor}), 0.0), every)
            result.append((scale, factor, int(n), *shares))
    return respondents.sparkSession.createDataFrame(result, CONTRIBUTIONS)
