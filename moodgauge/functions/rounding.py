"""Percentages rounded on the exact fraction.

``100 * n / total`` as a double can sit a hair off a rounding tie, so shares
are rounded with integer arithmetic on ``n`` and ``total`` (Spark's ``div``
and ``%`` on longs) and only the final value is a double.  ``half_even``
gives 3.12 for 1 of 32, ``half_up`` gives 3.13.

These helpers take column *names* because they are emitted as SQL
expressions; the columns must be non-negative integers with ``total > 0``
(other rows give NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return f"`{name}`"


def rounded_div_sql(num_sql: str, den_sql: str, mode: str = "half_even") -> str:
    """SQL for ``num / den`` rounded to an integer (both non-negative longs)."""
    a, b = f"CAST(({num_sql}) AS BIGINT)", f"CAST(({den_sql}) AS BIGINT)"
    if mode == "half_up":
        return f"(({a}) * 2 + ({b})) div (({b}) * 2)"
    if mode != "half_even":
        raise ValueError(f"unknown rounding mode {mode!r}")
    q, r = f"(({a}) div ({b}))", f"(({a}) % ({b}))"
    return (
        f"({q} + CASE WHEN 2 * {r} > ({b}) OR (2 * {r} = ({b}) AND {q} % 2 = 1) "
        f"THEN 1 ELSE 0 END)"
    )


def percent_sql(n: str, total: str, digits: int = 2, mode: str = "half_even") -> str:
    scale = 10**digits
    num = f"{_q(n)} * {100 * scale}"
    body = rounded_div_sql(num, _q(total), mode)
    return f"CASE WHEN {_q(total)} > 0 THEN CAST({body} AS DOUBLE) / {scale}.0 END"


def percent(n: str, total: str, digits: int = 2, mode: str = "half_even") -> Column:
    """``100 * n / total`` rounded at ``digits`` decimals on the exact fraction."""
    return F.expr(percent_sql(n, total, digits, mode))


def hundredths(n: str, total: str) -> Column:
    """``100 * n / total`` in hundredths of a percent, rounded half to even (a long)."""
    return F.expr(
        f"CASE WHEN {_q(total)} > 0 THEN {rounded_div_sql(f'{_q(n)} * 10000', _q(total))} END"
    )


def hundredths_to_whole_percent(h: str) -> Column:
    """A sum of hundredths rounded half to even to a whole percent, as a double."""
    return F.expr(f"CAST({rounded_div_sql(_q(h), '100')} AS DOUBLE)")
