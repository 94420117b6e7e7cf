"""Reference SQL (DuckDB dialect) for the intake queries that SQL can state directly."""

from __future__ import annotations

from moodgauge.plans.reports_sql import respondent_levels

_ITEMS = ", ".join(f"q{i}a" for i in range(1, 43))

NEAR_DUPLICATE_GROUPS = f"""
WITH r AS (SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
k AS (
    SELECT response_id, collector_id, [{_ITEMS}] AS answers, epoch_us(submitted_at) AS ts
    FROM r
    WHERE collector_id IS NOT NULL AND {' AND '.join(f'q{i}a IS NOT NULL' for i in range(1, 43))}
),
g AS (
    SELECT *, sum(new_run) OVER (PARTITION BY collector_id, answers ORDER BY ts, response_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
    FROM (
        SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY collector_id, answers ORDER BY ts, response_id)
                            <= 600000000 THEN 0 ELSE 1 END AS new_run
        FROM k
    )
),
s AS (
    SELECT collector_id, answers, grp, min(response_id) AS group_id, CAST(count(*) AS BIGINT) AS group_size
    FROM g GROUP BY collector_id, answers, grp
)
SELECT g.response_id, s.group_id, s.group_size
FROM g JOIN s USING (collector_id, answers, grp)
WHERE s.group_size >= 2"""

ERASE_WITHDRAWN_RESPONSES = """
WITH w AS (
    SELECT response_id, min(changed_at) AS withdrawn_at
    FROM (SELECT DISTINCT change_id, response_id, changed_at FROM response_changes
          WHERE lower(trim(kind)) = 'withdrawal')
    GROUP BY response_id
)
SELECT w.response_id, w.withdrawn_at,
       CAST((SELECT count(*) FROM responses x WHERE x.response_id = w.response_id) AS BIGINT) AS rows_removed
FROM w"""


# Columns a correction may set: the 42 answers and the demographic columns of the questionnaire.
_CORRECTABLE = [f"q{i}a" for i in range(1, 43)] + [
    "education", "urban", "gender", "engnat", "age", "hand", "religion", "orientation", "race", "voted",
    "married", "familysize",
]


def _curated_ctes() -> str:
    """CTEs ending in ``curated``: distinct responses, withdrawn ids removed, latest corrections applied."""
    names = ", ".join(f"'{c}'" for c in _CORRECTABLE)
    pivots = ",\n           ".join(
        f"bool_or(f = '{c}') AS has_{c}, max(CASE WHEN f = '{c}' THEN new_value END) AS v_{c}" for c in _CORRECTABLE
    )
    replaced = ",\n        ".join(
        f"CASE WHEN p.has_{c} THEN CAST(p.v_{c} AS INTEGER) ELSE r0.{c} END AS {c}" for c in _CORRECTABLE
    )
    return f"""ch AS (SELECT DISTINCT * FROM response_changes),
wd AS (SELECT DISTINCT response_id FROM ch WHERE lower(trim(kind)) = 'withdrawal'),
cr AS (
    SELECT response_id, lower(trim(field)) AS f, new_value
    FROM ch
    WHERE lower(trim(kind)) = 'correction' AND lower(trim(field)) IN ({names})
    QUALIFY row_number() OVER (PARTITION BY response_id, lower(trim(field))
                               ORDER BY changed_at DESC, change_id DESC) = 1
),
p AS (
    SELECT response_id, count(*) AS n_applied,
           {pivots}
    FROM cr GROUP BY response_id
),
r0 AS (SELECT DISTINCT * FROM responses WHERE response_id NOT IN (SELECT response_id FROM wd)),
curated AS (
    SELECT r0.* REPLACE (
        {replaced}
    ), CAST(coalesce(p.n_applied, 0) AS INTEGER) AS corrections_applied
    FROM r0 LEFT JOIN p USING (response_id)
),
"""


CORRECTED_RESPONSES = "WITH " + _curated_ctes().rstrip().rstrip(",") + "\nSELECT * FROM curated"

CORRECTED_SEVERITY_DISTRIBUTION = respondent_levels(source="curated", prelude=_curated_ctes()) + """
SELECT scale, level, level_rank, CAST(count(*) AS BIGINT) AS n
FROM lv WHERE level_rank IS NOT NULL GROUP BY ALL ORDER BY level_rank"""


def _known_then_ctes() -> str:
    """``known``: every response as known at the end of each month, with the month's number in the last digits of its id."""
    items = [f"q{i}a" for i in range(1, 43)]
    pivots = ", ".join(f"bool_or(f = '{c}') AS has_{c}, max(CASE WHEN f = '{c}' THEN s.v END) AS v_{c}" for c in items)
    replaced = ", ".join(f"CASE WHEN p.has_{c} THEN CAST(p.v_{c} AS INTEGER) ELSE r0.{c} END AS {c}" for c in items)
    first, last = (f"(SELECT {x}(received_at AT TIME ZONE 'UTC') FROM responses)" for x in ("min", "max"))
    return f"""
month_ends AS (
    SELECT month, month + INTERVAL 1 MONTH AS until, row_number() OVER (ORDER BY month) AS i
    FROM (SELECT unnest(generate_series(date_trunc('month', {first}), date_trunc('month', greatest(
        {last}, (SELECT max(changed_at AT TIME ZONE 'UTC') FROM response_changes))), INTERVAL 1 MONTH)) AS month)
),
set_then AS (
    SELECT i, response_id, lower(trim(field)) AS f, max({{'t': changed_at, 'c': change_id, 'v': new_value}}) AS s
    FROM response_changes JOIN month_ends ON (changed_at AT TIME ZONE 'UTC') < until
    WHERE lower(trim(kind)) = 'correction' GROUP BY ALL
),
pivoted AS (SELECT i, response_id, {pivots} FROM set_then GROUP BY ALL),
known AS (
    SELECT r0.* REPLACE (r0.response_id * 1000 + e.i AS response_id, {replaced})
    FROM (SELECT DISTINCT ON (response_id) * FROM responses) r0
    JOIN month_ends e ON (r0.received_at AT TIME ZONE 'UTC') < e.until
    LEFT JOIN pivoted p ON p.response_id = r0.response_id AND p.i = e.i
    WHERE NOT EXISTS (SELECT 1 FROM response_changes w WHERE w.response_id = r0.response_id AND lower(trim(w.kind)) = 'withdrawal'
                      AND (w.changed_at AT TIME ZONE 'UTC') < e.until)
),
"""


SEVERITY_AS_KNOWN_THEN = respondent_levels(source="known", prelude=_known_then_ctes()) + """
SELECT CAST(month AS DATE) AS month, scale, level, level_rank, CAST(count(*) AS BIGINT) AS n
FROM lv JOIN month_ends ON i = response_id % 1000 WHERE level_rank IS NOT NULL GROUP BY ALL"""
