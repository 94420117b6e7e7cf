"""Reference SQL (DuckDB dialect) for the data-quality and distribution queries.

Independent restatements over the tables registered under their own names;
tests compare each query with its statement.  Queries whose result is a
model fit, a sketch or a sample are checked differently (brute force,
bounds) and have no statement here.
"""

from __future__ import annotations

from moodgauge.plans.reports_sql import half_even, respondent_levels

_R = "WITH r AS (SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1)"

_ITEMS = ", ".join(f"q{i}a" for i in range(1, 43))

DUPLICATE_SUBMISSIONS = """
SELECT response_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT responses) AS BIGINT) AS versions
FROM responses GROUP BY response_id HAVING count(*) > 1"""

STRAIGHTLINED_RESPONSES = _R + f"""
SELECT response_id, q1a AS answer FROM r
WHERE least({_ITEMS}) = greatest({_ITEMS})
  AND {' AND '.join(f'q{i}a IS NOT NULL' for i in range(1, 43))}"""

FAST_RESPONSES = _R + """
, m AS (
    SELECT response_id, testelapse,
           list_sort(list_filter(elapsed_ms, lambda x: x IS NOT NULL)) AS v
    FROM r WHERE elapsed_ms IS NOT NULL
)
SELECT response_id,
       CASE WHEN len(v) % 2 = 1 THEN CAST(v[(len(v) + 1) // 2] AS DOUBLE)
            ELSE (CAST(v[len(v) // 2] AS DOUBLE) + v[len(v) // 2 + 1]) / 2 END AS median_ms,
       testelapse
FROM m WHERE len(v) > 0 AND
       (CASE WHEN len(v) % 2 = 1 THEN CAST(v[(len(v) + 1) // 2] AS DOUBLE)
             ELSE (CAST(v[len(v) // 2] AS DOUBLE) + v[len(v) // 2 + 1]) / 2 END) < 1000"""

COLLECTOR_QUALITY = f"""
WITH per_resp AS (
    SELECT collector_id, response_id, count(*) AS rows,
           max(CASE WHEN {' OR '.join(f'q{i}a IS NULL' for i in range(1, 43))} THEN 1 ELSE 0 END) AS incomplete,
           max(CASE WHEN {' AND '.join(f'q{i}a IS NOT NULL' for i in range(1, 43))}
                     AND least({_ITEMS}) = greatest({_ITEMS}) THEN 1 ELSE 0 END) AS straight
    FROM responses GROUP BY collector_id, response_id
)
SELECT p.collector_id, c.collector_name, c.channel,
       CAST(sum(rows) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_responses,
       CAST(sum(rows) - count(*) AS BIGINT) AS n_repeats,
       CAST(sum(incomplete) AS BIGINT) AS n_incomplete, CAST(sum(straight) AS BIGINT) AS n_straightlined
FROM per_resp p LEFT JOIN collectors c ON c.collector_id = p.collector_id
GROUP BY p.collector_id, c.collector_name, c.channel"""

ORPHAN_COLLECTOR_REFS = """
SELECT collector_id, CAST(count(DISTINCT response_id) AS BIGINT) AS n_responses,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM responses
WHERE collector_id IS NOT NULL AND collector_id NOT IN (SELECT collector_id FROM collectors WHERE collector_id IS NOT NULL)
GROUP BY collector_id"""

LATE_ARRIVALS = _R + """
SELECT CAST(date_trunc('month', submitted_at AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_responses,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(submitted_at) > 86400000000) AS BIGINT) AS n_late,
       max((epoch_us(received_at) - epoch_us(submitted_at)) / 86400000000.0) AS max_delay_days
FROM r GROUP BY 1"""


def _validation_rows() -> str:
    parts = []
    for i in range(1, 43):
        parts.append(
            f"SELECT 'q{i}a' AS column_name, {i} AS ord, count(*) FILTER (WHERE q{i}a IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE q{i}a IS NOT NULL AND q{i}a NOT BETWEEN "
            f"(SELECT answer_min FROM instrument_items WHERE item_no = {i}) AND "
            f"(SELECT answer_max FROM instrument_items WHERE item_no = {i})) AS n_invalid FROM r"
        )
    for k, d in enumerate(["gender", "religion", "orientation", "married", "education"]):
        parts.append(
            f"SELECT '{d}', {43 + k}, count(*) FILTER (WHERE {d} IS NULL), "
            f"count(*) FILTER (WHERE {d} IS NOT NULL AND {d} <> 0 AND {d} NOT IN "
            f"(SELECT code FROM codebook_entries WHERE dimension = '{d}')) FROM r"
        )
    return "\nUNION ALL ".join(parts)


RESPONSE_VALIDATION_SUMMARY = _R + f"""
, v AS ({_validation_rows()})
SELECT column_name, (SELECT CAST(count(*) AS BIGINT) FROM r) AS n_rows,
       CAST(n_null AS BIGINT) AS n_null, CAST(n_invalid AS BIGINT) AS n_invalid
FROM v"""

ITEM_ANSWER_DISTRIBUTION = _R + f"""
, a AS (
    SELECT * FROM (SELECT response_id, COLUMNS('^q[0-9]+a$') FROM r)
    UNPIVOT INCLUDE NULLS (answer FOR column_name IN (COLUMNS('^q[0-9]+a$')))
)
SELECT i.item_no, a.answer, CAST(count(*) AS BIGINT) AS n
FROM a JOIN instrument_items i ON i.column_name = a.column_name
GROUP BY i.item_no, a.answer"""

ITEM_RESPONSE_TIMES = _R + """
, t AS (
    SELECT CAST(u.pos AS INTEGER) AS item_no, u.ms
    FROM r, unnest(elapsed_ms) WITH ORDINALITY AS u(ms, pos)
    WHERE u.ms IS NOT NULL
)
SELECT item_no, CAST(count(*) AS BIGINT) AS n, CAST(median(ms) AS DOUBLE) AS median_ms,
       avg(ms) AS mean_ms
FROM t GROUP BY item_no"""

SCORE_HISTOGRAM = respondent_levels() + """
SELECT scale, score, CAST(count(*) AS BIGINT) AS n FROM sc WHERE score IS NOT NULL GROUP BY scale, score"""

SCORE_NORMS = respondent_levels() + """
, h AS (SELECT scale, score, CAST(count(*) AS BIGINT) AS n FROM sc WHERE score IS NOT NULL GROUP BY scale, score)
SELECT scale, score, n,
       CAST(coalesce(sum(n) OVER (PARTITION BY scale ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS n_below,
       (coalesce(sum(n) OVER (PARTITION BY scale ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + n / 2.0)
           * 100.0 / sum(n) OVER (PARTITION BY scale) AS percentile
FROM h"""

RESPONDENT_PERCENTILES = respondent_levels() + """
, h AS (SELECT scale, score, count(*) AS n FROM sc WHERE score IS NOT NULL GROUP BY scale, score),
nrm AS (
    SELECT scale, score,
           CAST((coalesce(sum(n) OVER (PARTITION BY scale ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + n / 2.0)
           * 100.0 / sum(n) OVER (PARTITION BY scale) AS DOUBLE) AS pct
    FROM h
),
p AS (SELECT sc.response_id, sc.scale, nrm.pct FROM sc LEFT JOIN nrm USING (scale, score))
SELECT r.response_id,
       max(pct) FILTER (WHERE scale = 'depression') AS depression_percentile,
       max(pct) FILTER (WHERE scale = 'anxiety') AS anxiety_percentile,
       max(pct) FILTER (WHERE scale = 'stress') AS stress_percentile
FROM r JOIN p USING (response_id) GROUP BY r.response_id"""

SCORE_SUMMARY_BY_GROUP = respondent_levels() + """
SELECT sc.scale, dm.dimension, dm.value, CAST(count(*) AS BIGINT) AS n,
       avg(sc.score) AS mean_score, stddev_samp(sc.score) AS sd_score,
       min(sc.score) AS min_score, max(sc.score) AS max_score
FROM sc JOIN dm USING (response_id) WHERE sc.score IS NOT NULL
GROUP BY sc.scale, dm.dimension, dm.value"""

SCALE_CORRELATIONS = respondent_levels() + """
, w AS (
    SELECT response_id,
           max(score) FILTER (WHERE scale = 'depression') AS depression,
           max(score) FILTER (WHERE scale = 'anxiety') AS anxiety,
           max(score) FILTER (WHERE scale = 'stress') AS stress
    FROM sc GROUP BY response_id
)
SELECT 'depression' AS scale_a, 'anxiety' AS scale_b,
       CAST(count(*) FILTER (WHERE depression IS NOT NULL AND anxiety IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_samp(depression) FILTER (WHERE anxiety IS NOT NULL) > 0
             AND var_samp(anxiety) FILTER (WHERE depression IS NOT NULL) > 0
            THEN corr(depression, anxiety) END AS r FROM w
UNION ALL
SELECT 'depression', 'stress',
       CAST(count(*) FILTER (WHERE depression IS NOT NULL AND stress IS NOT NULL) AS BIGINT),
       CASE WHEN var_samp(depression) FILTER (WHERE stress IS NOT NULL) > 0
             AND var_samp(stress) FILTER (WHERE depression IS NOT NULL) > 0
            THEN corr(depression, stress) END FROM w
UNION ALL
SELECT 'anxiety', 'stress',
       CAST(count(*) FILTER (WHERE anxiety IS NOT NULL AND stress IS NOT NULL) AS BIGINT),
       CASE WHEN var_samp(anxiety) FILTER (WHERE stress IS NOT NULL) > 0
             AND var_samp(stress) FILTER (WHERE anxiety IS NOT NULL) > 0
            THEN corr(anxiety, stress) END FROM w"""

_SCALE_ITEMS = respondent_levels() + """
, complete AS (SELECT response_id, scale FROM sc WHERE score IS NOT NULL),
ia AS (
    SELECT a.response_id, i.scale, i.item_no, a.answer, s.score
    FROM ans a JOIN instrument_items i ON i.column_name = a.column_name
    JOIN sc s ON s.response_id = a.response_id AND s.scale = i.scale
    WHERE s.score IS NOT NULL
)"""

CRONBACH_ALPHA = _SCALE_ITEMS + """
, iv AS (SELECT scale, item_no, var_samp(answer) AS v FROM ia GROUP BY scale, item_no),
tv AS (SELECT scale, CAST(count(*) AS BIGINT) AS n, var_samp(score) AS vt FROM sc WHERE score IS NOT NULL GROUP BY scale),
k AS (SELECT scale, count(*) AS k, sum(v) AS sv FROM iv GROUP BY scale)
SELECT tv.scale, tv.n,
       CASE WHEN tv.n >= 2 AND tv.vt > 0 THEN k.k / (k.k - 1.0) * (1 - k.sv / tv.vt) END AS alpha
FROM tv JOIN k USING (scale)"""

ITEM_TOTAL_CORRELATIONS = _SCALE_ITEMS + """
SELECT item_no, scale, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_samp(answer) > 0 AND var_samp(score - answer) > 0 THEN corr(answer, score - answer) END AS r
FROM ia GROUP BY item_no, scale"""
