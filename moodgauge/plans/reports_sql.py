"""Reference SQL (DuckDB dialect) for the severity reports, used as an independent check.

The statements read the survey tables registered as views under their own
names (``responses``, ``instrument_items``, ``severity_bands``,
``codebook_entries``, ``collectors``).  They score answers by un-pivoting the
item columns and joining ``instrument_items``, and band scores by joining
``severity_bands`` - deliberately a different route from the Spark code,
which compiles the instrument into expressions.  Shares are rounded with
integer arithmetic so both engines round the exact fraction.
"""

from __future__ import annotations


def half_even(a: str, b: str) -> str:
    """Integer ``a / b`` rounded half to even (non-negative integers)."""
    return (
        f"(({a}) // ({b}) + CASE WHEN 2 * (({a}) % ({b})) > ({b}) "
        f"OR (2 * (({a}) % ({b})) = ({b}) AND (({a}) // ({b})) % 2 = 1) THEN 1 ELSE 0 END)"
    )


def half_up(a: str, b: str) -> str:
    return f"((2 * ({a}) + ({b})) // (2 * ({b})))"


def pct2(n: str, total: str, rounding=half_even) -> str:
    """``100 * n / total`` rounded at two decimals, as a double."""
    return f"CAST({rounding(f'CAST({n} AS BIGINT) * 10000', f'CAST({total} AS BIGINT)')} AS DOUBLE) / 100"


def respondent_levels(preset: str = "compat", source: str = "responses", prelude: str = "") -> str:
    """CTEs: ``r`` one row per response, ``lv`` (response, scale, score, level), ``dm`` known groups.

    ``source`` names the table of submissions; ``prelude`` holds CTEs defining it, if any.
    """
    return f"""
WITH {prelude}r AS (
    SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at) = 1
),
ans AS (
    SELECT * FROM (SELECT response_id, COLUMNS('^q[0-9]+a$') FROM r)
    UNPIVOT INCLUDE NULLS (answer FOR column_name IN (COLUMNS('^q[0-9]+a$')))
),
sc AS (
    SELECT a.response_id, i.scale,
           CAST(CASE WHEN count(a.answer) = count(*) THEN sum(a.answer) END AS INTEGER) AS score
    FROM ans a JOIN instrument_items i ON i.column_name = a.column_name
    GROUP BY a.response_id, i.scale
),
lv AS (
    SELECT s.response_id, s.scale, s.score, CAST(b.level_rank AS INTEGER) AS level_rank, b.level
    FROM sc s LEFT JOIN (SELECT DISTINCT * FROM severity_bands) b
      ON b.preset = '{preset}' AND b.scale = s.scale
     AND s.score >= coalesce(b.low_score, s.score) AND s.score <= coalesce(b.high_score, s.score)
    QUALIFY row_number() OVER (PARTITION BY s.response_id, s.scale
                               ORDER BY b.low_score DESC NULLS LAST, b.high_score ASC NULLS LAST) = 1
),
cb AS (SELECT DISTINCT dimension, code, label, label_rank FROM codebook_entries),
dm AS (
    SELECT x.response_id, x.dimension, cb.label AS value, CAST(cb.label_rank AS INTEGER) AS label_rank
    FROM (
        SELECT response_id, 'gender' AS dimension, gender AS code FROM r
        UNION ALL SELECT response_id, 'religion', religion FROM r
        UNION ALL SELECT response_id, 'orientation', orientation FROM r
        UNION ALL SELECT response_id, 'married', married FROM r
        UNION ALL SELECT response_id, 'education', education FROM r
    ) x JOIN cb ON cb.dimension = x.dimension AND cb.code = x.code
)"""


def _cells(scale: str, dim: str) -> str:
    return f"""
, cells AS (
    SELECT dm.value AS {dim}, dm.label_rank AS {dim}_rank, lv.level, lv.level_rank,
           CAST(count(*) AS BIGINT) AS n
    FROM lv JOIN dm USING (response_id)
    WHERE lv.scale = '{scale}' AND dm.dimension = '{dim}' AND lv.level_rank IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT *, CAST(sum(n) OVER (PARTITION BY {dim}) AS BIGINT) AS total FROM cells
)"""


def counts_sql(scale: str, dim: str, ranked: bool = False) -> str:
    extra = f", {dim}_rank AS {dim}_rank" if ranked else ""
    return respondent_levels() + _cells(scale, dim) + f"""
SELECT {dim}, level, level_rank{extra}, n FROM cells ORDER BY level_rank, {dim}_rank"""


def shares_sql(scale: str, dim: str) -> str:
    return respondent_levels() + _cells(scale, dim) + f"""
SELECT {dim}, level, level_rank, n, total, {pct2('n', 'total')} AS pct
FROM shares ORDER BY level_rank, {dim}_rank"""


def prevalence_sql(scale: str, dim: str) -> str:
    h = half_even("n * 10000", "total")
    return respondent_levels() + _cells(scale, dim) + f"""
SELECT {dim}, CAST({half_even('sum(h)', '100')} AS DOUBLE) AS pct
FROM (SELECT *, {h} AS h FROM shares WHERE level_rank >= 4)
GROUP BY {dim}, {dim}_rank ORDER BY pct, {dim}_rank"""


SEVERITY_DISTRIBUTION = respondent_levels() + """
SELECT scale, level, level_rank, CAST(count(*) AS BIGINT) AS n
FROM lv WHERE level_rank IS NOT NULL GROUP BY ALL ORDER BY level_rank"""

PUBLISHED_SEVERITY_DISTRIBUTION = respondent_levels("published") + """
SELECT scale, level, level_rank, CAST(count(*) AS BIGINT) AS n
FROM lv WHERE level_rank IS NOT NULL GROUP BY ALL ORDER BY level_rank"""

SEVERE_SHARE_BY_SCALE = respondent_levels() + f"""
SELECT scale, CAST({half_even('100 * sev', 'tot')} AS DOUBLE) AS pct
FROM (
    SELECT scale, count(*) FILTER (WHERE level_rank >= 4) AS sev, count(level_rank) AS tot
    FROM lv GROUP BY scale
) WHERE sev >= 1"""

ANXIETY_BY_ORIENTATION = shares_sql("anxiety", "orientation")
SEVERE_ANXIETY_BY_ORIENTATION = prevalence_sql("anxiety", "orientation")
ANXIETY_BY_GENDER = counts_sql("anxiety", "gender")
ANXIETY_BY_EDUCATION = counts_sql("anxiety", "education", ranked=True)
ANXIETY_BY_MARITAL_STATUS = counts_sql("anxiety", "married")
DEPRESSION_BY_GENDER = counts_sql("depression", "gender")
DEPRESSION_BY_RELIGION = shares_sql("depression", "religion")
SEVERE_DEPRESSION_BY_RELIGION = prevalence_sql("depression", "religion")
DEPRESSION_BY_MARITAL_STATUS = counts_sql("depression", "married")
STRESS_BY_EDUCATION = counts_sql("stress", "education", ranked=True)
STRESS_BY_RELIGION = shares_sql("stress", "religion")
SEVERE_STRESS_BY_RELIGION = prevalence_sql("stress", "religion")

SEVERE_ANXIETY_BY_AGE = respondent_levels() + f"""
SELECT level, age, {pct2('n', 'total', half_up)} AS pct
FROM (
    SELECT lv.level, lv.level_rank, r.age, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY r.age) AS total
    FROM lv JOIN r USING (response_id)
    WHERE lv.scale = 'anxiety' AND lv.level_rank IS NOT NULL AND r.age IS NOT NULL
    GROUP BY lv.level, lv.level_rank, r.age
) WHERE total >= 2 AND level_rank >= 4 ORDER BY age, level_rank"""

SEVERITY_LEVEL_RANKS = """
SELECT DISTINCT CAST(level_rank AS INTEGER) AS level_rank, level
FROM severity_bands WHERE preset = 'compat' ORDER BY level_rank"""

EDUCATION_RANKS = """
SELECT DISTINCT CAST(label_rank AS INTEGER) AS education_rank, label AS education
FROM codebook_entries WHERE dimension = 'education' ORDER BY education_rank"""

SCORED_RESPONDENTS = respondent_levels() + """
SELECT r.response_id, d.score AS depression, a.score AS anxiety, s.score AS stress,
       r.gender, r.age, r.religion, r.orientation, r.married, r.education
FROM r
JOIN sc d ON d.response_id = r.response_id AND d.scale = 'depression'
JOIN sc a ON a.response_id = r.response_id AND a.scale = 'anxiety'
JOIN sc s ON s.response_id = r.response_id AND s.scale = 'stress'"""


def _label(dim: str) -> str:
    return f"(SELECT label FROM cb WHERE cb.dimension = '{dim}' AND cb.code = r.{dim})"


LABELLED_RESPONDENTS = respondent_levels() + f"""
SELECT r.response_id,
       d.score AS depression, d.level_rank AS depression_rank, d.level AS depression_level,
       a.score AS anxiety, a.level_rank AS anxiety_rank, a.level AS anxiety_level,
       s.score AS stress, s.level_rank AS stress_rank, s.level AS stress_level,
       {_label('gender')} AS gender, {_label('religion')} AS religion,
       {_label('orientation')} AS orientation, {_label('married')} AS married,
       {_label('education')} AS education, r.age
FROM r
JOIN lv d ON d.response_id = r.response_id AND d.scale = 'depression'
JOIN lv a ON a.response_id = r.response_id AND a.scale = 'anxiety'
JOIN lv s ON s.response_id = r.response_id AND s.scale = 'stress'"""

_DIM_CELLS = """
, cells AS (
    SELECT lv.scale, dm.dimension, dm.value, lv.level, lv.level_rank, CAST(count(*) AS BIGINT) AS n
    FROM lv JOIN dm USING (response_id) WHERE lv.level_rank IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT *, CAST(sum(n) OVER (PARTITION BY scale, dimension, value) AS BIGINT) AS total FROM cells
),
profile AS (
    SELECT scale, dimension, value,
           CAST(sum(n) FILTER (WHERE level_rank >= 4) AS BIGINT) AS n_sev, CAST(sum(n) AS BIGINT) AS total
    FROM cells GROUP BY ALL
)"""

LEVEL_COUNTS_BY_DIMENSION = respondent_levels() + _DIM_CELLS + """
SELECT scale, dimension, value, level, level_rank, n FROM cells"""

LEVEL_SHARES_BY_DIMENSION = respondent_levels() + _DIM_CELLS + f"""
SELECT scale, dimension, value, level, level_rank, n, total, {pct2('n', 'total')} AS pct FROM shares"""

GROUP_PREVALENCE_BY_DIMENSION = respondent_levels() + _DIM_CELLS + f"""
SELECT scale, dimension, value, CAST({half_even('sum(h)', '100')} AS DOUBLE) AS pct
FROM (SELECT *, {half_even('n * 10000', 'total')} AS h FROM shares WHERE level_rank >= 4)
GROUP BY scale, dimension, value"""

PREVALENCE_PROFILE = respondent_levels() + _DIM_CELLS + f"""
SELECT scale, dimension, value, coalesce(n_sev, 0) AS n_severe, total,
       {pct2('coalesce(n_sev, 0)', 'total')} AS pct
FROM profile"""

PREVALENCE_GAPS = respondent_levels() + _DIM_CELLS + """
, p AS (SELECT scale, dimension, value, 100.0::DOUBLE * coalesce(n_sev, 0) / total AS pct FROM profile)
SELECT a.scale, a.dimension, a.value AS value_a, b.value AS value_b,
       a.pct AS pct_a, b.pct AS pct_b, a.pct - b.pct AS gap
FROM p a JOIN p b ON a.scale = b.scale AND a.dimension = b.dimension AND a.value <> b.value"""

EXTREME_GROUPS = respondent_levels() + _DIM_CELLS + """
, p AS (SELECT scale, dimension, value, coalesce(n_sev, 0) AS n_severe, total FROM profile WHERE total >= 2)
SELECT a.scale, a.dimension, 'most' AS extreme, a.value, a.n_severe, a.total,
       100.0::DOUBLE * a.n_severe / a.total AS pct
FROM p a WHERE NOT EXISTS (
    SELECT 1 FROM p b WHERE b.scale = a.scale AND b.dimension = a.dimension
      AND CAST(b.n_severe AS HUGEINT) * a.total > CAST(a.n_severe AS HUGEINT) * b.total)
UNION ALL
SELECT a.scale, a.dimension, 'least', a.value, a.n_severe, a.total,
       100.0::DOUBLE * a.n_severe / a.total
FROM p a WHERE NOT EXISTS (
    SELECT 1 FROM p b WHERE b.scale = a.scale AND b.dimension = a.dimension
      AND CAST(b.n_severe AS HUGEINT) * a.total < CAST(a.n_severe AS HUGEINT) * b.total)"""


def _severe_by(key_sql: str, key_name: str, join: str = "", where: str = "TRUE",
               min_total: int = 1, rounding=half_even, key_first: bool = False) -> str:
    cols = f"{key_name}, scale" if key_first else f"scale, {key_name}"
    return respondent_levels() + f"""
, k AS (
    SELECT lv.scale, {key_sql} AS {key_name},
           CAST(count(*) FILTER (WHERE lv.level_rank >= 4) AS BIGINT) AS n_severe,
           CAST(count(lv.level_rank) AS BIGINT) AS total
    FROM lv JOIN r USING (response_id) {join}
    WHERE {where}
    GROUP BY ALL
)
SELECT {cols}, n_severe, total, {pct2('n_severe', 'total', rounding)} AS pct
FROM k WHERE total >= {min_total}"""


SEVERITY_BY_COUNTRY = _severe_by(
    "upper(trim(r.country))", "country",
    where="r.country IS NOT NULL AND upper(trim(r.country)) NOT IN ('', 'NONE')",
)

PREVALENCE_BY_CHANNEL = _severe_by(
    "c.channel", "channel", join="JOIN collectors c ON c.collector_id = r.collector_id"
)

MONTHLY_PREVALENCE_TREND = _severe_by(
    "CAST(date_trunc('month', r.submitted_at AT TIME ZONE 'UTC') AS DATE)", "month", key_first=True
)

SEVERE_SHARE_BY_AGE_ALL_SCALES = _severe_by(
    "r.age", "age", where="r.age IS NOT NULL", min_total=2, rounding=half_up
)

PREVALENCE_BY_GENDER_AND_EDUCATION = respondent_levels() + f"""
, k AS (
    SELECT lv.scale, g.value AS gender, e.value AS education,
           CAST(count(*) FILTER (WHERE lv.level_rank >= 4) AS BIGINT) AS n_severe,
           CAST(count(lv.level_rank) AS BIGINT) AS total
    FROM lv
    JOIN dm g ON g.response_id = lv.response_id AND g.dimension = 'gender'
    JOIN dm e ON e.response_id = lv.response_id AND e.dimension = 'education'
    GROUP BY ALL
)
SELECT scale, gender, education, n_severe, total, {pct2('n_severe', 'total')} AS pct
FROM k WHERE total >= 1"""

COMORBIDITY_PATTERNS = respondent_levels() + f"""
, w AS (
    SELECT response_id,
           max(level_rank) FILTER (WHERE scale = 'depression') AS d,
           max(level_rank) FILTER (WHERE scale = 'anxiety') AS a,
           max(level_rank) FILTER (WHERE scale = 'stress') AS s
    FROM lv GROUP BY response_id
),
c AS (
    SELECT d >= 4 AS depression_severe, a >= 4 AS anxiety_severe, s >= 4 AS stress_severe,
           CAST(count(*) AS BIGINT) AS n
    FROM w WHERE d IS NOT NULL AND a IS NOT NULL AND s IS NOT NULL GROUP BY ALL
)
SELECT depression_severe, anxiety_severe, stress_severe, n,
       {pct2('n', '(SELECT sum(n) FROM c)')} AS pct
FROM c"""

BAND_PRESET_DISAGREEMENTS = respondent_levels() + """
, pub AS (
    SELECT s.response_id, s.scale, CAST(b.level_rank AS INTEGER) AS published_rank
    FROM sc s JOIN (SELECT DISTINCT * FROM severity_bands) b
      ON b.preset = 'published' AND b.scale = s.scale
     AND s.score >= coalesce(b.low_score, s.score) AND s.score <= coalesce(b.high_score, s.score)
    QUALIFY row_number() OVER (PARTITION BY s.response_id, s.scale
                               ORDER BY b.low_score DESC NULLS LAST, b.high_score ASC NULLS LAST) = 1
)
SELECT lv.scale, lv.level_rank AS compat_rank, pub.published_rank, CAST(count(*) AS BIGINT) AS n
FROM lv JOIN pub USING (response_id, scale)
WHERE lv.level_rank IS NOT NULL
GROUP BY ALL"""
