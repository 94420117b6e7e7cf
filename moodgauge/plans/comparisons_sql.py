"""Reference SQL (DuckDB dialect) for the comparisons between groups."""

from moodgauge.plans.reports_sql import respondent_levels

AGE_ADJUSTED_PREVALENCE = respondent_levels() + """
, aged AS (
    SELECT lv.response_id, lv.scale, r.age, CAST(lv.level_rank >= 4 AS INTEGER) AS severe
    FROM lv JOIN r USING (response_id) WHERE r.age IS NOT NULL AND lv.level_rank IS NOT NULL
),
compared AS (SELECT *, avg(severe) OVER (PARTITION BY scale, age) AS share FROM aged)
SELECT scale, dimension, value, CAST(sum(severe) AS BIGINT) AS n_severe, count(*) AS total, sum(share) AS expected,
       CASE WHEN sum(share) > 0 THEN sum(severe) / sum(share) END AS ratio
FROM compared JOIN dm USING (response_id) GROUP BY scale, dimension, value"""

ITEM_BIAS_BY_GROUP = respondent_levels() + """
, given AS (
    SELECT a.response_id, i.item_no, i.scale, sc.score, a.answer
    FROM ans a JOIN instrument_items i USING (column_name) JOIN sc ON sc.response_id = a.response_id AND sc.scale = i.scale
    WHERE sc.score IS NOT NULL
),
own AS (
    SELECT item_no, scale, dimension, value, score, count(*) AS n, sum(answer) AS s
    FROM given JOIN dm USING (response_id) GROUP BY ALL
),
others AS (
    SELECT a.item_no, a.scale, a.dimension, a.value, a.score, a.n, any_value(a.s / a.n) - sum(b.s) / sum(b.n) AS d
    FROM own a JOIN own b ON b.item_no = a.item_no AND b.dimension = a.dimension AND b.score = a.score AND b.value <> a.value
    GROUP BY a.item_no, a.scale, a.dimension, a.value, a.score, a.n
)
SELECT item_no, scale, dimension, value, CAST(sum(n) AS BIGINT) AS n_matched, sum(n * d) / sum(n) AS bias
FROM others GROUP BY item_no, scale, dimension, value"""


MOST_AFFECTED_SUBGROUPS = respondent_levels() + """
, people AS (
    SELECT lv.scale, CAST(lv.level_rank >= 4 AS INTEGER) AS severe, r.age,
           g.value AS gender, re.value AS religion, o.value AS orientation, m.value AS married, e.value AS education
    FROM lv JOIN r USING (response_id)
    LEFT JOIN dm g ON g.response_id = r.response_id AND g.dimension = 'gender'
    LEFT JOIN dm re ON re.response_id = r.response_id AND re.dimension = 'religion'
    LEFT JOIN dm o ON o.response_id = r.response_id AND o.dimension = 'orientation'
    LEFT JOIN dm m ON m.response_id = r.response_id AND m.dimension = 'married'
    LEFT JOIN dm e ON e.response_id = r.response_id AND e.dimension = 'education'
    WHERE lv.level_rank IS NOT NULL
),
-- bits of fixed: 1 gender, 2 religion, 4 orientation, 8 married, 16 education, 32 age
subgroups AS (
    SELECT p.scale, f.fixed, CASE WHEN f.fixed & 1 > 0 THEN gender END AS gender, CASE WHEN f.fixed & 2 > 0 THEN religion END AS religion,
           CASE WHEN f.fixed & 4 > 0 THEN orientation END AS orientation, CASE WHEN f.fixed & 8 > 0 THEN married END AS married,
           CASE WHEN f.fixed & 16 > 0 THEN education END AS education, CASE WHEN f.fixed & 32 > 0 THEN age END AS age,
           CAST(sum(severe) AS BIGINT) AS n_severe, count(*) AS total
    FROM people p, (SELECT unnest(range(64)) AS fixed) f
    WHERE (f.fixed & 1 = 0 OR gender IS NOT NULL) AND (f.fixed & 2 = 0 OR religion IS NOT NULL)
      AND (f.fixed & 4 = 0 OR orientation IS NOT NULL) AND (f.fixed & 8 = 0 OR married IS NOT NULL)
      AND (f.fixed & 16 = 0 OR education IS NOT NULL) AND (f.fixed & 32 = 0 OR age IS NOT NULL)
    GROUP BY ALL HAVING count(*) >= 100
),
qualified AS (
    SELECT * FROM subgroups s WHERE fixed > 0 AND NOT EXISTS (
        SELECT 1 FROM subgroups w
        WHERE w.scale = s.scale AND w.fixed & s.fixed = w.fixed AND bit_count(s.fixed) = bit_count(w.fixed) + 1
          AND coalesce(w.gender = s.gender, true) AND coalesce(w.religion = s.religion, true)
          AND coalesce(w.orientation = s.orientation, true) AND coalesce(w.married = s.married, true)
          AND coalesce(w.education = s.education, true) AND coalesce(w.age = s.age, true)
          AND s.n_severe * w.total <= w.n_severe * s.total)
)
SELECT scale, gender, religion, orientation, married, education, CAST(age AS INTEGER) AS age, n_severe, total, n_severe / total AS share,
       rank() OVER (PARTITION BY scale ORDER BY n_severe / total DESC) AS share_rank
FROM qualified QUALIFY share_rank <= 20"""
