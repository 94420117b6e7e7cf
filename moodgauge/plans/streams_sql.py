"""Reference SQL (DuckDB dialect) for the final results of the streaming queries."""

from __future__ import annotations

from moodgauge.plans.reports_sql import SEVERITY_DISTRIBUTION, respondent_levels

STREAMING_SEVERITY_COUNTS = SEVERITY_DISTRIBUTION

STREAMING_DAILY_PREVALENCE = respondent_levels() + """
SELECT CAST(r.submitted_at AT TIME ZONE 'UTC' AS DATE) AS day, lv.scale,
       CAST(count(lv.level_rank) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE lv.level_rank >= 4) AS BIGINT) AS n_severe
FROM lv JOIN r USING (response_id)
GROUP BY 1, 2 HAVING count(lv.level_rank) >= 1"""

STREAMING_COLLECTOR_HOURLY_COUNTS = """
WITH r AS (SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at) = 1)
SELECT collector_id, CAST(date_trunc('hour', received_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS hour,
       CAST(count(*) AS BIGINT) AS n
FROM r GROUP BY 1, 2"""
