"""DuckDB reference queries for the daily series: daily means, gap filling and rolling statistics."""

from scaletrend.plans.inputs_sql import DAILY_CTE

DAILY_MEANS = f"""
WITH {DAILY_CTE}
SELECT subject_id, date, (row_number() OVER (PARTITION BY subject_id ORDER BY date) - 1)::INT AS point_idx,
       weight, body_fat, readings
FROM daily"""

FILL_DAILY_GAPS = f"""
WITH {DAILY_CTE},
spine AS (
    SELECT subject_id, first_date + unnest(generate_series(0, last_date - first_date))::INT AS date
    FROM (SELECT subject_id, min(date) AS first_date, max(date) AS last_date FROM weights GROUP BY 1)
)
SELECT s.subject_id, s.date,
       if(a.date = b.date, a.weight, a.weight + (b.weight - a.weight) * (s.date - a.date) / (b.date - a.date))
           AS weight,
       a.date = b.date AS observed, greatest(b.date - a.date - 1, 0)::INT AS gap_days
FROM spine s
ASOF JOIN weights a ON a.subject_id = s.subject_id AND a.date <= s.date
ASOF JOIN weights b ON b.subject_id = s.subject_id AND b.date >= s.date"""

ROLLING_WEIGHT = f"""
WITH {DAILY_CTE}
SELECT subject_id, a.date, a.weight,
       avg(b.weight) FILTER (WHERE b.date >= a.date - 14) AS mean_14,
       count(*) FILTER (WHERE b.date >= a.date - 14) AS days_14,
       avg(b.weight) AS mean_30, count(*) AS days_30, min(b.weight) AS min_30, max(b.weight) AS max_30
FROM weights a JOIN weights b USING (subject_id) WHERE b.date BETWEEN a.date - 30 AND a.date GROUP BY ALL"""
