"""DuckDB reference SQL for the goal progress queries."""

from scaletrend.plans.inputs_sql import (
    FINITE_READINGS_CTE,
    START_WEIGHTS_CTE,
    TODAY,
    goal_weight_on,
)

SUBJECT_PROGRESS = f"""
WITH {START_WEIGHTS_CTE}
SELECT subject_id,
       CASE WHEN subject_id NOT IN (SELECT subject_id FROM daily) THEN 'no_data'
            WHEN start_weight IS NULL THEN 'no_baseline' ELSE 'ok' END AS status,
       start_weight, latest_weight, goal_weight, start_weight - latest_weight AS loss,
       100 * (start_weight - latest_weight) / nullif(start_weight - goal_weight, 0) AS pct_of_goal
FROM starts"""

START_WEIGHTS = f"""
WITH {START_WEIGHTS_CTE}
SELECT subject_id, start_weight,
       CASE WHEN configured IS NOT NULL THEN 'configured' WHEN nearest_weight IS NOT NULL THEN 'nearest'
            ELSE 'none' END AS origin,
       nearest_date, nearest_weight, (nearest_date - start_date)::INT AS offset_days
FROM starts"""

GOAL_CURVES = f"""
WITH {START_WEIGHTS_CTE}
SELECT subject_id, start_date + point_idx AS date, point_idx, {goal_weight_on("start_date + point_idx")} AS goal_weight
FROM (SELECT *, unnest(generate_series(0, end_date - start_date))::INT AS point_idx FROM starts) s
WHERE start_weight IS NOT NULL"""

GOAL_GAP_DAILY = f"""
WITH {START_WEIGHTS_CTE}
SELECT subject_id, date,
       CASE WHEN date < start_date THEN 'before' WHEN date > end_date THEN 'after' ELSE 'during' END AS phase,
       weight, {goal_weight_on("date")} AS goal_weight, weight - {goal_weight_on("date")} AS gap
FROM weights JOIN starts s USING (subject_id) WHERE end_date >= start_date"""

WEEKLY_CHECKINS = f"""
WITH {START_WEIGHTS_CTE},
checkins AS (
    SELECT subject_id, elapsed // 7 AS week_no, start_date + elapsed AS date,
           {goal_weight_on("start_date + elapsed")} AS goal_weight
    FROM (SELECT *, unnest(generate_series(7, least(end_date, {TODAY}) - start_date, 7))::INT AS elapsed FROM starts) s
)
SELECT c.*, coalesce(a.weight + (b.weight - a.weight) * (c.date - a.date) / nullif(b.date - a.date, 0),
                     a.weight, b.weight) AS weight,
       a.date IS NOT DISTINCT FROM c.date AS observed
FROM checkins c
ASOF LEFT JOIN weights a ON a.subject_id = c.subject_id AND a.date <= c.date
ASOF LEFT JOIN weights b ON b.subject_id = c.subject_id AND b.date >= c.date"""

ON_TRACK_STREAKS = f"""
WITH {START_WEIGHTS_CTE},
judged AS (
    SELECT subject_id, date, {goal_weight_on("date")} - weight AS margin, weight <= {goal_weight_on("date")} + 1e-9 AS on_track
    FROM points JOIN starts s USING (subject_id)
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY date)
              - row_number() OVER (PARTITION BY subject_id, on_track ORDER BY date) AS run
    FROM judged
)
SELECT subject_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days, max(margin) AS best_margin
FROM runs WHERE on_track GROUP BY subject_id, run"""

WEIGHIN_ADHERENCE = f"""
WITH {FINITE_READINGS_CTE},
spine AS (
    SELECT subject_id, least(end_date, {TODAY}) AS last_day,
           start_date + unnest(generate_series(0, least(end_date, {TODAY}) - start_date))::INT AS date
    FROM subjects
),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY date)
              - row_number() OVER (PARTITION BY subject_id, weighed ORDER BY date) AS run
    FROM spine LEFT JOIN (SELECT DISTINCT subject_id, date, true AS weighed FROM readings) USING (subject_id, date)
),
runs AS (
    SELECT subject_id, coalesce(weighed, false) AS weighed, count(*) AS length, bool_or(date = last_day) AS is_last
    FROM marked GROUP BY subject_id, weighed, run
)
SELECT subject_id, coalesce(sum(length), 0)::INT AS elapsed_days,
       coalesce(sum(length) FILTER (WHERE weighed), 0)::INT AS weighed_days,
       weighed_days / nullif(elapsed_days, 0) AS adherence,
       coalesce(max(length) FILTER (WHERE weighed), 0)::INT AS longest_streak,
       coalesce(max(length) FILTER (WHERE NOT weighed), 0)::INT AS longest_gap,
       coalesce(max(length) FILTER (WHERE NOT weighed AND is_last), 0)::INT AS current_gap
FROM subjects LEFT JOIN runs USING (subject_id) GROUP BY subject_id"""

MONTHLY_LOSS_RATE = f"""
WITH {START_WEIGHTS_CTE},
by_month AS (
    SELECT subject_id, date_trunc('month', date)::DATE AS month_start, count(*) AS days, avg(weight) AS mean_weight
    FROM points GROUP BY ALL
)
SELECT m.*, 1 - m.mean_weight / nullif(p.mean_weight, 0) AS loss_rate, loss_rate >= monthly_rate - 1e-9 AS met_rate
FROM by_month m JOIN subjects s ON s.subject_id = m.subject_id
LEFT JOIN by_month p ON p.subject_id = m.subject_id AND p.month_start = m.month_start - INTERVAL 1 MONTH"""

BODY_COMPOSITION_CHANGE = f"""
WITH {START_WEIGHTS_CTE}, complete AS (SELECT *, weight * body_fat / 100 AS fat FROM points WHERE body_fat IS NOT NULL)
SELECT subject_id, count(*) AS days, min(date) AS first_date, max(date) AS last_date,
       arg_max(weight, date) - arg_min(weight, date) AS weight_change,
       arg_max(fat, date) - arg_min(fat, date) AS fat_change, weight_change - fat_change AS lean_change
FROM complete GROUP BY subject_id HAVING count(*) >= 2"""
