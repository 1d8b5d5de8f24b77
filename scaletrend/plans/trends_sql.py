"""DuckDB reference queries for the trends. They follow the definitions directly, self-joining all pairs of points."""

from scaletrend.plans.inputs_sql import DAILY_CTE, START_WEIGHTS_CTE

# Intercept (the value at d = 0) of the weighted least-squares fit of y on the signed distance d, with weights w.
_LOCAL_REGRESSION_EXPR = """(sum(w * d * d) * sum(w * y) - sum(w * d) * sum(w * d * y))
    / (sum(w) * sum(w * d * d) - sum(w * d) * sum(w * d))"""


def _point_pairs_cte(points_table: str) -> str:
    return f"""
pairs AS (
    SELECT subject_id, a.date, a.weight, a.n, (b.date - a.date)::DOUBLE AS d, b.weight - a.weight AS y,
           row_number() OVER (PARTITION BY subject_id, a.date ORDER BY abs(b.date - a.date)) AS nearness
    FROM (SELECT *, count(*) OVER (PARTITION BY subject_id) AS n FROM {points_table}) a JOIN {points_table} b USING (subject_id)
)"""


def smoothed(points_table: str) -> str:
    """Build the LOWESS CTEs, ending in ``smoothed`` (one row per point) and ``tails`` (each subject's last point)."""
    return f"""{_point_pairs_cte(points_table)},
neighbours AS (
    SELECT *, pow(1 - pow(abs(d) / max(abs(d)) OVER (PARTITION BY subject_id, date), 3), 3) AS w
    FROM pairs WHERE n >= 3 AND nearness <= greatest(2, 3 * n // 10)
),
smoothed AS (
    SELECT *, row_number() OVER by_date - 1 AS point_idx,
           (value - lag(value) OVER by_date) / (date - lag(date) OVER by_date) AS slope
    FROM (
        SELECT subject_id, date, weight, n, weight + if(count(*) < 2, 0, {_LOCAL_REGRESSION_EXPR}) AS value
        FROM neighbours WHERE w > 0 GROUP BY subject_id, date, weight, n
    ) WINDOW by_date AS (PARTITION BY subject_id ORDER BY date)
),
tails AS (SELECT * FROM smoothed WHERE point_idx = n - 1)"""


def lines(points_table: str) -> str:
    return f"""
lines AS (
    SELECT subject_id, regr_slope(weight, x) AS slope, regr_intercept(weight, x) AS intercept,
           min(date) AS first_date, max(date) AS last_date, arg_max(weight, date) AS last_weight
    FROM {points_table} GROUP BY subject_id HAVING count(*) >= 3
)"""


LINEAR_FIT = f"""
WITH {START_WEIGHTS_CTE}, {lines("points")}
SELECT subject_id, count(*) AS points, slope, intercept, sqrt(avg(pow(weight - intercept - slope * x, 2))) AS rmse
FROM lines JOIN points USING (subject_id) GROUP BY subject_id, slope, intercept"""

LINEAR_FORECAST = f"""
WITH {START_WEIGHTS_CTE}, {lines("points")}
SELECT subject_id, point_idx, date, intercept + slope * (date - start_date) AS value, goal_weight AS target
FROM (
    SELECT *, unnest([0, 1]) AS point_idx, unnest([first_date, end_date]) AS date
    FROM lines JOIN starts USING (subject_id)
)"""

PROJECTED_GOAL_DATE = f"""
WITH {START_WEIGHTS_CTE}, {lines("points")}
SELECT subject_id, goal_weight, intercept + slope * (end_date - start_date) AS projected_weight,
       start_date + list_min([t FOR t IN generate_series(0, 3650) IF intercept + slope * t <= goal_weight + 1e-9])::INT
           AS reach_date,
       projected_weight <= goal_weight + 1e-9 AS on_pace,
       (last_weight - goal_weight) / nullif(end_date - last_date, 0) AS needed_per_day
FROM lines JOIN starts USING (subject_id)"""

LOWESS_SMOOTH = f"""
WITH {DAILY_CTE}, {smoothed("weights")}
SELECT subject_id, date, weight, value AS smoothed, slope FROM smoothed"""

LOWESS_FORECAST = f"""
WITH {START_WEIGHTS_CTE}, {smoothed("points")}
SELECT subject_id, point_idx::INT AS point_idx, 'smoothed' AS segment, date, value FROM smoothed
UNION ALL
SELECT subject_id, (n + j)::INT, 'extension', date + (j * gap // 29)::INT, value + slope * j * gap / 29
FROM (SELECT *, end_date - date AS gap, unnest(range(30)) AS j FROM tails JOIN subjects USING (subject_id))"""

FORECAST_BACKTEST = f"""
WITH {START_WEIGHTS_CTE},
split AS (SELECT *, date >= max(date) OVER (PARTITION BY subject_id) - 13 AS held_out FROM points),
training AS (SELECT * FROM split WHERE NOT held_out), {lines("training")}, {smoothed("training")},
predictions AS (
    SELECT subject_id, p.weight, unnest(['last_value', 'linear', 'lowess']) AS method,
           unnest([t.weight, l.intercept + l.slope * p.x, t.value + t.slope * (p.date - t.date)]) AS predicted
    FROM split p JOIN lines l USING (subject_id) JOIN tails t USING (subject_id) WHERE held_out
)
SELECT subject_id, method, count(*) AS test_days, avg(abs(predicted - weight)) AS mae, avg(predicted - weight) AS bias
FROM predictions GROUP BY subject_id, method"""

TUNE_LOWESS_SPAN = f"""
WITH {START_WEIGHTS_CTE}, {_point_pairs_cte("points")},
neighbours AS (
    SELECT *, pow(1 - pow(abs(d) / max(abs(d)) OVER (PARTITION BY subject_id, date, span_pct), 3), 3) AS w
    FROM (SELECT *, unnest([10, 20, 30, 40, 50]) AS span_pct FROM pairs WHERE n >= 14)
    WHERE nearness <= greatest(6, span_pct * n // 100)
),
errors AS (
    SELECT subject_id, span_pct, sqrt(avg(miss * miss)) AS cv_rmse FROM (
        SELECT subject_id, span_pct, {_LOCAL_REGRESSION_EXPR} AS miss
        FROM neighbours WHERE d <> 0 GROUP BY subject_id, span_pct, date
    ) GROUP BY subject_id, span_pct
)
SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY round(cv_rmse, 6), span_pct) = 1 AS is_best FROM errors"""

TREND_BREAKPOINT = f"""
WITH {START_WEIGHTS_CTE},
runs AS (
    SELECT subject_id, cut.date AS break_date, p.date >= cut.date AS is_after, regr_slope(p.weight, p.x) AS slope,
           regr_syy(p.weight, p.x) - regr_slope(p.weight, p.x) * regr_sxy(p.weight, p.x) AS run_error
    FROM points cut JOIN points p USING (subject_id) GROUP BY 1, 2, 3 HAVING count(*) >= 14
),
cuts AS (
    SELECT subject_id, break_date, max(slope) FILTER (WHERE NOT is_after) AS slope_before,
           max(slope) FILTER (WHERE is_after) AS slope_after, sum(run_error) AS squared_error
    FROM runs GROUP BY subject_id, break_date HAVING count(*) = 2
),
best AS (SELECT * FROM cuts QUALIFY squared_error <= min(squared_error) OVER (PARTITION BY subject_id) + 1e-6)
SELECT * FROM best QUALIFY break_date = min(break_date) OVER (PARTITION BY subject_id)"""
