"""DuckDB reference queries for the progress page."""

from scaletrend.plans.goals_sql import GOAL_CURVES, SUBJECT_PROGRESS
from scaletrend.plans.ingest_sql import ALL_SOURCES
from scaletrend.plans.inputs_sql import (
    FINITE_READINGS_CTE,
    START_WEIGHTS_CTE,
    TODAY,
    goal_weight_on,
)
from scaletrend.plans.series_sql import DAILY_MEANS
from scaletrend.plans.trends_sql import LINEAR_FORECAST, LOWESS_FORECAST

PROGRESS_REPORT = f"""
SELECT subject_id, printf('%.1f kg', start_weight) AS start_label, printf('%.1f kg', latest_weight) AS latest_label,
       printf('%.1f kg', loss) || coalesce(printf(' (%.1f%% of goal)', pct_of_goal), '') AS loss_label,
       printf('%.1f kg', goal_weight) AS goal_label
FROM ({SUBJECT_PROGRESS}) WHERE latest_weight IS NOT NULL AND goal_weight IS NOT NULL"""

CHART_SERIES = f"""
WITH trend AS ({LOWESS_FORECAST})
SELECT subject_id, 'actual' AS series, point_idx, date, weight AS value
FROM ({DAILY_MEANS}) SEMI JOIN subjects USING (subject_id)
UNION ALL SELECT subject_id, 'goal', point_idx, date, goal_weight FROM ({GOAL_CURVES})
UNION ALL SELECT subject_id, 'trend', point_idx, date, value FROM trend
UNION ALL SELECT subject_id, 'target', point_idx, date, goal_weight
FROM trend JOIN ({SUBJECT_PROGRESS}) USING (subject_id)"""

CHART_SERIES_AS_REQUESTED = f"""
WITH chosen AS (
    SELECT subject_id, coalesce(trend_type = 'linear', false) AS linear, coalesce(show_trends, true) AS shown
    FROM subjects LEFT JOIN view_requests USING (subject_id)
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY requested_at DESC, request_id DESC) = 1
),
trend AS (
    SELECT * FROM (
        SELECT subject_id, true AS linear, point_idx, date, value FROM ({LINEAR_FORECAST})
        UNION ALL SELECT subject_id, false, point_idx, date, value FROM ({LOWESS_FORECAST})
    ) JOIN chosen USING (subject_id, linear)
)
SELECT subject_id, 'trend' AS series, point_idx, date, value FROM trend WHERE shown
UNION ALL SELECT subject_id, 'target', point_idx, date, goal_weight
FROM trend JOIN ({SUBJECT_PROGRESS}) USING (subject_id)"""


def _view_window_columns(preset: str, today: str) -> str:
    return f"""
        CASE {preset} WHEN 'last_14_days' THEN {today} - 14 WHEN 'last_30_days' THEN {today} - 30
             ELSE start_date END AS window_start,
        CASE {preset} WHEN 'last_14_days' THEN {today} + 7 WHEN 'last_30_days' THEN {today} + 10
             ELSE end_date END AS window_end"""


VIEW_WINDOWS = f"""
SELECT subject_id, preset, CASE WHEN w.window_start <= w.window_end THEN w.window_start END AS window_start,
       CASE WHEN w.window_start <= w.window_end THEN w.window_end END AS window_end
FROM (
    SELECT subject_id, preset, {_view_window_columns("preset", TODAY)}
    FROM (SELECT *, unnest(['last_14_days', 'last_30_days', 'goal_period']) AS preset FROM subjects)
) w"""

# Requires a preceding ``views`` CTE: rows of ``starts`` with ``window_start`` and ``window_end`` columns.
_EXTREMA_CTE = f"""
extrema AS (
    SELECT *, if(days > 0, least(lightest, g1), least(g0, g1)) AS lo, if(days > 0, heaviest, greatest(g0, g1)) AS hi
    FROM (
        SELECT s.*, {goal_weight_on("window_start")} AS g0, {goal_weight_on("window_end")} AS g1,
               count(w.weight) AS days, min(w.weight) AS lightest, max(w.weight) AS heaviest
        FROM views s LEFT JOIN weights w ON w.subject_id = s.subject_id AND w.date BETWEEN window_start AND window_end
        GROUP BY ALL
    )
)"""

ALIGNED_RANGES = f"""
WITH {START_WEIGHTS_CTE},
members AS (SELECT *, unnest(['last_14_days', 'last_30_days', 'goal_period']) AS preset FROM starts),
views AS (
    SELECT *, {_view_window_columns("preset", TODAY)} FROM members WHERE is_anchor
    QUALIFY subject_id = min(subject_id) OVER (PARTITION BY competition_id)
), {_EXTREMA_CTE},
compared AS (
    SELECT s.subject_id, s.preset, s.subject_id = a.subject_id AS is_the_anchor, g0, g1, lo, hi,
           {goal_weight_on("window_start")} AS b0, {goal_weight_on("window_end")} AS b1, (b0 - b1) / nullif(g0 - g1, 0) AS r
    FROM members s LEFT JOIN extrema a ON a.competition_id = s.competition_id AND a.preset = s.preset AND g0 IS NOT NULL
)
SELECT subject_id, preset, if(is_the_anchor, lo - 1, b1 - r * (g1 - lo + 1)) AS range_min,
       if(is_the_anchor, hi + 1, b0 + r * (hi - g0 + 1)) AS range_max
FROM compared"""

PUBLISH_PROGRESS_PAGE = f"""
WITH counted AS (
    SELECT subject_id, count(*) FILTER (WHERE series = 'actual') AS actual_points,
           count(*) FILTER (WHERE series = 'goal') AS goal_points,
           count(*) FILTER (WHERE series = 'trend') AS trend_points,
           arg_max(value, point_idx) FILTER (WHERE series = 'trend') AS forecast_weight
    FROM subjects LEFT JOIN ({CHART_SERIES}) USING (subject_id) GROUP BY subject_id
)
SELECT subject_id, status, pct_of_goal, range_min, range_max, counted.* EXCLUDE (subject_id)
FROM ({SUBJECT_PROGRESS}) JOIN ({ALIGNED_RANGES}) USING (subject_id) JOIN counted USING (subject_id)
WHERE preset = 'last_30_days'"""

# The nested ``measurements`` CTE shadows the stored table, so the page queries read the post-sync log.
SYNC_AND_REFRESH_PAGE = f"""
WITH {ALL_SOURCES},
final_log AS MATERIALIZED (
    SELECT subject_id, date, weight, body_fat, NULL::TIMESTAMPTZ AS ingested_at FROM after_feeds
    UNION ALL SELECT subject_id, date, weight, body_fat, NULL FROM manual_appended
),
competitions AS (
    SELECT competition_id, count(DISTINCT source)::INT AS refreshes, min(subject_id) FILTER (is_anchor) AS anchor_id
    FROM subjects LEFT JOIN written USING (subject_id) GROUP BY competition_id
),
page AS (
    WITH measurements AS (FROM final_log)
    SELECT ranges.*, latest_weight, published.* EXCLUDE (subject_id, range_min, range_max)
    FROM ({ALIGNED_RANGES}) ranges JOIN ({PUBLISH_PROGRESS_PAGE}) published USING (subject_id)
    JOIN ({SUBJECT_PROGRESS}) USING (subject_id)
)
SELECT p.subject_id, p.preset, refreshes, window_start, window_end, range_min, range_max, status, latest_weight,
       pct_of_goal, actual_points, trend_points, forecast_weight
FROM page p JOIN subjects USING (subject_id) JOIN competitions USING (competition_id)
LEFT JOIN ({VIEW_WINDOWS}) w
    ON w.preset = p.preset AND w.subject_id = if(p.preset = 'goal_period', anchor_id, p.subject_id)"""

REQUEST_WINDOW_EXTREMA = f"""
WITH {START_WEIGHTS_CTE},
views AS (
    SELECT DISTINCT request_id, starts.*,
           {_view_window_columns("coalesce(time_range, 'last_30_days')", "timezone('UTC', requested_at)::DATE")}
    FROM view_requests JOIN starts USING (subject_id)
), {_EXTREMA_CTE}
SELECT request_id, window_start, window_end, days, lo, hi FROM extrema"""

LATEST_WEIGHT_AT_REQUEST = f"""
WITH {FINITE_READINGS_CTE},
known AS (SELECT *, coalesce(ingested_at, timezone('UTC', date::TIMESTAMP)) AS known_at FROM readings),
asked AS (
    SELECT request_id, r.subject_id, requested_at, max(k.date) AS latest_date
    FROM view_requests r LEFT JOIN known k ON k.subject_id = r.subject_id AND known_at <= requested_at GROUP BY ALL
)
SELECT request_id, a.subject_id, latest_date, avg(weight) AS latest_weight, count(weight) AS readings
FROM asked a LEFT JOIN known k ON k.subject_id = a.subject_id AND k.date = latest_date AND known_at <= requested_at
GROUP BY ALL"""
