"""DuckDB reference queries for the final output of each streaming job once all input is processed."""

from scaletrend.plans.ingest_sql import (
    GROUP_WRITTEN,
    GROUPS_IN_WINDOW,
    SUMMARIES_IN_WINDOW,
    SUMMARY_APPENDED,
    manual_appended,
)
from scaletrend.plans.inputs_sql import (
    DAILY_CTE,
    GROUPS_CTE,
    PAYLOADS_CTE,
    START_WEIGHTS_CTE,
    SYNC_WINDOWS_CTE,
)

_NOT_BEHIND_EARLIER_FETCHES = """
    QUALIFY date >= coalesce(max(date) OVER (
        PARTITION BY subject_id ORDER BY fetch_seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), date)"""

STREAM_SUMMARY_SYNC = f"""
WITH {SYNC_WINDOWS_CTE}, {PAYLOADS_CTE},
accepted_summaries AS ({SUMMARIES_IN_WINDOW} {_NOT_BEHIND_EARLIER_FETCHES}), {SUMMARY_APPENDED}
SELECT subject_id, doc_id, date, weight, body_fat FROM summary_appended"""

STREAM_GROUP_SYNC = f"""
WITH {SYNC_WINDOWS_CTE}, {GROUPS_CTE}, accepted_groups AS ({GROUPS_IN_WINDOW} {_NOT_BEHIND_EARLIER_FETCHES}), {GROUP_WRITTEN}
SELECT subject_id, doc_id, date, weight, body_fat, fetch_seq, replaced FROM group_written"""

STREAM_MANUAL_ENTRIES = f"""
WITH {manual_appended("measurements")}
SELECT subject_id, entry_seq, doc_id, date, weight, body_fat FROM manual_appended"""

STREAM_DAILY_REFRESH = f"WITH {DAILY_CTE} SELECT * FROM daily"

STREAM_PROGRESS = f"""
WITH {START_WEIGHTS_CTE}
SELECT subject_id, start_weight, latest_date, latest_weight,
       100 * (start_weight - latest_weight) / nullif(start_weight - goal_weight, 0) AS pct_of_goal
FROM starts WHERE latest_weight IS NOT NULL"""

STREAM_FEED_HEALTH = f"""
WITH {PAYLOADS_CTE}
SELECT date, count(*) AS payloads, count(weight) AS with_weight,
       count(*) FILTER (WHERE weight IS NULL AND NOT p.malformed) AS no_weight,
       count(*) FILTER (WHERE p.malformed) AS malformed, avg(p.malformed::INT) AS malformed_share
FROM payloads p GROUP BY date"""

STREAM_WEIGHIN_SESSIONS = f"""
WITH {GROUPS_CTE},
paused AS (
    SELECT *, epoch(measured_at) - lag(epoch(measured_at)) OVER (PARTITION BY subject_id ORDER BY measured_at) AS pause
    FROM weighins
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE pause > 600) OVER (PARTITION BY subject_id ORDER BY measured_at) AS session_no
    FROM paused
)
SELECT subject_id, min(measured_at) AS started_at, max(measured_at) AS ended_at,
       count(DISTINCT measured_at) AS weighins, min(weight) AS min_weight, max(weight) AS max_weight
FROM numbered GROUP BY subject_id, session_no"""

STREAM_REFRESH_SIGNALS = """
SELECT competition_id, to_timestamp(floor(epoch(ingested_at) / 1800) * 1800) AS window_start, count(*) AS writes,
       count(DISTINCT subject_id) AS changed_subjects, min(date) AS first_date, max(date) AS last_date
FROM measurements JOIN subjects USING (subject_id) WHERE ingested_at IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""
