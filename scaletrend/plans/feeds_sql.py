"""DuckDB reference SQL for the queries that inspect pending input."""

from scaletrend.plans.inputs_sql import (
    DOCUMENTS_CTE,
    GROUPS_CTE,
    NOW,
    PAYLOADS_CTE,
    TODAY,
    SYNC_WINDOWS_CTE,
    finite_or_null,
    json_number,
)

SYNC_WINDOWS = f"""
WITH {SYNC_WINDOWS_CTE}
SELECT subject_id, source, last_date IS NULL AS first_run, start_date,
       greatest({TODAY} - start_date + 1, 0)::INT AS days, epoch(start_date)::BIGINT AS start_epoch,
       epoch({NOW})::BIGINT AS end_epoch
FROM windows"""

SUMMARY_FETCH_PLAN = f"""
WITH {SYNC_WINDOWS_CTE}, {PAYLOADS_CTE},
spine AS (
    SELECT subject_id, start_date + unnest(generate_series(0, {TODAY} - start_date))::INT AS date
    FROM summary_windows WHERE has_marker OR subject_id IN (SELECT subject_id FROM summary_feed)
)
SELECT subject_id, date, count(fetch_seq) AS attempts, max(fetch_seq) AS last_fetch_seq
FROM spine LEFT JOIN payloads USING (subject_id, date)
GROUP BY subject_id, date HAVING NOT coalesce(bool_or(answered), false)"""

DECODE_SUMMARY_PAYLOADS = f"""
WITH {PAYLOADS_CTE}
SELECT subject_id, fetch_seq, date,
       CASE WHEN malformed THEN 'malformed' WHEN weight IS NULL THEN 'no_weight' ELSE 'ok' END AS outcome,
       weight, body_fat
FROM payloads"""

LOST_SUMMARY_DAYS = f"""
WITH {SYNC_WINDOWS_CTE}, {PAYLOADS_CTE},
next_markers AS (
    SELECT subject_id, coalesce(
        max(date) FILTER (WHERE weight IS NOT NULL AND date BETWEEN start_date AND {TODAY}), max(last_date)
    ) AS next_marker
    FROM summary_windows JOIN payloads USING (subject_id) GROUP BY subject_id
),
failed AS (SELECT subject_id, date, count(*) AS attempts FROM payloads GROUP BY ALL HAVING bool_and(malformed))
SELECT subject_id, date, next_marker, attempts, count(doc_id) AS other_rows
FROM failed JOIN next_markers USING (subject_id) LEFT JOIN measurements USING (subject_id, date)
WHERE date < next_marker GROUP BY ALL HAVING count(*) FILTER (WHERE source = 'summary') = 0"""

DECODE_GROUP_MEASURES = f"WITH {GROUPS_CTE} SELECT * FROM listed_measures"

GROUP_READINGS_LOCAL_DAY = f"""
WITH {GROUPS_CTE},
local_days AS (SELECT *, timezone('America/New_York', measured_at)::DATE AS local_date FROM weighins)
SELECT subject_id, local_date, measured_at, weight, body_fat,
       count(DISTINCT measured_at) OVER (PARTITION BY subject_id, local_date) AS weighins
FROM local_days
QUALIFY row_number() OVER (PARTITION BY subject_id, local_date ORDER BY fetch_seq DESC, group_pos DESC) = 1"""

GROUP_FETCH_COUNTS = f"""
WITH {SYNC_WINDOWS_CTE}, {GROUPS_CTE}
SELECT subject_id,
       (SELECT count(DISTINCT fetch_seq) FROM group_feed f WHERE f.subject_id = w.subject_id) AS responses,
       (SELECT count(DISTINCT fetch_seq) FROM group_feed f
        WHERE f.subject_id = w.subject_id AND coalesce(len(measuregrps), 0) = 0) AS empty_responses,
       (SELECT count(*) FROM listed_groups g WHERE g.subject_id = w.subject_id) AS fetched_groups,
       coalesce(in_window, 0) AS window_groups,
       (SELECT count(*) FROM weighins g
        WHERE g.subject_id = w.subject_id AND g.date >= w.start_date AND measured_at <= {NOW}) AS weight_groups,
       in_window IS NULL AS nothing_to_sync
FROM group_windows w LEFT JOIN (
    SELECT subject_id, count(*) AS in_window FROM listed_groups JOIN group_windows USING (subject_id)
    WHERE date >= start_date AND measured_at <= {NOW} GROUP BY subject_id
) USING (subject_id)"""

GROUP_OVERWRITE_AUDIT = f"""
WITH {GROUPS_CTE}
SELECT subject_id, date,
       last(measured_at ORDER BY fetch_seq, group_pos) AS kept_at,
       last(weight ORDER BY fetch_seq, group_pos) AS kept_weight,
       max(measured_at) AS latest_at, last(weight ORDER BY measured_at, fetch_seq, group_pos) AS latest_weight
FROM weighins GROUP BY subject_id, date HAVING kept_at < latest_at"""

FLAG_LATE_ROWS = f"""
WITH {SYNC_WINDOWS_CTE}, {GROUPS_CTE},
items AS (
    SELECT DISTINCT subject_id, 'summary' AS source, fetch_seq, date FROM summary_feed
    UNION ALL SELECT subject_id, 'group', fetch_seq, date FROM listed_groups
)
SELECT subject_id, source, fetch_seq, date, start_date AS window_start, (start_date - date)::INT AS days_late,
       count(*) AS late_items
FROM items JOIN windows USING (subject_id, source) WHERE date < start_date GROUP BY ALL"""

MANUAL_ENTRY_REJECTS = f"""
SELECT DISTINCT subject_id, entry_seq, coalesce(e.date, {TODAY}) AS date, {finite_or_null("e.weight")} AS weight,
       {finite_or_null("e.body_fat")} AS body_fat,
       CASE WHEN e.weight IS NULL OR isnan(e.weight) THEN 'weight_missing'
            WHEN e.weight < 30 THEN 'weight_too_low'
            WHEN e.weight > 200 THEN 'weight_too_high'
            WHEN isnan(e.body_fat) OR e.body_fat < 0 OR e.body_fat > 100 THEN 'body_fat_out_of_range' END AS reason
FROM manual_entries e WHERE reason IS NOT NULL"""

DAY_INVENTORY = f"""
WITH touched AS (
    SELECT subject_id, date FROM summary_feed UNION SELECT subject_id, coalesce(date, {TODAY}) FROM manual_entries
)
SELECT subject_id, date, count(doc_id) AS stored_rows,
       coalesce(list(weight ORDER BY weight) FILTER (WHERE isfinite(weight)), []) AS weights
FROM touched LEFT JOIN measurements USING (subject_id, date) GROUP BY subject_id, date"""

DOCUMENT_SHAPES = f"""
WITH {DOCUMENTS_CTE}
SELECT if(doc IS NULL, '(malformed)', coalesce(array_to_string(list_sort(list_distinct(json_keys(doc))), ','), ''))
           AS shape,
       count(*) AS documents, count(DISTINCT subject_id) AS subject_count,
       count({json_number("doc", "$.weight")}) AS numeric_weights
FROM bodies GROUP BY shape"""
