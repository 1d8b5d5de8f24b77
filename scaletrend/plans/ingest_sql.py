"""DuckDB reference queries for the output of the batch jobs."""

from scaletrend.plans.inputs_sql import (
    DAILY_CTE,
    DOCUMENTS_CTE,
    GROUPS_CTE,
    NOW,
    PAYLOADS_CTE,
    TODAY,
    SYNC_WINDOWS_CTE,
    finite_or_null,
    finite_mean,
)


def with_free_ids(new_rows: str, order_by: str, log_table: str) -> str:
    """Build a query that assigns ``new_rows`` unused doc IDs, numbered above each day's row count in ``log_table``."""
    return f"""
    SELECT r.*, free.doc_id
    FROM (SELECT *, row_number() OVER (PARTITION BY subject_id, date ORDER BY {order_by}) AS nth FROM {new_rows}) r
    JOIN (
        SELECT subject_id, date, doc_id, row_number() OVER (PARTITION BY subject_id, date ORDER BY n) AS nth
        FROM (
            SELECT *, date || '_' || n AS doc_id FROM (
                SELECT subject_id, date, unnest(generate_series(stored + 1, stored + named + wanted)) AS n
                FROM (
                    SELECT d.*, coalesce(stored, 0) AS stored, coalesce(named, 0) AS named
                    FROM (SELECT subject_id, date, date::VARCHAR AS day, count(*) AS wanted FROM {new_rows} GROUP BY ALL) d
                    LEFT JOIN (SELECT subject_id, date, count(*) AS stored FROM {log_table} GROUP BY ALL)
                        USING (subject_id, date)
                    LEFT JOIN (SELECT subject_id, doc_id[:10] AS day, count(*) AS named FROM {log_table} GROUP BY ALL)
                        USING (subject_id, day)
                )
            )
        ) ANTI JOIN {log_table} USING (subject_id, doc_id)
    ) free USING (subject_id, date, nth)"""


# The next two fragments require a preceding CTE of accepted feed rows: ``accepted_summaries`` or ``accepted_groups``.
SUMMARY_APPENDED = f"""
new_summaries AS (
    SELECT * FROM accepted_summaries ANTI JOIN measurements USING (subject_id, date, weight)
    QUALIFY row_number() OVER (PARTITION BY subject_id, date, weight ORDER BY fetch_seq) = 1
),
summary_appended AS ({with_free_ids("new_summaries", "fetch_seq", "measurements")})"""

GROUP_WRITTEN = """
group_written AS (
    SELECT g.*, g.date::VARCHAR AS doc_id, m.doc_id IS NOT NULL AS replaced
    FROM accepted_groups g LEFT JOIN measurements m ON m.subject_id = g.subject_id AND m.doc_id = g.date::VARCHAR
    QUALIFY row_number() OVER (PARTITION BY g.subject_id, g.date ORDER BY fetch_seq DESC, group_pos DESC) = 1
)"""

SUMMARIES_IN_WINDOW = f"""
    SELECT p.* FROM payloads p JOIN summary_windows USING (subject_id)
    WHERE weight IS NOT NULL AND date BETWEEN start_date AND {TODAY}"""

GROUPS_IN_WINDOW = f"""
    SELECT g.* FROM weighins g JOIN group_windows USING (subject_id)
    WHERE date >= start_date AND measured_at <= {NOW}"""


def manual_appended(log_table: str) -> str:
    return f"""
new_entries AS (
    SELECT DISTINCT subject_id, entry_seq, coalesce(e.date, {TODAY}) AS date,
           printf('%.2f', e.weight)::DOUBLE AS weight, printf('%.1f', nullif(e.body_fat, 0))::DOUBLE AS body_fat
    FROM manual_entries e ANTI JOIN {log_table} USING (subject_id, entry_seq)
    WHERE e.weight BETWEEN 30 AND 200 AND NOT isnan(e.weight)
      AND (e.body_fat IS NULL OR e.body_fat BETWEEN 0 AND 100 AND NOT isnan(e.body_fat))
),
manual_appended AS ({with_free_ids("new_entries", "entry_seq", log_table)})"""


SYNC_SUMMARY_FEED = f"""
WITH {SYNC_WINDOWS_CTE}, {PAYLOADS_CTE}, accepted_summaries AS ({SUMMARIES_IN_WINDOW}), {SUMMARY_APPENDED}
SELECT subject_id, doc_id, date, weight, body_fat, 'summary' AS source, {NOW} AS ingested_at FROM summary_appended"""

SYNC_GROUP_FEED = f"""
WITH {SYNC_WINDOWS_CTE}, {GROUPS_CTE}, accepted_groups AS ({GROUPS_IN_WINDOW}), {GROUP_WRITTEN}
SELECT subject_id, doc_id, date, weight, body_fat, 'group' AS source, replaced FROM group_written"""

BACKFILL_SUMMARY_FEED = f"""
WITH {SYNC_WINDOWS_CTE}, {PAYLOADS_CTE},
accepted_summaries AS (
    SELECT p.*, (last_date - date)::INT AS days_behind FROM payloads p JOIN summary_windows USING (subject_id)
    WHERE weight IS NOT NULL AND date BETWEEN DATE '2025-01-01' AND {TODAY} AND date < last_date
), {SUMMARY_APPENDED}
SELECT subject_id, doc_id, date, weight, body_fat, days_behind FROM summary_appended"""

INGEST_MANUAL_ENTRIES = f"""
WITH {manual_appended("measurements")}
SELECT subject_id, entry_seq, doc_id, date, weight, body_fat, 'manual' AS source, {NOW} AS ingested_at
FROM manual_appended"""

ALL_SOURCES = f"""
{SYNC_WINDOWS_CTE}, {PAYLOADS_CTE}, accepted_summaries AS ({SUMMARIES_IN_WINDOW}), {SUMMARY_APPENDED},
{GROUPS_CTE}, accepted_groups AS ({GROUPS_IN_WINDOW}), {GROUP_WRITTEN},
after_feeds AS (
    SELECT * EXCLUDE (ingested_at) FROM measurements ANTI JOIN group_written USING (subject_id, doc_id)
    UNION ALL SELECT subject_id, doc_id, date, weight, body_fat, 'summary', NULL FROM summary_appended
    UNION ALL SELECT subject_id, doc_id, date, weight, body_fat, 'group', NULL FROM group_written
), {manual_appended("after_feeds")},
written AS (
    SELECT subject_id, 'summary' AS source, false AS replaced FROM summary_appended
    UNION ALL SELECT subject_id, 'group', replaced FROM group_written
    UNION ALL SELECT subject_id, 'manual', false FROM manual_appended
)"""

SYNC_ALL_SOURCES = f"""
WITH {ALL_SOURCES}
SELECT * REPLACE ({finite_or_null("weight")} AS weight, {finite_or_null("body_fat")} AS body_fat) FROM after_feeds
UNION ALL SELECT subject_id, doc_id, date, weight, body_fat, 'manual', entry_seq FROM manual_appended"""

RESUME_STOPPED_SYNC = f"""
WITH {SYNC_WINDOWS_CTE}, {PAYLOADS_CTE}, {GROUPS_CTE},
moved AS (
    SELECT subject_id, source, max(date) AS moved_to FROM (
        SELECT subject_id, 'summary' AS source, date FROM ({SUMMARIES_IN_WINDOW})
        UNION ALL SELECT subject_id, 'group', date FROM ({GROUPS_IN_WINDOW})
        UNION ALL SELECT subject_id, 'group', start_date FROM listed_groups JOIN group_windows USING (subject_id)
        WHERE date >= start_date AND measured_at <= {NOW}
    ) GROUP BY ALL
)
SELECT subject_id, source, last_date AS previous_date, coalesce(moved_to, last_date) AS last_date
FROM sync_markers FULL JOIN moved USING (subject_id, source)"""

LOAD_RAW_DOCUMENTS = f"WITH {DOCUMENTS_CTE} SELECT * FROM usable"

_MERGED = f"""{DOCUMENTS_CTE},
merged AS (
    SELECT subject_id, doc_id, date, weight, body_fat, 'kept' AS action
    FROM measurements ANTI JOIN usable USING (subject_id, doc_id)
    UNION ALL
    SELECT u.subject_id, u.doc_id, u.date, u.weight, u.body_fat, if(m.doc_id IS NULL, 'inserted', 'replaced')
    FROM usable u LEFT JOIN measurements m ON m.subject_id = u.subject_id AND m.doc_id = u.doc_id
)"""

MERGE_RAW_DOCUMENTS = f"""
WITH {_MERGED}
SELECT * REPLACE ({finite_or_null("weight")} AS weight, {finite_or_null("body_fat")} AS body_fat) FROM merged"""

REFRESH_CHANGED_DAYS = f"""
WITH {_MERGED}, {DAILY_CTE},
changed AS (
    SELECT subject_id, date FROM usable
    UNION SELECT subject_id, date FROM measurements SEMI JOIN usable USING (subject_id, doc_id) WHERE date IS NOT NULL
),
rebuilt AS (
    SELECT subject_id, date, count(*) AS readings, {finite_mean("weight")} AS weight,
           {finite_mean("body_fat")} AS body_fat
    FROM merged GROUP BY subject_id, date
)
SELECT subject_id, date,
       CASE WHEN d.readings IS NULL THEN 'insert' WHEN r.readings IS NULL THEN 'delete' ELSE 'update' END AS action,
       coalesce(r.readings, 0) AS readings, d.weight AS old_weight, r.weight, r.body_fat
FROM changed LEFT JOIN daily d USING (subject_id, date) LEFT JOIN rebuilt r USING (subject_id, date)"""

# A subject's last refresh is the third run, unless the second run refreshed it and no refresh was forced in the third.
MATERIALIZE_DAILY = f"""
WITH dated AS (SELECT *, coalesce(ingested_at, '-infinity') AS seen_from FROM measurements WHERE date IS NOT NULL),
forced AS (
    SELECT subject_id, bool_or(requested_at <= {NOW} - INTERVAL 40 MINUTE) AS in_second,
           bool_or(requested_at > {NOW} - INTERVAL 40 MINUTE) AS in_third
    FROM view_requests
    WHERE force_refresh AND requested_at > {NOW} - INTERVAL 60 MINUTE AND requested_at <= {NOW} - INTERVAL 20 MINUTE
    GROUP BY subject_id
),
rebuilds AS (
    SELECT subject_id,
           first_seen <= {NOW} - INTERVAL 40 MINUTE
               AND (first_seen > {NOW} - INTERVAL 60 MINUTE OR coalesce(in_second, false)) AS by_second,
           {NOW} - to_minutes(if(by_second AND NOT coalesce(in_third, false), 40, 20)) AS refreshed_at
    FROM (SELECT subject_id, min(seen_from) AS first_seen FROM dated GROUP BY 1) LEFT JOIN forced USING (subject_id)
)
SELECT subject_id, date, {finite_mean("weight")} AS weight, {finite_mean("body_fat")} AS body_fat, refreshed_at
FROM dated JOIN rebuilds USING (subject_id) WHERE seen_from <= refreshed_at GROUP BY subject_id, date, refreshed_at"""

# Requires SYNC_WINDOWS_CTE, PAYLOADS_CTE and GROUPS_CTE earlier in the WITH clause.
_ITEMS = f"""
items AS (
    SELECT 'summary' AS source, subject_id, fetch_seq || '/' || date AS item_id, date, payload AS body,
           CASE WHEN start_date IS NULL THEN 'unknown_subject' WHEN date < start_date THEN 'late'
                WHEN date > {TODAY} THEN 'future' WHEN malformed THEN 'malformed' END AS reason, weight
    FROM payloads JOIN (SELECT DISTINCT * FROM summary_feed) USING (subject_id, fetch_seq, date)
    LEFT JOIN summary_windows USING (subject_id)
    UNION ALL
    SELECT 'group', subject_id, fetch_seq || '/' || group_pos, g.date, NULL,
           CASE WHEN start_date IS NULL THEN 'unknown_subject' WHEN g.date IS NULL THEN 'undated'
                WHEN g.date < start_date THEN 'late' WHEN g.measured_at > {NOW} THEN 'future' END, weight
    FROM listed_groups g LEFT JOIN weighins USING (subject_id, fetch_seq, group_pos)
    LEFT JOIN group_windows USING (subject_id)
    UNION ALL
    SELECT 'manual', subject_id, entry_seq::VARCHAR, coalesce(date, {TODAY}), NULL,
           CASE WHEN weight IS NULL OR isnan(weight) THEN 'weight_missing' WHEN weight < 30 THEN 'weight_too_low'
                WHEN weight > 200 THEN 'weight_too_high'
                WHEN isnan(body_fat) OR body_fat NOT BETWEEN 0 AND 100 THEN 'body_fat_out_of_range' END, weight
    FROM (SELECT DISTINCT * FROM manual_entries)
)"""

QUARANTINED_INPUT = f"""
WITH {SYNC_WINDOWS_CTE}, {PAYLOADS_CTE}, {GROUPS_CTE}, {DOCUMENTS_CTE}, {_ITEMS}
SELECT source, subject_id, item_id, date, reason, body FROM items WHERE reason IS NOT NULL
UNION ALL
SELECT 'document', subject_id, doc_id, NULL, if(doc IS NULL, 'malformed', 'bad_date'), body
FROM bodies JOIN (SELECT DISTINCT * FROM raw_documents) USING (subject_id, doc_id)
ANTI JOIN usable USING (subject_id, doc_id)"""

RECONCILE_SYNC_RUN = f"""
WITH {ALL_SOURCES}, {_ITEMS},
given AS (
    SELECT subject_id, source, count(*) AS delivered, count(reason) AS rejected,
           count(*) FILTER (reason IS NULL AND weight IS NULL) AS no_weight
    FROM items GROUP BY ALL
),
stored AS (
    SELECT subject_id, source, count(*) FILTER (NOT replaced) AS added, count(*) FILTER (replaced) AS swapped
    FROM written GROUP BY ALL
)
SELECT given.*, coalesce(added, 0) AS inserted, coalesce(swapped, 0) AS replaced,
       delivered - rejected - no_weight - inserted - replaced AS skipped
FROM given LEFT JOIN stored USING (subject_id, source)"""

# The exact serialization of a document body is unspecified, so this selects only the values that must round-trip.
EXPORTED_VALUES = f"""
SELECT subject_id, doc_id, if(source IN ('summary', 'manual'), source, 'group') AS shape, date,
       {finite_or_null("weight")} AS weight, {finite_or_null("body_fat")} AS body_fat,
       CASE WHEN shape <> 'group' THEN ingested_at END AS ingested_at
FROM measurements WHERE date IS NOT NULL"""

_COPIED = "measurements sync_markers summary_feed group_feed manual_entries raw_documents view_requests".split()

ERASE_SUBJECTS = f"""
WITH {DAILY_CTE},
stored AS (
    SELECT 'daily_means' AS table_name, subject_id FROM daily
    {" ".join(f"UNION ALL SELECT '{name}', subject_id FROM {name}" for name in _COPIED)}
)
SELECT table_name, subject_id, erased, count(*) AS rows_before, count(*) FILTER (NOT erased) AS rows_after
FROM (SELECT *, subject_id NOT IN (SELECT subject_id FROM subjects) AS erased FROM stored) GROUP BY ALL"""

_DELIVERED = " UNION ALL ".join(
    f"SELECT subject_id FROM (SELECT DISTINCT * FROM {name})" for name in _COPIED[2:-1]
)

# Accounts are independent of each other, so open accounts get the same rows as in a run with no erasure.
SCREEN_CLOSED_ACCOUNTS = f"""
WITH counted AS (
    SELECT subject_id, 'listed' AS kind FROM subjects
    UNION ALL SELECT subject_id, 'delivered' FROM ({_DELIVERED})
    UNION ALL SELECT subject_id, 'marker' FROM ({RESUME_STOPPED_SYNC})
    UNION ALL SELECT subject_id, 'rejected' FROM ({QUARANTINED_INPUT})
    UNION ALL SELECT subject_id, 'log' FROM (
        SELECT subject_id, doc_id FROM ({SYNC_ALL_SOURCES}) UNION SELECT subject_id, doc_id FROM ({LOAD_RAW_DOCUMENTS})
    )
)
SELECT subject_id, closed, count(*) FILTER (closed AND kind = 'delivered') AS blocked,
       count(*) FILTER (NOT closed AND kind = 'log') AS log_rows,
       count(*) FILTER (NOT closed AND kind = 'marker') AS marker_rows,
       count(*) FILTER (NOT closed AND kind = 'rejected') AS quarantined
FROM (SELECT *, subject_id IN (SELECT subject_id FROM subjects WHERE end_date < '2025-07-24') AS closed FROM counted)
GROUP BY ALL"""
