"""DuckDB reference SQL for the data quality checks on the measurement log."""

from scaletrend.plans.inputs_sql import FINITE_READINGS_CTE, TODAY

DOC_ID_AUDIT = """
WITH stored_days AS (
    SELECT subject_id, date, count(*) AS stored_rows, date || '_' || (count(*) + 1) AS next_id,
           count(*) FILTER (WHERE regexp_replace(doc_id, '_[0-9]+$', '') <> date::VARCHAR) AS foreign_ids
    FROM measurements WHERE date IS NOT NULL GROUP BY subject_id, date
)
SELECT d.subject_id, d.date, stored_rows, next_id, m.doc_id IS NOT NULL AS next_id_taken, foreign_ids
FROM stored_days d LEFT JOIN measurements m ON m.subject_id = d.subject_id AND m.doc_id = d.next_id
WHERE next_id_taken OR foreign_ids > 0"""

MARKER_DRIFT = f"""
WITH stored AS (
    SELECT subject_id, source, max(date) AS stored_date FROM measurements WHERE date IS NOT NULL GROUP BY ALL
)
SELECT subject_id, source, last_date AS marker_date, stored_date,
       CASE WHEN last_date IS NULL THEN 'no_marker' WHEN stored_date IS NULL THEN 'no_rows'
            WHEN last_date < stored_date THEN 'behind' WHEN last_date > stored_date THEN 'ahead'
            ELSE 'in_step' END AS status,
       ({TODAY} - last_date)::INT AS idle_days
FROM sync_markers FULL JOIN stored USING (subject_id, source) WHERE source IN ('summary', 'group')"""

SOURCE_AGREEMENT = f"""
WITH {FINITE_READINGS_CTE}, means AS (SELECT subject_id, date, source, avg(weight) AS mean FROM readings GROUP BY ALL)
SELECT subject_id, a.source AS source_a, b.source AS source_b, count(*) AS shared_days,
       avg(a.mean - b.mean) AS mean_diff, avg(abs(a.mean - b.mean)) AS mean_abs_diff,
       max(abs(a.mean - b.mean)) AS max_abs_diff
FROM means a JOIN means b USING (subject_id, date) WHERE a.source < b.source GROUP BY ALL"""

SUMMARY_REVISIONS = f"""
WITH {FINITE_READINGS_CTE},
aged AS (
    SELECT *, CASE WHEN source = 'summary' THEN row_number() OVER (
        PARTITION BY subject_id, date, source ORDER BY ingested_at DESC NULLS LAST, doc_id DESC) END AS age
    FROM readings
)
SELECT subject_id, date, count(age) AS versions, arg_max(weight, age) AS first_weight,
       arg_min(weight, age) AS final_weight, avg(weight) AS mean_all,
       avg(weight) FILTER (WHERE coalesce(age, 1) = 1) AS mean_final
FROM aged GROUP BY subject_id, date HAVING count(age) >= 2"""

OUTLIER_READINGS = f"""
WITH {FINITE_READINGS_CTE},
day_values AS (SELECT subject_id, date, median(weight) AS value FROM readings GROUP BY ALL),
expectations AS (
    SELECT subject_id, a.date, median(b.value) AS expected, count(*) AS nearby_days
    FROM day_values a JOIN day_values b USING (subject_id) WHERE abs(a.date - b.date) BETWEEN 1 AND 7 GROUP BY ALL
)
SELECT subject_id, doc_id, date, weight, expected, nearby_days
FROM readings JOIN expectations USING (subject_id, date)
WHERE nearby_days >= 3 AND abs(weight - expected) > abs(expected) / 10 + 1e-9"""

SPLIT_SHARED_ACCOUNTS = """
WITH RECURSIVE used AS (SELECT subject_id, weight FROM measurements WHERE isfinite(weight) AND weight > 0),
passes AS (
    SELECT subject_id, 0 AS pass, min(weight) AS low_weight, max(weight) AS high_weight,
           0::BIGINT AS low_rows, 0::BIGINT AS high_rows
    FROM used GROUP BY subject_id HAVING max(weight) - min(weight) > 1e-6
    UNION ALL
    SELECT subject_id, pass + 1, avg(weight) FILTER (WHERE low), avg(weight) FILTER (WHERE NOT low),
           count(*) FILTER (WHERE low), count(*) FILTER (WHERE NOT low)
    FROM (
        SELECT subject_id, pass, weight, weight <= (low_weight + high_weight) / 2 + 1e-9 AS low
        FROM passes JOIN used USING (subject_id) WHERE pass < 20
    ) GROUP BY subject_id, pass
)
SELECT * EXCLUDE (pass) FROM passes WHERE pass = 20"""
