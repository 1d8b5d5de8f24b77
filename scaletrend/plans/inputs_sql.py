"""Common table expressions and SQL helpers shared by the DuckDB reference queries in this package."""

NOW = "TIMESTAMPTZ '2025-11-30 18:00:00+00'"
TODAY = "DATE '2025-11-30'"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def finite_mean(expr: str) -> str:
    return finite_or_null(f"avg({expr}) FILTER (WHERE NOT isnan({expr}))")


def goal_weight_on(date_expr: str, alias: str = "s") -> str:
    """Return SQL for the goal weight of a ``starts`` row on a date, clamping the date to the goal period."""
    elapsed_days = f"least(greatest({date_expr}, {alias}.start_date), {alias}.end_date) - {alias}.start_date"
    return f"""CASE WHEN {alias}.end_date >= {alias}.start_date
        THEN {alias}.start_weight * (1 - {alias}.monthly_rate * ({elapsed_days}) / 30.437::DOUBLE) END"""


def json_number(document: str, path: str) -> str:
    return f"""CASE WHEN json_type({document}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN json_extract({document}, '{path}')::DOUBLE END"""


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


DAILY_CTE = f"""
daily AS (
    SELECT subject_id, date, {finite_mean("weight")} AS weight, {finite_mean("body_fat")} AS body_fat,
           count(*) AS readings, max(ingested_at) AS last_ingested_at
    FROM measurements WHERE date IS NOT NULL GROUP BY subject_id, date
),
weights AS (SELECT * FROM daily WHERE weight IS NOT NULL)"""

FINITE_READINGS_CTE = "readings AS (SELECT * FROM measurements WHERE date IS NOT NULL AND isfinite(weight))"

START_WEIGHTS_CTE = f"""{DAILY_CTE},
nearest AS (
    SELECT subject_id, date AS nearest_date, weight AS nearest_weight FROM weights JOIN subjects USING (subject_id)
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY abs(date - start_date), date) = 1
),
latest AS (
    SELECT subject_id, max(date) AS latest_date, arg_max(weight, date) AS latest_weight FROM weights GROUP BY 1
),
starts AS (
    SELECT s.*, {goal_weight_on("s.end_date")} AS goal_weight
    FROM (
        SELECT * EXCLUDE (start_weight), start_weight AS configured,
               coalesce(start_weight, nearest_weight) AS start_weight
        FROM subjects LEFT JOIN nearest USING (subject_id) LEFT JOIN latest USING (subject_id)
    ) s
),
points AS (
    SELECT subject_id, date, weight, body_fat, date - start_date AS x
    FROM weights JOIN subjects USING (subject_id) WHERE date BETWEEN start_date AND end_date
)"""

SYNC_WINDOWS_CTE = f"""
windows AS (
    SELECT s.subject_id, s.source, m.subject_id IS NOT NULL AS has_marker, m.last_date,
           coalesce(m.last_date, if(s.source = 'summary', DATE '2025-01-01', {TODAY} - 300)) AS start_date
    FROM (SELECT subject_id, unnest(['summary', 'group']) AS source FROM subjects) s
    LEFT JOIN sync_markers m ON m.subject_id = s.subject_id AND m.source = s.source
),
summary_windows AS (SELECT * EXCLUDE (source) FROM windows WHERE source = 'summary'),
group_windows AS (SELECT * EXCLUDE (source) FROM windows WHERE source = 'group')"""

PAYLOADS_CTE = f"""
payloads AS (
    SELECT subject_id, fetch_seq, date, doc IS NULL AS malformed,
           coalesce(json_type(doc, '$.totalAverage') = 'OBJECT', false) AS answered,
           printf('%.2f', nullif({json_number("doc", "$.totalAverage.weight")}, 0) / 1000)::DOUBLE AS weight,
           CASE WHEN weight IS NOT NULL THEN {json_number("doc", "$.totalAverage.bodyFat")} END AS body_fat
    FROM (SELECT DISTINCT subject_id, fetch_seq, date, {json_object("payload")} AS doc FROM summary_feed)
)"""

GROUPS_CTE = """
listed_groups AS (
    SELECT subject_id, fetch_seq, group_pos, to_timestamp(grp.date) AS measured_at,
           timezone('UTC', to_timestamp(grp.date))::DATE AS date, grp.measures AS measures
    FROM (
        SELECT subject_id, fetch_seq, (generate_subscripts(measuregrps, 1) - 1)::INT AS group_pos,
               unnest(measuregrps) AS grp
        FROM (SELECT DISTINCT * FROM group_feed)
    )
),
listed_measures AS (
    SELECT * EXCLUDE (m), m.type AS measure_type, m.value * pow(10, m.unit) AS amount
    FROM (
        SELECT subject_id, fetch_seq, group_pos, (generate_subscripts(measures, 1) - 1)::INT AS measure_pos,
               measured_at, date, unnest(measures) AS m
        FROM listed_groups
    )
),
weighins AS (
    SELECT subject_id, fetch_seq, group_pos, measured_at, date,
           arg_max(amount, measure_pos) FILTER (WHERE measure_type = 1) AS weight,
           arg_max(amount, measure_pos) FILTER (WHERE measure_type = 6) AS body_fat
    FROM listed_measures WHERE amount IS NOT NULL AND measured_at IS NOT NULL
    GROUP BY ALL HAVING weight IS NOT NULL
)"""

DOCUMENTS_CTE = f"""
bodies AS (SELECT DISTINCT subject_id, doc_id, {json_object("body")} AS doc FROM raw_documents),
usable AS (
    SELECT subject_id, doc_id, try_cast(day AS DATE) AS date,
           {json_number("doc", "$.weight")} AS weight, {json_number("doc", "$.bodyFat")} AS body_fat,
           CASE WHEN scraped IS NOT NULL THEN 'summary' WHEN typed IS NOT NULL THEN 'manual' ELSE 'group' END AS source,
           CASE WHEN regexp_full_match(written, '[0-9]{{4}}(-[0-9]{{2}}){{2}}T[0-9:]{{8}}([.][0-9]{{1,6}})?')
                THEN timezone('UTC', try_cast(written AS TIMESTAMP)) END AS ingested_at
    FROM (
        SELECT *, doc ->> '$.date' AS day, doc ->> '$.scraped_at' AS scraped, doc ->> '$.entryTime' AS typed,
               coalesce(scraped, typed) AS written
        FROM bodies
    )
    WHERE strftime(try_cast(day AS DATE), '%Y-%m-%d') = day
)"""
