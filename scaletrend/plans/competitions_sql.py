"""DuckDB reference SQL for the queries that compare subjects."""

from scaletrend.plans.inputs_sql import START_WEIGHTS_CTE, TODAY

COMPETITION_OVERVIEW = f"""
WITH {START_WEIGHTS_CTE},
spans AS (
    SELECT subject_id, min(date) AS first_day, max(date) AS last_day, sum(readings) AS dated_rows FROM daily GROUP BY 1
),
point_counts AS (SELECT subject_id, count(*) AS n FROM points GROUP BY 1)
SELECT competition_id, count(*) AS members, count(*) FILTER (WHERE is_anchor) AS anchors,
       count(*) FILTER (WHERE dated_rows IS NULL) AS no_data,
       count(*) FILTER (WHERE dated_rows IS NOT NULL AND start_weight IS NULL) AS no_baseline,
       count(*) FILTER (WHERE n >= 3) AS with_trend, min(first_day) AS first_date, max(last_day) AS last_date,
       coalesce(sum(dated_rows), 0)::BIGINT AS readings
FROM starts LEFT JOIN spans USING (subject_id) LEFT JOIN point_counts USING (subject_id) GROUP BY competition_id"""

COMPETITION_LEADERBOARD = f"""
WITH {START_WEIGHTS_CTE},
scores AS (
    SELECT subject_id, competition_id,
           100 * (start_weight - latest_weight) / (start_weight - goal_weight) AS pct_of_goal
    FROM starts WHERE latest_weight IS NOT NULL AND end_date > start_date AND start_weight <> goal_weight
)
SELECT *, rank() OVER (PARTITION BY competition_id ORDER BY round(pct_of_goal, 6) DESC)::INT AS place,
       count(*) OVER (PARTITION BY competition_id) AS ranked_members,
       max(pct_of_goal) OVER (PARTITION BY competition_id) - pct_of_goal AS behind_leader
FROM scores"""

DAILY_STANDINGS = f"""
WITH {START_WEIGHTS_CTE},
spine AS (
    SELECT *, start_date + unnest(generate_series(0, least(end_date, {TODAY}) - start_date))::INT AS date
    FROM starts WHERE start_weight <> goal_weight
),
scores AS (
    SELECT s.subject_id, s.date, competition_id, w.weight,
           100 * (start_weight - w.weight) / (start_weight - goal_weight) AS pct_of_goal
    FROM spine s ASOF JOIN weights w ON w.subject_id = s.subject_id AND w.date <= s.date
),
places AS (
    SELECT *, rank() OVER (PARTITION BY competition_id, date ORDER BY round(pct_of_goal, 6) DESC)::INT AS place
    FROM scores
)
SELECT *, lag(place) OVER (PARTITION BY subject_id ORDER BY date) - place AS places_gained FROM places"""

FOLLOWER_VS_ANCHOR = f"""
WITH {START_WEIGHTS_CTE},
anchors AS (
    SELECT * FROM starts WHERE is_anchor QUALIFY subject_id = min(subject_id) OVER (PARTITION BY competition_id)
),
compared AS (
    SELECT f.subject_id, p.date, a.subject_id AS anchor_id,
           p.weight * a.start_weight / f.start_weight AS scaled_weight, w.weight AS anchor_weight,
           CASE WHEN abs(scaled_weight - w.weight) <= 1e-9 THEN 'tie'
                WHEN scaled_weight < w.weight THEN 'follower' ELSE 'anchor' END AS leader
    FROM starts f
    JOIN anchors a ON a.competition_id = f.competition_id AND a.subject_id <> f.subject_id
    JOIN points p ON p.subject_id = f.subject_id
    JOIN weights w ON w.subject_id = a.subject_id AND w.date = p.date
    WHERE f.start_weight <> 0
)
SELECT *, coalesce(leader <> lag(leader) OVER (PARTITION BY subject_id, leader = 'tie' ORDER BY date), false)
              AS lead_changed
FROM compared"""

COHORT_PROGRESS_ROLLUP = f"""
WITH {START_WEIGHTS_CTE},
labelled AS (
    SELECT strftime(start_date, '%Y-%m') AS start_month, if(is_anchor, 'anchor', 'follower') AS part,
           start_weight - latest_weight AS loss, latest_weight <= goal_weight + 1e-9 AS reached
    FROM starts
)
SELECT coalesce(start_month, 'all') AS cohort, coalesce(part, 'all') AS member_role, count(*) AS members,
       count(loss) AS measured, avg(loss) AS mean_loss, median(loss) AS median_loss,
       count(*) FILTER (WHERE reached) AS reached_goal
FROM labelled GROUP BY ROLLUP (start_month, part)"""

HEAVY_WRITERS = """
SELECT month_start, subject_id, sum(n) OVER (PARTITION BY month_start)::BIGINT AS month_rows, n AS estimated_rows
FROM (
    SELECT date_trunc('month', date)::DATE AS month_start, subject_id, count(*) AS n
    FROM measurements WHERE date IS NOT NULL GROUP BY ALL
) QUALIFY 100 * n >= month_rows"""
