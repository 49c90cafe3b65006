WITH sheets AS (
    SELECT
        campus, failed,
        date_trunc('week', sent_at)::DATE AS week,
        count(*) OVER (PARTITION BY campus, week) AS week_rows
    FROM $checked_timesheets
    WHERE sent_at IS NOT NULL AND campus IN (FROM valid_campuses)
),
breaches AS (
    SELECT
        campus, check_name, week, week_rows, count(*) AS failing,
        week - 7 * (row_number() OVER (PARTITION BY campus, check_name ORDER BY week))::INT AS spell
    FROM (SELECT *, unnest(failed) AS check_name FROM sheets)
    GROUP BY campus, check_name, week, week_rows
    HAVING failing * 20 > week_rows
)
SELECT
    campus, check_name, min(week) AS first_week, max(week) AS last_week,
    sum(week_rows)::BIGINT AS row_count, sum(failing)::BIGINT AS failing_rows
FROM breaches
GROUP BY campus, check_name, spell
