WITH weeks AS (
    SELECT
        campus, date_trunc('week', pay_day)::DATE AS week_start,
        count(*) AS row_count, count(*) FILTER (flagged) AS flagged_rows
    FROM $checked_timesheets
    WHERE pay_day IS NOT NULL AND campus IN (FROM valid_campuses)
    GROUP BY ALL
)
SELECT
    *,
    flagged_rows / row_count AS flagged_share,
    (
        SELECT sum(earlier.flagged_rows) / sum(earlier.row_count)
        FROM weeks AS earlier
        WHERE earlier.campus = weeks.campus AND weeks.week_start - earlier.week_start IN (7, 14, 21, 28)
    ) AS prior_share
FROM weeks
