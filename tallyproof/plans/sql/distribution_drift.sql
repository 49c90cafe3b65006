WITH readings AS (
    SELECT campus, measure, date_trunc('month', pay_day) AS month, value
    FROM $typed_timesheets UNPIVOT (value FOR measure IN (hours_worked, hourly_rate, calculated_pay))
    WHERE isfinite(value) AND pay_day IS NOT NULL AND campus IN (FROM valid_campuses)
),
shares AS (
    SELECT
        campus, measure, month,
        count(*) FILTER (is_current) OVER whole AS value_count,
        count(*) FILTER (NOT is_current) OVER whole AS previous_count,
        count(*) FILTER (is_current) OVER (whole ORDER BY value) AS current_so_far,
        count(*) FILTER (NOT is_current) OVER (whole ORDER BY value) AS previous_so_far
    FROM (
        SELECT *, true AS is_current FROM readings
        UNION ALL
        SELECT * REPLACE (month + INTERVAL 1 MONTH AS month), false FROM readings
    )
    WINDOW whole AS (PARTITION BY campus, measure, month)
)
SELECT
    campus, measure, left(month::TEXT, 7) AS pay_month, value_count, previous_count,
    max(abs(current_so_far / value_count - previous_so_far / previous_count)) AS drift
FROM shares
WHERE value_count > 0 AND previous_count > 0
GROUP BY ALL
