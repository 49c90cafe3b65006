WITH findings AS (
    SELECT
        employee_id, check_name, date_trunc('week', pay_day)::DATE AS week,
        week - 7 * (dense_rank() OVER (PARTITION BY employee_id, check_name ORDER BY week))::INT AS streak
    FROM $row_findings
    WHERE employee_id <> '' AND pay_day IS NOT NULL
)
SELECT
    employee_id, check_name, min(week) AS first_week, max(week) AS last_week,
    count(DISTINCT week) AS week_count, count(*) AS failing_rows
FROM findings
GROUP BY employee_id, check_name, streak
HAVING week_count >= 3
