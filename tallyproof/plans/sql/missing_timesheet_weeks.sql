WITH gaps AS (
    SELECT
        employee_id,
        lag(week) OVER (PARTITION BY employee_id ORDER BY week) + 7 AS first_week,
        week - 7 AS last_week,
        (week - first_week) // 7 AS week_count,
        far_off OR lag(far_off) OVER (PARTITION BY employee_id ORDER BY week) AS doubtful
    FROM (
        SELECT
            employee_id,
            date_trunc('week', pay_day)::DATE AS week,
            bool_and((submitted_day < pay_day OR submitted_day - pay_day > 90) IS TRUE) AS far_off
        FROM $typed_timesheets
        WHERE employee_id IS NOT NULL AND pay_day IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY week_count >= 3
),
-- If a gap has a day without an appointment, then its first day or a day after an appointment's end is one.
critical_days AS (
    SELECT employee_id, first_week, first_week AS day FROM gaps
    UNION
    SELECT employee_id, first_week, end_date + 1
    FROM gaps JOIN employees USING (employee_id)
    WHERE end_date + 1 BETWEEN first_week AND last_week + 6
),
unappointed_days AS (
    FROM critical_days ANTI JOIN employees
        ON employees.employee_id = critical_days.employee_id
        AND day BETWEEN coalesce(start_date, day) AND coalesce(end_date, day)
)
FROM gaps ANTI JOIN unappointed_days USING (employee_id, first_week)
