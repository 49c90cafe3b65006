WITH checked AS $checked_timesheets, checks AS (FROM $check_totals WHERE check_no > 1)
SELECT *, both_rows::DOUBLE * (SELECT count(*) FROM timesheets) / nullif(rows_a * rows_b, 0) AS lift
FROM (
    SELECT
        a.check_name AS check_a, b.check_name AS check_b, a.failing_rows AS rows_a, b.failing_rows AS rows_b,
        (SELECT count(*) FROM checked WHERE list_has_all(failed, [a.check_name, b.check_name])) AS both_rows
    FROM checks AS a JOIN checks AS b ON a.check_name < b.check_name
)
