SELECT
    CASE grouping(campus, department) WHEN 0 THEN 'department' WHEN 1 THEN 'campus' ELSE 'total' END AS grain,
    campus, department,
    count(*) AS row_count,
    count(*) FILTER (flagged) AS flagged_rows,
    (row_count - flagged_rows) / row_count * 100 AS clean_percent
FROM $checked_timesheets
GROUP BY ROLLUP (campus, department)
HAVING count(*) > 0
