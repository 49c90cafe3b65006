SELECT
    boss AS supervisor_id, count(DISTINCT member) AS line_size,
    count(row_id) AS row_count, count(*) FILTER (flagged) AS flagged_rows
FROM $reporting_links LEFT JOIN $checked_timesheets AS sheet ON sheet.supervisor_id = member
GROUP BY boss
