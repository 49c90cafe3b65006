SELECT
    check_name,
    (row_number() OVER (ORDER BY failing_rows, tie_no))::INT AS rank_no,
    failing_rows,
    (SELECT count(*) FROM timesheets) AS total_rows
FROM $check_totals
