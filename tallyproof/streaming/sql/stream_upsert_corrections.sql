SELECT
    record_id, correction_id,
    CASE change_type
        WHEN 'replace' THEN if(original_rows > 0, 'updated', 'inserted')
        ELSE if(original_rows > 0, 'deleted', 'absent')
    END AS outcome,
    original_rows,
    if(change_type = 'replace', COLUMNS(['hours_worked', 'hourly_rate', 'calculated_pay', 'pay_status']), NULL) AS '\0'
FROM (
    SELECT *, (SELECT count(*) FROM timesheets WHERE timesheets.record_id = winner.record_id) AS original_rows
    FROM $winning_corrections AS winner
)
