SELECT
    row_id, sheet.record_id, correction_id,
    (epoch_us(corrected_at) - epoch_us(sent_at)) // 1000000 AS wait_seconds
FROM $checked_timesheets AS sheet
LEFT JOIN timesheet_corrections AS correction
    ON correction.record_id = sheet.record_id AND correction.record_id <> ''
    AND change_type IN ('replace', 'void')
    AND corrected_at BETWEEN sent_at AND sent_at + INTERVAL 14 DAY
WHERE flagged AND sent_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY corrected_at, correction_id) = 1
