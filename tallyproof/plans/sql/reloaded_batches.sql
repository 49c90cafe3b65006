WITH copies AS (
    SELECT batch_id, first(batch_id) OVER same_content AS source_batch_id
    FROM $typed_timesheets
    WHERE record_id <> ''
    WINDOW same_content AS (
        PARTITION BY record_id, employee_id, employee_name, campus, department, pay_period_end, hours_worked,
            hourly_rate, calculated_pay, pay_status, submitted_date, approved_date, supervisor_id
        ORDER BY row_id
    )
    QUALIFY batch_id <> source_batch_id
)
SELECT batch_id, source_batch_id, count(*) AS copied_rows, source_rows, copied_rows / source_rows AS copied_share
FROM copies
JOIN (SELECT batch_id AS source_batch_id, count(*) AS source_rows FROM timesheets GROUP BY ALL) USING (source_batch_id)
GROUP BY batch_id, source_batch_id, source_rows
