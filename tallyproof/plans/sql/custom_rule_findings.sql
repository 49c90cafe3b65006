WITH typed AS $typed_timesheets
SELECT row_id, 'malformed_date' AS rule_name, record_id
FROM typed
WHERE (pay_period_end IS NOT NULL AND pay_day IS NULL)
    OR (submitted_date IS NOT NULL AND submitted_day IS NULL)
    OR (approved_date IS NOT NULL AND approved_day IS NULL)
UNION ALL
SELECT row_id, 'submitted_out_of_window', record_id FROM typed WHERE submitted_day - pay_day NOT BETWEEN 0 AND 3
UNION ALL
SELECT row_id, 'self_contradicting_record', record_id
FROM typed
WHERE record_id <> ''
QUALIFY count(DISTINCT pay_status) OVER (PARTITION BY record_id) > 1
