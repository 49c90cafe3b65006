WITH layers AS (
    SELECT row_id, record_id, unnest([
        {topic: 'duplicate', by_check: id_rows > 1, by_expectation: id_rows > 1 AND record_id IS NOT NULL},
        {
            topic: 'required',
            by_check: 'missing_required_field' IN failed,
            by_expectation: hourly_rate IS NULL OR campus IS NULL
        },
        {
            topic: 'reconciliation',
            by_check: 'pay_reconciliation_mismatch' IN failed,
            by_expectation: (abs(gap) <= 0.02) IS NOT TRUE
        },
        {
            topic: 'sequence',
            by_check: 'approved_before_submitted' IN failed,
            by_expectation: (approved_day >= submitted_day) IS NOT TRUE
        }
    ], recursive := true)
    FROM (SELECT *, count(*) OVER (PARTITION BY record_id) AS id_rows FROM $checked_timesheets)
)
SELECT row_id, topic, record_id, if(by_check, 'check', 'expectation') AS flagged_by
FROM layers
WHERE by_check <> by_expectation
