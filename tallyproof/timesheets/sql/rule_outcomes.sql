-- One row per timesheet and expectation. "unexpected" is null where the value counts as missing.
SELECT *, generate_subscripts(outcomes, 1)::INT AS rule_no, unnest(outcomes) AS unexpected
FROM (
    SELECT *, [
        record_id IS NULL,
        if(record_id IS NULL, NULL, count(*) OVER (PARTITION BY record_id) > 1),
        hourly_rate IS NULL,
        hourly_rate < 7.25,
        campus IS NULL,
        if(campus IS NULL, NULL, campus NOT IN (FROM valid_campuses)),
        NOT (hours_worked > 0 AND hours_worked <= 40),
        pay_status NOT IN ('Approved', 'Pending', 'Rejected', 'Processing'),
        (abs(gap) <= 0.02) IS NOT TRUE,
        (approved_day >= submitted_day) IS NOT TRUE
    ] AS outcomes
    FROM $typed_timesheets
)
