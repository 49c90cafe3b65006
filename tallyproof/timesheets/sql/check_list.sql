-- The checks, with their place in the report and their place among equals in the ranking.
FROM (VALUES
    (1, 'duplicate_record_id', 7),
    (2, 'missing_required_field', 2),
    (3, 'hours_worked_out_of_range', 3),
    (4, 'hourly_rate_below_minimum_wage', 4),
    (5, 'pay_reconciliation_mismatch', 1),
    (6, 'approved_before_submitted', 5),
    (7, 'invalid_campus_code', 6),
    (8, 'invalid_pay_status', 8)
) AS checks (check_no, check_name, tie_no)
