-- The names of the row checks that the enclosing query's row fails. The row must have NaN as null.
SELECT list_filter([
    if(hourly_rate IS NULL OR campus IS NULL OR campus SIMILAR TO ' *', 'missing_required_field', NULL),
    if(hours_worked <= 0 OR hours_worked > 40, 'hours_worked_out_of_range', NULL),
    if(hourly_rate < 7.25, 'hourly_rate_below_minimum_wage', NULL),
    if(abs(gap) > 0.02, 'pay_reconciliation_mismatch', NULL),
    if(approved_date < submitted_date, 'approved_before_submitted', NULL),
    if(campus IS NOT NULL AND campus NOT IN (FROM valid_campuses), 'invalid_campus_code', NULL),
    if(pay_status NOT IN ('Approved', 'Pending', 'Rejected', 'Processing'), 'invalid_pay_status', NULL)
], lambda name: name IS NOT NULL)
