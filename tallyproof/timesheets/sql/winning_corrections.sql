-- The correction that is in force for each record, with NaN as null.
SELECT
    * REPLACE (
        if(isnan(hours_worked), NULL, hours_worked) AS hours_worked,
        if(isnan(hourly_rate), NULL, hourly_rate) AS hourly_rate,
        if(isnan(calculated_pay), NULL, calculated_pay) AS calculated_pay
    ),
    if(
        isnan(calculated_pay - hours_worked * hourly_rate), NULL, calculated_pay - hours_worked * hourly_rate
    ) AS gap
FROM timesheet_corrections
WHERE change_type IN ('replace', 'void') AND record_id <> ''
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY corrected_at DESC NULLS LAST, correction_id DESC) = 1
