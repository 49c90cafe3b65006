SELECT
    row_id,
    if(bad_fields = '', 'loaded', 'quarantined') AS outcome,
    bad_fields,
    if(bad_fields = '', hours_worked, NULL) AS hours_worked,
    if(bad_fields = '', hourly_rate, NULL) AS hourly_rate,
    if(bad_fields = '', calculated_pay, NULL) AS calculated_pay
FROM $parsed_records
