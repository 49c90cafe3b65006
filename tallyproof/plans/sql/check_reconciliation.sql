SELECT
    row_id, record_id, employee_id, hours_worked, hourly_rate, calculated_pay,
    round(try_cast(hours_worked * hourly_rate AS DECIMAL(28, 6)), 2)::DOUBLE AS expected_pay,
    round(try_cast(gap AS DECIMAL(28, 6)), 2)::DOUBLE AS variance
FROM $row_findings
WHERE check_name = 'pay_reconciliation_mismatch'
ORDER BY abs(gap) DESC
