SELECT row_id, issue_type, record_id, employee_id, supervisor_id
FROM (
    SELECT *, unnest([
        if(
            employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees),
            'unknown_employee', NULL
        ),
        if(
            supervisor_id IS NOT NULL AND supervisor_id NOT IN (SELECT supervisor_id FROM supervisors),
            'unknown_supervisor', NULL
        ),
        if(
            pay_day IS NOT NULL AND (
                SELECT bool_and(coalesce(pay_day < start_date OR pay_day > end_date, false))
                FROM employees
                WHERE employees.employee_id = sheet.employee_id
            ),
            'outside_appointment', NULL
        )
    ]) AS issue_type
    FROM $typed_timesheets AS sheet
)
WHERE issue_type IS NOT NULL
