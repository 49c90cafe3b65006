WITH copies AS (
    SELECT
        record_id, calculated_pay,
        row_id > min(row_id) OVER (PARTITION BY record_id) AS is_extra,
        [
            employee_id, employee_name, campus, department, pay_period_end,
            (hours_worked + 0.0)::TEXT, (hourly_rate + 0.0)::TEXT, (calculated_pay + 0.0)::TEXT,
            pay_status, submitted_date, approved_date, supervisor_id
        ] AS cells
    FROM $typed_timesheets
    WHERE record_id <> ''
    QUALIFY count(*) OVER (PARTITION BY record_id) > 1
),
records AS (
    SELECT
        record_id, count(*) AS occurrence_count, list(DISTINCT cells) AS versions,
        coalesce(sum(calculated_pay) FILTER (is_extra), 0) AS extra_pay
    FROM copies
    GROUP BY ALL
)
SELECT
    record_id, occurrence_count, len(versions) AS version_count,
    coalesce(array_to_string(list_filter(
        [
            'employee_id', 'employee_name', 'campus', 'department', 'pay_period_end', 'hours_worked', 'hourly_rate',
            'calculated_pay', 'pay_status', 'submitted_date', 'approved_date', 'supervisor_id'
        ],
        lambda name, place: list_bool_or([cells[place] IS DISTINCT FROM versions[1][place] FOR cells IN versions])
    ), ','), '') AS differing_fields,
    extra_pay
FROM records
