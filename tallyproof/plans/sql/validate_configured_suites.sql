WITH typed AS $typed_timesheets,
cells AS (
    SELECT column_name, text FROM typed UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        record_id, employee_id, employee_name, campus, department, pay_period_end,
        pay_status, submitted_date, approved_date, supervisor_id
    ))
    UNION ALL BY NAME
    SELECT column_name, number
    FROM typed UNPIVOT INCLUDE NULLS (number FOR column_name IN (hours_worked, hourly_rate, calculated_pay))
),
value_counts AS (SELECT *, text IS NULL AND number IS NULL AS is_null, count(*) AS n FROM cells GROUP BY ALL),
rules AS (
    SELECT
        *,
        coalesce(mostly, 1) AS share,
        column_name IN ('hours_worked', 'hourly_rate', 'calculated_pay') AS on_measure,
        column_name IN (
            'record_id', 'employee_id', 'employee_name', 'campus', 'department', 'pay_period_end',
            'pay_status', 'submitted_date', 'approved_date', 'supervisor_id'
        ) AS on_text,
        (share BETWEEN 0 AND 1 AND CASE
            WHEN kind IN ('not_null', 'unique') THEN on_measure OR on_text
            WHEN kind = 'between' THEN on_measure AND coalesce(min_value, max_value) IS NOT NULL
            WHEN kind = 'in_set' THEN on_text AND len(value_set) = list_count(value_set)
        END) IS TRUE AS usable
    FROM expectation_rules
),
counts AS (
    SELECT
        rule_id, share,
        coalesce(sum(n) FILTER (kind = 'not_null' OR NOT is_null), 0)::BIGINT AS checked_count,
        coalesce(sum(n) FILTER (CASE kind
            WHEN 'not_null' THEN is_null
            WHEN 'unique' THEN NOT is_null AND n > 1
            WHEN 'between' THEN number < min_value OR number > max_value OR (strict_min AND number = min_value)
            ELSE NOT is_null AND NOT list_contains(value_set, text)
        END), 0)::BIGINT AS unexpected_count
    FROM rules LEFT JOIN value_counts USING (column_name)
    WHERE usable
    GROUP BY ALL
)
SELECT
    rule_id, suite_name, usable, checked_count, unexpected_count,
    checked_count = 0 OR (checked_count - unexpected_count) / checked_count >= counts.share AS success
FROM rules LEFT JOIN counts USING (rule_id)
