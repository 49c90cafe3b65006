-- The first 20 unexpected values of each expectation.
SELECT
    rule_no,
    (row_number() OVER (PARTITION BY rule_no ORDER BY row_id))::INT AS sample_no,
    row_id,
    CASE rule_no WHEN 2 THEN record_id WHEN 6 THEN campus WHEN 8 THEN pay_status
        WHEN 9 THEN 'false' WHEN 10 THEN 'false' END AS value_text,
    CASE rule_no WHEN 4 THEN hourly_rate WHEN 7 THEN hours_worked END AS value_number
FROM $rule_outcomes
WHERE unexpected
QUALIFY sample_no <= 20
