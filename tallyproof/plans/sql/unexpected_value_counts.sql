SELECT
    rule_no,
    (row_number() OVER (PARTITION BY rule_no ORDER BY count(*) DESC, value_number, value_text))::INT AS rank_no,
    value_text, value_number, count(*) AS value_count
FROM $first_unexpected
GROUP BY rule_no, value_text, value_number
