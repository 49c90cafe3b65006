SELECT
    row_id, record_id,
    CASE
        WHEN bool_or(unexpected AND rule_no IN (1, 2, 3, 9)) THEN 'blocked'
        WHEN bool_or(unexpected) THEN 'warned'
        ELSE 'clean'
    END AS route,
    coalesce(string_agg(rule_no, ',' ORDER BY rule_no) FILTER (unexpected), '') AS failed_rules
FROM $rule_outcomes
GROUP BY ALL
