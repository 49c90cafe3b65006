SELECT
    rule_no, column_name, element_count, missing_count, unexpected_count,
    coalesce(unexpected_percent, 0) AS unexpected_percent, success, bool_and(success) OVER () AS suite_success
FROM $rule_results
