SELECT
    column_name, mostly, element_count, missing_count, unexpected_count,
    missing_percent, unexpected_percent, unexpected_percent_total, success
FROM $rule_results
WHERE rule_no IN (4, 7)
