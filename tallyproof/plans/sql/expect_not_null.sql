SELECT column_name, mostly, element_count, unexpected_count, unexpected_percent, success
FROM $rule_results
WHERE rule_no IN (1, 3, 5)
