SELECT
    rule_no, expectation_type, element_count AS row_count, missing_percent,
    if(missing_count IS NULL, NULL, unexpected_percent_total) AS unexpected_percent_total,
    if(missing_count IS NULL, NULL, unexpected_percent) AS unexpected_percent_nonmissing,
    least(unexpected_count, 20)::INT AS sample_size
FROM $rule_results
