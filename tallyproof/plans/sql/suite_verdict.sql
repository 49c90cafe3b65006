SELECT
    bool_and(success) AS success,
    (SELECT count(*) FROM timesheets) AS row_count,
    count(*) FILTER (NOT success AND rule_no IN (1, 2, 3, 9)) AS failed_blockers,
    count(*) FILTER (NOT success AND rule_no NOT IN (1, 2, 3, 9)) AS failed_thresholds
FROM $rule_results
