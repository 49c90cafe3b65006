-- The counts, percentages and verdict of each expectation on the whole table.
SELECT
    *,
    if(rule_no IN (1, 3, 5), NULL, element_count - checked_count) AS missing_count,
    missing_count / nullif(element_count, 0) * 100 AS missing_percent,
    unexpected_count / nullif(checked_count, 0) * 100 AS unexpected_percent,
    unexpected_count / nullif(element_count, 0) * 100 AS unexpected_percent_total,
    checked_count = 0 OR (checked_count - unexpected_count) / checked_count >= mostly AS success
FROM (
    SELECT
        rule_no, expectation_type, column_name, mostly,
        count(row_id) AS element_count,
        count(unexpected) AS checked_count,
        count(*) FILTER (unexpected) AS unexpected_count
    FROM $rule_list LEFT JOIN $rule_outcomes USING (rule_no)
    GROUP BY ALL
)
