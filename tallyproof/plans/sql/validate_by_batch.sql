WITH outcomes AS (
    SELECT
        batch_id, rule_no,
        if(
            rule_no = 2 AND record_id IS NOT NULL,
            count(*) OVER (PARTITION BY rule_no, batch_id, record_id) > 1,
            unexpected
        ) AS unexpected
    FROM $rule_outcomes
)
SELECT *, bool_and(success) OVER (PARTITION BY batch_id) AS batch_success
FROM (
    SELECT
        batch_id, rule_no,
        count(*) AS element_count,
        count(*) - count(unexpected) AS missing_count,
        count(*) FILTER (unexpected) AS unexpected_count,
        coalesce(count(*) FILTER (NOT unexpected) / nullif(count(unexpected), 0) >= min(mostly), true) AS success
    FROM outcomes JOIN $rule_list USING (rule_no)
    GROUP BY ALL
)
