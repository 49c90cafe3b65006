SELECT
    sent_at::DATE AS sent_day, rule_no,
    count(unexpected) AS checked_count,
    count(*) FILTER (unexpected) AS unexpected_count,
    coalesce(count(*) FILTER (NOT unexpected) / nullif(count(unexpected), 0) >= min(mostly), true) AS success
FROM $rule_outcomes JOIN $rule_list USING (rule_no)
WHERE rule_no <> 2 AND sent_at IS NOT NULL
GROUP BY ALL
