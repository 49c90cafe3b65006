SELECT
    campus,
    if(pay_day IS NULL, NULL, pay_period_end[:7]) AS pay_month,
    count(*) AS row_count,
    count(*) FILTER (isfinite(gap) IS NOT TRUE) AS unchecked_rows,
    count(*) FILTER (isfinite(gap) AND gap < -0.02) AS underpaid_rows,
    count(*) FILTER (isfinite(gap) AND gap > 0.02) AS overpaid_rows,
    coalesce(sum(-gap) FILTER (isfinite(gap) AND gap < -0.02), 0) AS underpaid_amount,
    coalesce(sum(gap) FILTER (isfinite(gap) AND gap > 0.02), 0) AS overpaid_amount
FROM $typed_timesheets
GROUP BY ALL
