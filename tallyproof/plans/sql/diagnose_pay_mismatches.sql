SELECT
    row_id, record_id,
    CASE
        WHEN paid = 0 THEN 'zero_pay'
        WHEN due = 0 THEN 'nothing_due'
        WHEN abs(paid + due) <= 0.02 THEN 'wrong_sign'
        WHEN list_bool_or([
            least(abs(paid - due * shift), abs(paid * shift - due)) <= 0.02::DOUBLE * shift FOR shift IN [10, 100]
        ]) THEN 'misplaced_decimal'
        WHEN paid < due THEN 'underpaid'
        ELSE 'overpaid'
    END AS cause,
    paid / nullif(due, 0) AS pay_ratio
FROM (SELECT *, calculated_pay AS paid, hours_worked * hourly_rate AS due FROM timesheets)
WHERE isfinite(hours_worked) AND isfinite(hourly_rate) AND isfinite(paid) AND abs(paid - due) > 0.02
