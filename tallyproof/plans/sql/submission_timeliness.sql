SELECT
    campus, strftime(pay_day, '%Y-%m') AS pay_month,
    count(*) AS row_count,
    count(*) FILTER (submitted_day < pay_day) AS early_rows,
    count(*) FILTER (submitted_day BETWEEN pay_day AND pay_day + 3) AS punctual_rows,
    count(*) FILTER (submitted_day > pay_day + 3) AS late_rows,
    count(*) FILTER (pay_day IS NULL OR submitted_day IS NULL) AS undated_rows,
    avg((submitted_day BETWEEN pay_day AND pay_day + 3)::INT) AS on_time_share
FROM $typed_timesheets
GROUP BY ALL
