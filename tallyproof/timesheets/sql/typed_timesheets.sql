-- The timesheets with NaN as null, their valid dates, and the gap between their pay and hours times rate.
SELECT
    * REPLACE (
        if(isnan(hours_worked), NULL, hours_worked) AS hours_worked,
        if(isnan(hourly_rate), NULL, hourly_rate) AS hourly_rate,
        if(isnan(calculated_pay), NULL, calculated_pay) AS calculated_pay
    ),
    if(pay_period_end SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(pay_period_end AS DATE), NULL) AS pay_day,
    if(submitted_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(submitted_date AS DATE), NULL) AS submitted_day,
    if(approved_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(approved_date AS DATE), NULL) AS approved_day,
    if(
        isnan(calculated_pay - hours_worked * hourly_rate), NULL, calculated_pay - hours_worked * hourly_rate
    ) AS gap
FROM timesheets
