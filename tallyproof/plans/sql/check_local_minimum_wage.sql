SELECT
    row_id, record_id, campus, hourly_rate, applicable_rate,
    if(hours_worked > 0, (applicable_rate - hourly_rate) * hours_worked, NULL) AS back_pay
FROM (
    SELECT *, greatest(7.25, (
        SELECT min_rate
        FROM wage_floors
        WHERE wage_floors.campus = sheet.campus AND effective_date <= pay_day AND NOT isnan(min_rate)
        ORDER BY effective_date DESC, floor_id DESC
        LIMIT 1
    )) AS applicable_rate
    FROM $typed_timesheets AS sheet
)
WHERE hourly_rate < applicable_rate
