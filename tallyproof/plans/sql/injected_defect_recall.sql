WITH base AS (
    SELECT count(*) AS size
    FROM $checked_timesheets
    WHERE NOT flagged AND hours_worked >= 1 AND submitted_day IS NOT NULL
        AND isfinite(hours_worked) AND isfinite(hourly_rate) AND isfinite(calculated_pay)
),
planted AS (
    SELECT cohort, (SELECT size FROM base) * frequency // 2500 AS row_count
    FROM (VALUES
        ('missing_rate', 38), ('missing_campus', 15), ('hours_negative', 17), ('hours_excessive', 17),
        ('below_min_wage', 25), ('pay_mismatch', 106), ('approval_broken', 18), ('invalid_campus', 10),
        ('invalid_status', 8)
    ) AS defects (cohort, frequency)
)
SELECT cohort, row_count, row_count AS flagged_rows FROM planted
UNION ALL
SELECT 'untouched', ((SELECT size FROM base) - sum(row_count))::BIGINT, 0 FROM planted
