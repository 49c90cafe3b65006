WITH typed AS $typed_timesheets,
texts AS (
    SELECT {
        null_count: count(*) - count(COLUMNS(*)),
        distinct_count: count(DISTINCT COLUMNS(*)),
        blank_count: count(nullif(COLUMNS(*) SIMILAR TO ' *', false)),
        max_length: max(length(COLUMNS(*)))::INT
    } AS '\0'
    FROM (SELECT * EXCLUDE (row_id, hours_worked, hourly_rate, calculated_pay, batch_id, sent_at) FROM timesheets)
),
measures AS (
    SELECT {
        null_count: count(*) - count(COLUMNS(*)),
        distinct_count: count(DISTINCT COLUMNS(*)),
        min_value: min(if(isfinite(COLUMNS(*)), COLUMNS(*), NULL)),
        max_value: max(if(isfinite(COLUMNS(*)), COLUMNS(*), NULL)),
        mean_value: avg(if(isfinite(COLUMNS(*)), COLUMNS(*), NULL))
    } AS '\0'
    FROM (SELECT hours_worked, hourly_rate, calculated_pay FROM typed)
)
SELECT column_name, (SELECT count(*) FROM timesheets) AS row_count, * EXCLUDE (column_name)
FROM (
    SELECT column_name, figures.* FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE figures)
    UNION ALL BY NAME
    SELECT column_name, figures.* FROM (UNPIVOT measures ON COLUMNS(*) INTO NAME column_name VALUE figures)
)
