WITH records AS (
    SELECT
        batch_id,
        bad_fields = '' AS appended,
        record_id <> '' AND (
            row_number() OVER (PARTITION BY record_id, bad_fields = '' ORDER BY batch_id, row_id) > 1
            OR record_id IN (SELECT record_id FROM timesheets)
        ) AS repeated
    FROM $parsed_records
)
SELECT
    batch_id,
    count(*) FILTER (NOT appended) AS refused_rows,
    count(*) FILTER (appended) AS appended_rows,
    count(*) FILTER (appended AND repeated) AS repeated_rows,
    ((SELECT count(*) FROM timesheets) + sum(appended_rows) OVER (ORDER BY batch_id))::BIGINT AS table_rows
FROM records
GROUP BY batch_id
