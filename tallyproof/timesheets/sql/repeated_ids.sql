-- The record ids that are on several rows. Null is one id.
SELECT record_id, count(*) AS occurrence_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM timesheets
GROUP BY ALL
HAVING occurrence_count > 1
