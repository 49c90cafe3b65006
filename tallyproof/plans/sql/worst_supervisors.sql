SELECT
    campus,
    row_number() OVER (PARTITION BY campus ORDER BY flagged_share DESC, row_count DESC, supervisor_id)::INT AS rank_no,
    supervisor_id, row_count, flagged_rows, flagged_share
FROM (
    SELECT
        campus, supervisor_id,
        count(*) AS row_count, count(*) FILTER (flagged) AS flagged_rows, flagged_rows / row_count AS flagged_share
    FROM $checked_timesheets
    WHERE supervisor_id <> '' AND campus IN (FROM valid_campuses)
    GROUP BY campus, supervisor_id
)
WHERE row_count >= 20 AND flagged_rows > 0
QUALIFY rank_no <= 5
