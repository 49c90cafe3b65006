WITH RECURSIVE chains AS (
    SELECT supervisor_id, if(reports_to IS NULL, 'rooted', 'dangling') AS status, supervisor_id AS top_id, 0 AS depth
    FROM supervisors
    WHERE reports_to IS NULL OR reports_to NOT IN (SELECT supervisor_id FROM supervisors)
    UNION ALL
    SELECT below.supervisor_id, status, top_id, depth + 1
    FROM chains JOIN supervisors AS below ON below.reports_to = chains.supervisor_id
)
SELECT supervisor_id, coalesce(status, 'cyclic') AS status, top_id, depth
FROM supervisors LEFT JOIN chains USING (supervisor_id)
