-- Every pair of a supervisor and someone at or above them.
WITH RECURSIVE links (member, boss) AS (
    SELECT supervisor_id, supervisor_id FROM supervisors
    UNION
    SELECT member, above.supervisor_id
    FROM links
    JOIN supervisors AS below ON below.supervisor_id = boss
    JOIN supervisors AS above ON above.supervisor_id = below.reports_to
)
FROM links
