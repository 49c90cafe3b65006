WITH winners AS $winning_corrections,
findings AS (
    SELECT check_name, record_id, bool_or(NOT corrected) AS failed_before, bool_or(corrected) AS fails_after
    FROM (
        SELECT check_name, record_id, false AS corrected FROM $row_findings SEMI JOIN winners USING (record_id)
        UNION ALL
        SELECT unnest($failed_checks), record_id, true FROM winners WHERE change_type = 'replace'
    )
    GROUP BY ALL
)
SELECT
    check_name,
    count(*) FILTER (failed_before AND NOT fails_after) AS resolved,
    count(*) FILTER (failed_before AND fails_after) AS persisting,
    count(*) FILTER (NOT failed_before AND fails_after) AS introduced
FROM $check_list LEFT JOIN findings USING (check_name)
WHERE check_no > 1
GROUP BY ALL
