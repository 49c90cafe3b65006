-- Every check with its number of offenders.
SELECT check_no, check_name, tie_no, count(offender) AS failing_rows
FROM $check_list
LEFT JOIN (
    SELECT check_name, row_id AS offender FROM $row_findings
    UNION ALL
    SELECT 'duplicate_record_id', first_row_id FROM $repeated_ids
) USING (check_name)
GROUP BY ALL
