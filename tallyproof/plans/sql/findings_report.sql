WITH offenders AS (
    SELECT
        check_name, record_id, row_id,
        row_number() OVER (
            PARTITION BY check_name ORDER BY if(check_name = 'pay_reconciliation_mismatch', abs(gap), 0) DESC, row_id
        ) AS place
    FROM $row_findings
    UNION ALL
    SELECT
        'duplicate_record_id', record_id, NULL,
        row_number() OVER (ORDER BY occurrence_count DESC, record_id DESC NULLS LAST)
    FROM $repeated_ids
)
SELECT check_no, check_name, failing_rows, coalesce(place, 0)::INT AS preview_no, record_id, row_id
FROM $check_totals LEFT JOIN (FROM offenders WHERE place <= 5) USING (check_name)
