WITH winners AS $winning_corrections,
arrived AS (
    SELECT
        'stored' AS origin, row_id AS origin_id, record_id AS sent_id, false AS refused, sent_at, 0 AS batch_id,
        record_id, campus, hours_worked, hourly_rate, calculated_pay, pay_status, submitted_date, approved_date
    FROM $typed_timesheets
    UNION ALL
    SELECT
        'raw', row_id, record_id, bad_fields <> '', NULL, batch_id,
        coalesce(record_id, ''), nullif(campus, ''), hours_worked, hourly_rate, calculated_pay,
        coalesce(pay_status, ''), submitted_date, approved_date
    FROM $parsed_records
),
fates AS (
    SELECT
        arrived.*,
        CASE
            WHEN refused THEN 'refused'
            WHEN record_id <> '' AND 1 < row_number() OVER (
                PARTITION BY record_id, refused
                ORDER BY origin = 'raw' DESC, sent_at DESC NULLS LAST, batch_id DESC, origin_id DESC
            ) THEN 'superseded'
            WHEN change_type = 'void' THEN 'voided'
            WHEN change_type = 'replace' THEN 'replaced'
        END AS fate
    FROM arrived LEFT JOIN winners USING (record_id)
    UNION ALL BY NAME
    SELECT 'correction' AS origin, correction_id AS origin_id, record_id AS sent_id, *
    FROM winners
    WHERE change_type = 'replace'
),
judged AS (
    SELECT *, [
        record_id IS NULL,
        record_id IS NOT NULL AND count(*) OVER (PARTITION BY record_id, fate) > 1,
        hourly_rate IS NULL,
        hourly_rate < 7.25,
        campus IS NULL,
        campus IS NOT NULL AND campus NOT IN (FROM valid_campuses),
        NOT (hours_worked > 0 AND hours_worked <= 40),
        pay_status NOT IN ('Approved', 'Pending', 'Rejected', 'Processing'),
        (abs(calculated_pay - hours_worked * hourly_rate) <= 0.02) IS NOT TRUE,
        (
            approved_date SIMILAR TO '\d{4}-\d\d-\d\d' AND submitted_date SIMILAR TO '\d{4}-\d\d-\d\d'
            AND try_cast(approved_date AS DATE) >= try_cast(submitted_date AS DATE)
        ) IS NOT TRUE
    ] AS broken
    FROM fates
),
numbered AS (SELECT *, [rule_no FOR rule_no IN range(1, 11) IF broken[rule_no]] AS failed FROM judged)
SELECT
    origin, origin_id, sent_id AS record_id,
    coalesce(fate, if(failed && [1, 2, 3, 9], 'blocked', if(len(failed) > 0, 'warned', 'clean'))) AS outcome,
    if(fate IS NULL, coalesce(array_to_string(failed, ','), ''), NULL) AS failed_rules,
    if(outcome IN ('warned', 'clean'), calculated_pay, NULL) AS released_pay
FROM numbered
