-- The ten expectations.
SELECT rule_no, 'expect_column_values_to_' || kind AS expectation_type, column_name, mostly::DOUBLE AS mostly
FROM (VALUES
    (1, 'not_be_null', 'record_id', 1),
    (2, 'be_unique', 'record_id', 1),
    (3, 'not_be_null', 'hourly_rate', 1),
    (4, 'be_between', 'hourly_rate', 0.95),
    (5, 'not_be_null', 'campus', 0.95),
    (6, 'be_in_set', 'campus', 0.95),
    (7, 'be_between', 'hours_worked', 0.95),
    (8, 'be_in_set', 'pay_status', 0.95),
    (9, 'be_in_set', 'pay_reconciles', 1),
    (10, 'be_in_set', 'approval_sequence_valid', 0.95)
) AS rules (rule_no, kind, column_name, mostly)
