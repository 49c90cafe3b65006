-- The raw records with their measures as numbers, and the names of the malformed ones.
SELECT
    * EXCLUDE (numbers, bad) REPLACE (
        numbers[1] AS hours_worked, numbers[2] AS hourly_rate, numbers[3] AS calculated_pay
    ),
    concat_ws(
        ',', if(bad[1], 'hours_worked', NULL), if(bad[2], 'hourly_rate', NULL), if(bad[3], 'calculated_pay', NULL)
    ) AS bad_fields
FROM (
    SELECT
        *,
        [
            nullif(try_cast(regexp_replace(cell, '\s', '', 'g') AS DOUBLE), 'NaN'::DOUBLE)
            FOR cell IN [hours_worked, hourly_rate, calculated_pay]
        ] AS numbers,
        [
            cell NOT SIMILAR TO '(?i)|\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*'
            FOR cell IN [hours_worked, hourly_rate, calculated_pay]
        ] AS bad
    FROM timesheet_raw
)
