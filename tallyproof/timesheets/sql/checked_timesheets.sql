-- The timesheets with the list of row checks that each fails.
SELECT *, len(failed) > 0 AS flagged
FROM (SELECT *, $failed_checks AS failed FROM $typed_timesheets)
