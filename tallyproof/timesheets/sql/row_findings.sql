-- One row per timesheet and row check that it fails.
SELECT *, unnest(failed) AS check_name FROM $checked_timesheets
