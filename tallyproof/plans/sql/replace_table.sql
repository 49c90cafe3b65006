SELECT * EXCLUDE (pay_day, submitted_day, approved_day, gap) FROM $typed_timesheets
