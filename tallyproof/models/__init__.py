"""Models trained on historical timesheets. Each is fitted on aggregates rather than individual rows."""
