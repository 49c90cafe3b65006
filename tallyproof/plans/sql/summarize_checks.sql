SELECT check_name, failing_rows FROM $check_totals
