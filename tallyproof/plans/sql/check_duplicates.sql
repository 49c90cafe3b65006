SELECT record_id, occurrence_count FROM $repeated_ids ORDER BY 2 DESC
