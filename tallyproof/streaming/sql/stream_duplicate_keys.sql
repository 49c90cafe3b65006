FROM $repeated_ids
