FROM $first_unexpected
