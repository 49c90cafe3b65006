"""Readers and writers for CSV files, stored tables and the shared scratch space."""
