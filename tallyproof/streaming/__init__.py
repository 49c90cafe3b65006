"""Streaming validation of timesheets, uploads and corrections.

Each ``start_*`` function takes streams and a store and returns the running query. Each ``stream_*`` job replays
a stored table through one of them and returns the final table.

Payroll data can arrive weeks late and must still be processed, so no stream uses a watermark. Results do not depend
on batch order or size, and a restart neither loses nor duplicates rows.
"""
