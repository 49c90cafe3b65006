"""Batch jobs for timesheets.

Each job takes a SparkSession and ``data_dir``, the directory of its input tables, and returns a DataFrame. Jobs that
write tables or reports also take ``output_dir``, which defaults to the shared scratch directory. The ``sql``
directory contains the reference SQL implementations used by the tests.
"""
