"""Batch jobs, grouped by subject area.

A job is a function of `(spark, data_dir, ...)` that returns a DataFrame. Jobs that write also
take an `output_dir`. The `<job>.sql` file next to a job is an independent reference implementation
in plain DuckDB SQL; the tests compare the two results.
"""
