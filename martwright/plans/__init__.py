"""Batch jobs, organized into one package per subject area.

In each package, ``queries`` runs the jobs against a directory of input tables, and ``duckdb_sql``
provides independent reference SQL that the tests run in DuckDB to verify the results.
"""
