"""The jobs, one package per subject.

In each package, `queries` runs the jobs on a folder of raw tables, and `expected_sql` states
their results independently in DuckDB SQL for the tests.
"""
