"""Batch jobs and reports built from the operators.

Each module offers DataFrame-level builders (tables in, result out) and ``run_*`` functions
that take a Spark session and the folder holding the raw tables, perform the job's writes
and return its result as a DataFrame.
"""
