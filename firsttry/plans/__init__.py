"""Batch jobs. Each job takes a SparkSession and its input tables and returns a DataFrame.

Jobs that write data also take an ``output`` directory. The ``sql`` directory contains DuckDB
reference queries for the jobs with exact results; the tests compare the two implementations.
"""
