"""Whole jobs and named queries.

Each module holds the query functions of one workload. A query function
takes ``(spark, root)``, where ``root`` is the folder holding the input
tables, and returns a DataFrame. Where plain SQL can state the result, the
module also holds that SQL as a constant named for what it computes; the
tests run it in DuckDB over the same tables and compare.
"""
