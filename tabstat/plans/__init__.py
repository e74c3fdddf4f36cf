"""End-to-end jobs, one module per workload.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the
workload's Parquet tables from ``folder`` and returns its result lazily.
Reference SQL for DuckDB sits beside the jobs that DuckDB can state exactly,
as ``<JOB>_SQL`` constants; the test suite compares the two.
"""
