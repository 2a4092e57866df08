"""Built-in queries: functions that take a SparkSession and a directory of input tables and return a DataFrame.

Queries that write data use a temporary warehouse; the jobs in :mod:`taktline.jobs` take a persistent one.
Where a query can be expressed in SQL, an adjacent constant holds a minimal reference implementation in DuckDB's
dialect. The tests validate each query against that reference.
"""
