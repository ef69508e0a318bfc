"""Batch analytics, with one package per domain.

Each package's `jobs.py` defines the entry points, which take a SparkSession and a data directory
and handle I/O. The other modules implement the logic as DataFrame transformations.
`sql/` contains equivalent DuckDB queries that the tests use to cross-check results.
"""
