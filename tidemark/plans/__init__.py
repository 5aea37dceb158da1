"""Named jobs over the event tables.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame; most also expose the DataFrame-level function they are built from,
and a DuckDB statement (``*_SQL``) that states the same result for tests.
"""
