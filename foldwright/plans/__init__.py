"""Batch jobs.

Each job takes a SparkSession and the input data directory and returns its result as a DataFrame. Jobs that write
output also take ``output_dir`` and create a new run directory there, or under ``spark.checkpoint.dir`` by default.
The ``*_sql`` modules provide equivalent single-node SQL (DuckDB) queries that the tests use as a reference.
"""
