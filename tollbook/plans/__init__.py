"""Batch jobs.

Each job is a DataFrame transformation, followed by an entry point `(spark, data_dir)` that runs
it on a directory of Parquet tables.
"""
