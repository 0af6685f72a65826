"""Readers for Parquet tables, database snapshots and the event topic."""
