"""Tollbook maintains the fee ledger of an on-chain publishing marketplace using Apache Spark."""

__version__ = "0.1.0"
