"""Parquet targets and their entries in the Spark catalog."""
