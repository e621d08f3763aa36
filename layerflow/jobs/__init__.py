"""Predefined jobs over a directory of source tables, each a function of ``(spark, sf_dir)``.

``sf_dir`` contains one ``<table>.parquet`` per source. Each job uses the library to load them into
an isolated workspace and returns the resulting table or a report on it. Each module has a companion
``*_sql`` module that defines the expected results in DuckDB SQL for the tests.
"""
