"""Helpers for building small inputs and comparing DataFrames with expected rows."""

import json
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from layerflow.jobs.quality_checks import CHECKED_TABLES
from layerflow.jobs.quality_checks_sql import build_validation_view_sql

# JSON string columns are compared by parsed value because their formatting may differ.
_JSON_COLUMNS = ("cdc_apply_changes", "value_json")


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_df(spark: SparkSession, data: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that no Python workers are needed."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_lines_df(
    spark: SparkSession, files: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Create a DataFrame with one row per line, spacing file landing times one day apart."""
    lines = [
        (name, datetime(2024, 1, day), line)
        for day, (name, content) in enumerate(files.items(), start=1)
        for line in content
    ]
    records = [(line_id, *line) for line_id, line in enumerate(lines, start=1)]
    schema_ddl = "line_id long, file_name string, landed_at timestamp_ntz, line string"
    return create_df(spark, records, schema_ddl)


def land(folder: Path, files: Mapping[str, str]) -> str:
    """Write text files verbatim to a directory and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def list_parquet_files(path: str) -> set[Path]:
    """List Parquet part files recursively. Their names change whenever they are rewritten."""
    return set(Path(path).rglob("part-*.parquet"))


@cache
def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    rules_sql = """SELECT env, rule_action, rule_name, predicate
                  FROM quality_rules WHERE source_table = ?"""
    for table in CHECKED_TABLES:
        connection.execute(
            build_validation_view_sql(
                table, connection.execute(rules_sql, [table]).fetchall()
            )
        )
    return connection


def _to_multiset(records: list[dict]) -> Counter:
    def normalize_value(column: str, value: object) -> object:
        if column in _JSON_COLUMNS and value is not None:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        return value

    return Counter(
        repr([normalize_value(*item) for item in record.items()]) for record in records
    )


def assert_matches_sql(actual: pa.Table, folder: str, sql: str) -> None:
    """Assert that the table matches the query's columns, types and rows, ignoring row order."""
    expected = duck(folder).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert duckdb.from_arrow(actual).types == duckdb.from_arrow(expected).types
    actual_rows = _to_multiset(actual.to_pylist())
    expected_rows = _to_multiset(expected.to_pylist())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_nulls_first(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_nulls_first(records) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_task_row_counts(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the output row count of each non-empty final-stage task."""
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return counts
