"""Read and parse control files.

A control file is a JSON array with one object, an *entry*, per flow. These functions take any
number of files as rows (``file_id``, ``file_name``, ``content``), so the same code validates a
single deployment's file or thousands from across an organisation. Each entry is parsed
independently and never inherits fields or options from another.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow import storage
from layerflow.functions.columns import create_small_dataframe
from layerflow.functions.json_values import JsonObject, JsonValue, parse_object_list
from layerflow.sources import small_files

LAYERS = ("raw", "intg")
ENTRY_KEY = ["file_id", "entry_no"]

_BYTE_ORDER_MARK = "\ufeff"


def read_control_files(spark: SparkSession, path: str) -> DataFrame:
    """Read control files from a qualified path or glob, returning one row per file.

    As with Spark's readers, a matching directory expands to the files in it. Those files use the
    directory's name as their ``file_name``.
    """
    schema = "file_id string, file_name string, content string"
    if storage.literally(path) == path or storage.is_file(spark, path):
        record = {
            "file_id": path,
            "file_name": path,
            "content": storage.read_text(spark, path),
        }
        return create_small_dataframe(spark, [record], schema)
    return small_files.read_matches(spark, path).select(
        F.col("path").alias("file_id"),
        F.col("match").alias("file_name"),
        F.ltrim("content", F.lit(_BYTE_ORDER_MARK)).alias("content"),
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into ``entries``; null unless it is blank, an object or an object array."""
    trimmed_df = files_df.selectExpr(
        "file_id", "file_name", r"btrim(content, ' \t\r\n') AS content"
    )
    normalized_df = trimmed_df.withColumn("is_array", F.expr("content LIKE '[%]'"))
    unwrap_expr = r"btrim(if(is_array, substr(content, 2, length(content) - 2), content), ' \t\r\n')"
    normalized_df = normalized_df.withColumn("listed", F.expr(unwrap_expr))
    parsed_df = parse_object_list(normalized_df, "listed", "entries", spelled=True)
    is_valid = "(is_array OR size(entries) = 1) AND forall(entries, entry -> entry IS NOT NULL)"
    entries_expr = f"CASE WHEN {is_valid} THEN entries WHEN listed = '' THEN array() END AS entries"
    return parsed_df.selectExpr("file_id", "file_name", entries_expr)


def explode_entries(parsed_df: DataFrame) -> DataFrame:
    """Return one row per entry, for use with :func:`field`, :func:`text` and :func:`text_map`."""
    exploded_df = parsed_df.selectExpr(
        "file_id", "posexplode(entries) AS (index, entry)"
    )
    return exploded_df.selectExpr("file_id", "index + 1 AS entry_no", "entry")


def parse_entries(files_df: DataFrame) -> DataFrame:
    """Return the entries of all parseable files, without checking that they can run."""
    return explode_entries(parse_files(files_df))


def field(name: str) -> JsonValue:
    """Return the JSON value of an ``entry`` field."""
    return JsonObject("entry", spelled="entry")[name]


def text(name: str) -> Column:
    """Return an entry field as a string, including numbers and booleans; null if absent."""
    return F.expr(field(name).text)


def text_map(name: str) -> Column:
    """Return an entry field as a map of strings; empty if the field is not a JSON object."""
    return F.expr(field(name).texts)


def source_path(env: str) -> Column:
    return text_map("source_details")[f"source_path_{env}"]


def target(layer: str, env: str) -> dict[str, Column]:
    """Return an entry's target for a layer, never falling back to another environment."""
    return {
        "database": text(f"{layer}_database_{env}"),
        "table": text(f"{layer}_table"),
        "path": text(f"{layer}_table_path_{env}"),
    }


def quality_settings(layer: str, env: str) -> dict[str, Column]:
    """Return an entry's rule file path and quarantine target for a layer."""
    return {
        "rules_path": text(f"{layer}_data_quality_expectations_json_{env}"),
        "quarantine_database": text(f"{layer}_database_quarantine_{env}"),
        "quarantine_table": text(f"{layer}_quarantine_table"),
        "quarantine_path": text(f"{layer}_quarantine_table_path_{env}"),
        "quarantine_partition_columns": text(f"{layer}_quarantine_table_partitions"),
    }
