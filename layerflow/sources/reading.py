"""Scan a flow's source and decode it into records."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerflow import schemas, storage
from layerflow.errors import ConfigError, DataError
from layerflow.operators.skew import repartition_for_parsing
from layerflow.session import clone_session
from layerflow.sinks import folders
from layerflow.sinks.layout import DELIVERY, SHARD, read_layout
from layerflow.sources import csv_records, json_fields, messages
from layerflow.sources.csv_headers import CsvFilesWithHeaders
from layerflow.sources.csv_records import Dialect
from layerflow.sources.json_records import decode_objects
from layerflow.sources.lines import has_content, drop_headers
from layerflow.sources.scanning import load, scan, scan_lines
from layerflow.sources.source import Source

type SchemaChoice = Callable[[Callable[[], StructType]], StructType]
"""Returns the schema to decode with; it may call its argument to infer one from the data."""


def _resolve_csv_headers(
    raw_df: DataFrame, source: Source, headerless_df: DataFrame | None
) -> CsvFilesWithHeaders:
    """Resolve each CSV file's column names, assuming a header row unless the source disables it."""
    dialect = Dialect.of(source)
    if source.option("header", "").lower() == "false":
        return CsvFilesWithHeaders.numbered(raw_df, dialect)
    if not source.is_archive:
        line_id = F.struct("_split", F.monotonically_increasing_id().alias("row"))
        raw_df = raw_df.withColumn("line_id", line_id)
    return CsvFilesWithHeaders.of(raw_df, dialect, headerless_df)


def decode(
    raw_df: DataFrame,
    source: Source,
    choose_schema: SchemaChoice,
    headerless_df: DataFrame | None = None,
) -> DataFrame:
    """Decode one batch of scanned data into records.

    ``headerless_df`` is an optional scan of the same CSV files with their headers skipped.
    """
    if source.content == "messages":
        return messages.decode_payloads(raw_df, source)
    if not source.is_read_as_text:
        return raw_df
    decode_args = source.origin_columns, source.rescued_column, source.parse_mode

    def resolve_schema(infer: Callable[[], StructType]) -> StructType:
        return choose_schema(
            lambda: schemas.apply_schema_hints(infer(), source.schema_hints)
        )

    if source.content == "json":
        infer_nested = source.flag("inferNestedTypes")
        infer = (
            json_fields.infer_nested_schema
            if infer_nested
            else json_fields.infer_schema
        )
        schema = resolve_schema(lambda: infer(raw_df))
        lines = raw_df.filter(has_content())
        return decode_objects(lines, "line", schema, source.time_formats, *decode_args)
    dialect = Dialect.of(source)
    if source.matches_headers:
        files = _resolve_csv_headers(raw_df, source, headerless_df)
        return files.records(
            resolve_schema(lambda: files.infer_schema(source.infers_types)),
            *decode_args,
        )
    if source.flag("multiLine"):
        return csv_records.decode_multiline_by_position(
            raw_df, source.schema, dialect, *decode_args
        )
    if source.is_archive and source.flag("header"):
        lines = drop_headers(raw_df, dialect.comment)
    else:
        lines = raw_df.filter(has_content(dialect.comment))
    return csv_records.decode_by_position(lines, source.schema, dialect, *decode_args)


def _with_json_schema(spark: SparkSession, source: Source) -> Source:
    """Return the source with Spark's inferred schema, or with strict parsing if names collide.

    Spark's reader keeps only one of two fields whose names differ only in case. Inferring in a
    case-sensitive session detects such collisions; strict parsing then preserves both fields.
    """
    case_sensitive_spark = clone_session(spark, {"spark.sql.caseSensitive": "true"})
    schema = load(
        case_sensitive_spark.read.options(**source.reader_options), source, "json"
    ).schema
    if schemas.has_case_collisions(schema):
        return replace(source, options={**source.options, "strictParsing": "true"})
    return replace(source, schema=schema)


def _read_files(spark: SparkSession, source: Source) -> DataFrame:
    raw_df = scan(spark.read, source)
    headerless_df = None
    if source.folder_columns and not storage.has_files(raw_df):
        # Without partition directories, Spark would look for the partition columns in the text.
        raw_df = raw_df.limit(0)
    elif source.content == "messages":
        raw_df = raw_df.dropDuplicates(messages.MESSAGE_KEY)
    elif source.stored_format == "json_lines":
        raw_df = repartition_for_parsing(raw_df)
    elif (
        source.stored_format == "csv"
        and source.is_read_as_text
        and source.matches_headers
    ):
        # Row IDs in a file scan are not stable across actions, so they cannot identify headers.
        headerless_df = scan_lines(spark.read, source, skip_headers=True)
    return decode(raw_df, source, lambda infer: source.schema or infer(), headerless_df)


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read all records currently in the source as a batch."""
    if source.is_broker:
        raise ConfigError(
            "a broker is read as a stream; archive its messages to read them whole"
        )
    if source.content == "parquet" and source.schema is None and not source.options:
        if layout := read_layout(spark, source.path):
            return folders.read_table(spark, source.path, layout).drop(DELIVERY, SHARD)
    try:
        if (
            source.stored_format == "json"
            and not source.schema
            and not source.is_read_as_text
        ):
            source = _with_json_schema(spark, source)
        return _read_files(spark, source)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise DataError(
                f"{source.path} has no files, and no schema is declared"
            ) from error
        raise
