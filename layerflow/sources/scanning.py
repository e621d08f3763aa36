"""Scan a source's files into rows, text lines or messages.

Scans work with both batch and streaming readers. Files are read with Spark's built-in CSV, JSON
and Parquet readers unless the flow needs a feature that they do not support.
"""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from layerflow import schemas, storage
from layerflow.functions.columns import column, columns
from layerflow.sources import csv_records, messages
from layerflow.sources.source import Source

type Reader = DataFrameReader | DataStreamReader

_FILE_METADATA_EXPRS = {
    "file_path": "_metadata.file_path",
    "file_name": "url_decode(replace(_metadata.file_name, '+', '%2B'))",
    "landed_at": "CAST(_metadata.file_modification_time AS timestamp_ntz)",
}

_RAW_TEXT_OPTIONS = {
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "PERMISSIVE",
    "enforceSchema": True,
}

# With a separator that cannot occur inside a line, the CSV reader yields whole lines. Unlike the
# text reader, it can skip each file's header and supports other encodings.
_WHOLE_LINE_OPTIONS = _RAW_TEXT_OPTIONS | {"sep": "\r", "quote": ""}


def load(reader: Reader, source: Source, file_format: str) -> DataFrame:
    """Load the source path, or only ``source.files`` if set."""
    if not source.files:
        return reader.format(file_format).load(source.path)
    if all(file.startswith(source.path + "/") for file in source.files):
        reader = reader.option("basePath", source.path)
    return reader.format(file_format).load(list(map(storage.literally, source.files)))


def _apply_read_schema(reader: Reader, source: Source, schema: StructType) -> Reader:
    """Set the read schema, with partition columns as strings to prevent type inference."""
    partition_schema = schemas.text_schema(source.folder_columns.names)
    return reader.schema(
        StructType(
            [
                *(f for f in schema if f.name not in partition_schema.names),
                *partition_schema,
            ]
        )
    )


def _with_file_metadata(df: DataFrame, source: Source) -> DataFrame:
    """Add file metadata columns. Partition columns with the same names take precedence."""
    metadata_cols = {
        name: F.expr(sql)
        for name, sql in _FILE_METADATA_EXPRS.items()
        if name not in df.columns
    }
    for field in source.folder_columns:
        # Spark reads an empty partition value as null.
        metadata_cols[field.name] = F.concat_ws("", column(field.name)).try_cast(
            field.dataType
        )
    return df.withColumns(metadata_cols)


def scan_lines(reader: Reader, source: Source, skip_headers: bool) -> DataFrame:
    """Return one row per ``line``, plus its file ``_split`` offset when handling headers."""
    reader = _apply_read_schema(reader, source, schemas.text_schema(["line"]))
    reader = reader.options(**source.reader_options)
    encoding = source.option("encoding") or source.option("charset")
    if not (encoding or skip_headers or source.matches_headers):
        return _with_file_metadata(load(reader, source, "text"), source)
    lines_df = load(
        reader.options(**_WHOLE_LINE_OPTIONS, header=skip_headers), source, "csv"
    )
    return _with_file_metadata(
        lines_df.withColumn("_split", F.col("_metadata.file_block_start")), source
    )


def _scan_fields(reader: Reader, source: Source) -> DataFrame:
    """Read multi-line CSV files one record at a time, with all fields as strings."""
    column_names = [*csv_records.field_names(source.schema), "_uneven"]
    reader = _apply_read_schema(reader, source, schemas.text_schema(column_names))
    reader = reader.options(
        **_RAW_TEXT_OPTIONS, lineSep="\n", columnNameOfCorruptRecord="_uneven"
    )
    # An empty line ending in CRLF leaves a lone CR, which must not be parsed as the header.
    reader = reader.option("comment", source.option("comment") or "\r")
    return _with_file_metadata(load(reader, source, "csv"), source)


def _scan_rows(reader: Reader, source: Source, schema: StructType | None) -> DataFrame:
    if schema:
        reader = _apply_read_schema(reader, source, schema)
    elif source.content == "parquet":
        # Otherwise Spark uses a single file's schema and drops columns found only in other files.
        reader = reader.option("mergeSchema", source.option("mergeSchema", "true"))
    elif source.infers_types:
        reader = reader.option("inferSchema", True)
    df = load(reader, source, source.content)
    if not source.origin_columns and not source.folder_columns:
        return df
    enriched_df = _with_file_metadata(df, source)
    origin_cols = enriched_df.selectExpr(*source.origin_columns).columns
    data_cols = columns(name for name in df.columns if name not in origin_cols)
    return enriched_df.selectExpr(*source.origin_columns, *data_cols)


def scan(
    reader: Reader, source: Source, stored_schema: StructType | None = None
) -> DataFrame:
    """Scan the files at the source's path.

    ``stored_schema`` is used in place of a declared schema when a stream needs one up front.
    """
    reader = reader.options(**source.reader_options)
    if source.content == "messages":
        messages_df = load(reader.schema(messages.MESSAGE_SCHEMA), source, "parquet")
        return messages.filter_subscribed_topics(messages_df, source)
    if source.is_archive:
        return load(
            reader.schema(stored_schema) if stored_schema else reader, source, "parquet"
        )
    if not source.is_read_as_text:
        return _scan_rows(reader, source, stored_schema or source.schema)
    if source.flag("multiLine"):
        return _scan_fields(reader, source)
    has_headers = source.content == "csv" and source.flag("header")
    return scan_lines(
        reader, source, skip_headers=has_headers and not source.matches_headers
    )
