"""Incrementally load new source files into a flow's tables.

A file is identified by its path and checksum, so a redelivered file is skipped unless its content
has changed. Two Parquet state tables next to the target record the checksum of each listed file
and the delivery that loaded it.
"""

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow import storage
from layerflow.functions.columns import FILE_PATH, create_small_dataframe
from layerflow.plans import loading
from layerflow.plans.spec import FlowSpec
from layerflow.sinks import markers
from layerflow.sources.reading import read_source
from layerflow.sources.source import Source

_LISTING_COLUMNS = ["path", "length", "modified"]
_CHECKSUM_SCHEMA = (
    "path string, length long, modified timestamp, checksum decimal(38,0)"
)
_LOADED_FILES_SCHEMA = "path string, checksum decimal(38,0), delivery string"


def _list_source_files(spark: SparkSession, source: Source) -> DataFrame:
    """List the files matched by the source without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .options(**source.reader_options)
        .load(source.path)
    )
    metadata_exprs = (
        "_metadata.file_size AS length",
        "_metadata.file_modification_time AS modified",
    )
    return storage.materialize(
        files.selectExpr(f"{FILE_PATH} AS path", *metadata_exprs), "listing"
    )


def _read_ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    storage.make_folder(spark, path)
    return spark.read.schema(schema).parquet(path)


def _with_checksums(files: DataFrame, checksums_path: str) -> DataFrame:
    """Return each file's path and checksum.

    Only files with a new path, size or modification time are read.
    """
    spark = files.sparkSession
    unhashed_df = files.join(
        _read_ledger(spark, checksums_path, _CHECKSUM_SCHEMA), _LISTING_COLUMNS, "anti"
    )
    if paths := [storage.literally(row.path) for row in unhashed_df.collect()]:
        # Line-based reads work for any format and, unlike whole-file reads, are bounded and splittable.
        lines_by_file = spark.read.text(paths, lineSep="\n").groupBy(
            F.expr(FILE_PATH).alias("path")
        )
        new_checksums_df = lines_by_file.agg(
            F.sum(F.xxhash64("value").cast("decimal(28,0)")).alias("checksum")
        )
        files.join(new_checksums_df, "path").write.mode("append").parquet(
            checksums_path
        )
    checksums_df = _read_ledger(spark, checksums_path, _CHECKSUM_SCHEMA)
    return (
        files.join(checksums_df, _LISTING_COLUMNS).select("path", "checksum").distinct()
    )


def load_new_files(spark: SparkSession, spec: FlowSpec) -> None:
    """Load new source files as one delivery, named by a hash of their paths and checksums."""
    state_path = f"{spec.target.state_path}/files"
    source = replace(spec.source, path=storage.qualify(spark, spec.source.path))
    files = _with_checksums(
        _list_source_files(spark, source), f"{state_path}/checksums"
    )
    loaded_df = _read_ledger(spark, f"{state_path}/loaded", _LOADED_FILES_SCHEMA)
    progress = markers.group_by_progress(
        spec.outputs, lambda table: markers.list_completed(spark, table.path)
    )
    for completed, outputs in progress.items():
        completed_df = create_small_dataframe(
            spark, [{"delivery": name} for name in completed], "delivery string"
        )
        new_files_df = files.join(
            loaded_df.join(completed_df, "delivery"), ["path", "checksum"], "anti"
        )
        if new_files := sorted(map(tuple, new_files_df.collect())):
            delivery = (
                f"files-{hashlib.sha256(repr(new_files).encode()).hexdigest()[:20]}"
            )
            new_files_df.withColumn("delivery", F.lit(delivery)).write.parquet(
                f"{state_path}/loaded", "append"
            )
            records = read_source(
                spark, replace(source, files=tuple(path for path, _ in new_files))
            )
            loading.add(records, spec, delivery, outputs)
        elif not completed:
            loading.add(read_source(spark, source).limit(0), spec, "empty", outputs)
