"""Summary statistics for a table's data files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.sinks import catalog
from layerflow.sinks.layout import Table


def summarize_data_files(
    spark: SparkSession, table: Table, row_limit: int
) -> DataFrame:
    """Summarize non-empty files in one row: codecs, file and row counts, files over ``row_limit``.

    Only row counts are read. The codec is parsed from the file names generated by Spark's writer.
    """
    extension = F.regexp_extract("path", r"c\d+\.(\w+)\.parquet$", 1)
    codec = (
        F.when(extension == "gz", "gzip")
        .when(extension == "", "none")
        .otherwise(extension)
    )
    row_counts_df = (
        catalog.read(spark, table)
        .groupBy(F.col("_metadata.file_path").alias("path"))
        .count()
    )
    return row_counts_df.agg(
        F.zeroifnull(F.sum("count")).alias("row_count"),
        F.array_join(F.sort_array(F.collect_set(codec)), ",").alias("codec"),
        F.count_if(F.col("count") > row_limit).alias("oversized_files"),
        F.count("*").alias("file_count"),
        F.zeroifnull(F.max("count")).alias("largest_file_rows"),
    )
