"""Apply the ``mode`` reader option to records that layerflow decodes itself."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.functions.columns import is_true


def apply_mode(
    records: DataFrame, mode: str, is_malformed: Column, raw_text: Column
) -> DataFrame:
    """Keep malformed records (PERMISSIVE), drop them (DROPMALFORMED) or raise (FAILFAST)."""
    if mode == "PERMISSIVE":
        return records
    if mode == "DROPMALFORMED":
        return records.filter(~is_true(is_malformed))
    error = F.raise_error(
        F.concat(F.lit("malformed record in mode FAILFAST: "), raw_text)
    )
    # Catalyst treats this filter as non-deterministic, so it won't push later filters below it.
    return records.filter(
        F.when(is_malformed, error).otherwise(F.spark_partition_id() >= 0)
    )
