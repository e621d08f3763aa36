"""Jobs that audit a source before or alongside a load: keys, profiles, arrival lag and offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.jobs.feeds import CONTACT_CDC_SETTINGS, CONTACT_FIELDS, CUSTOMER_VALUES
from layerflow.jobs.workspace import source_table
from layerflow.operators import changes, keys, offsets, profile

HOT_KEY_SHARE = 0.002
LAG_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def extract_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate customer keys within each export, with identical or conflicting values.

    To reject such an export instead, set ``unique_by`` columns on its flow.
    """
    extracts_df = source_table(spark, sf_dir, "customer_extracts")
    return keys.find_key_conflicts(
        extracts_df, ["extract_date", "cus_id"], CUSTOMER_VALUES, "row_id"
    )


def invoice_orphan_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find invoice customer IDs absent from all customer exports, which row-level rules miss."""
    invoices_df = source_table(spark, sf_dir, "invoice_exports")
    customers_df = source_table(spark, sf_dir, "customer_extracts")
    return keys.find_orphan_keys(invoices_df, customers_df, ["cus_id"], "export_date")


def profile_columns_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the contact feed's columns to help choose keys, partition columns and rules."""
    return profile.profile_columns(
        source_table(spark, sf_dir, "sales_changes"), CONTACT_FIELDS
    )


def landing_lag_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate arrival lag quantiles in seconds to help set the tombstone retention period."""
    valid_df = changes.get_valid_changes(
        source_table(spark, sf_dir, "sales_changes"), CONTACT_CDC_SETTINGS
    )
    # Event time has second precision, so flooring the difference truncates landing time to match.
    lag = F.floor(
        (F.col("landed_at") - F.col("changed_at")).cast("decimal(24,6)")
    ).cast("bigint")
    return profile.compute_approx_quantiles(
        valid_df.withColumn("lag", lag), ["operation"], "lag", LAG_QUANTILES
    )


def feed_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hot contact keys in the change feed and estimate their row counts."""
    return profile.find_hot_keys(
        source_table(spark, sf_dir, "sales_changes"), "id", HOT_KEY_SHARE
    )


def message_offset_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the stored offsets of each partition for missing and redelivered messages."""
    return offsets.audit_offsets(source_table(spark, sf_dir, "topic_messages"))
