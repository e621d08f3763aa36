"""Source schemas and settings shared across jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from layerflow.operators.changes import ChangeSettings
from layerflow.schemas import text_schema

CONTACT_VALUES = ["firstname", "lastname", "email", "address"]
CONTACT_FIELDS = ["id", *CONTACT_VALUES, "operation", "operation_date"]
CONTACT_TIME_FORMAT = "MM-dd-yyyy HH:mm:ss"

CUSTOMER_VALUES = ["cus_first_name", "cus_last_name", "cus_zip"]
CUSTOMER_FIELDS = ["cus_id", *CUSTOMER_VALUES]

IS_DELETE = "operation = 'DELETE'"
IS_KNOWN_OPERATION = "operation IN ('INSERT', 'UPDATE', 'DELETE')"

# Invoices exported before this date form the first batch; the rest form the second.
SECOND_INVOICE_BATCH_DATE = "2024-03-01"
IS_BEFORE_CUTOFF = "landed_at < TIMESTAMP_NTZ '2024-03-01 00:00:00'"

CONTACT_SCHEMA = text_schema(CONTACT_FIELDS)
SALES_SCHEMA = (
    text_schema(CONTACT_FIELDS).add("amount", DoubleType()).add("points", LongType())
)
CUSTOMER_SCHEMA = StructType(
    [StructField("cus_id", LongType()), *text_schema(CUSTOMER_VALUES)]
)
CUSTOMER_MESSAGE_SCHEMA = StructType([*CUSTOMER_SCHEMA, *text_schema(["operation"])])

CONTACT_CDC_SETTINGS = ChangeSettings(
    keys=["id"],
    sequence_by=["changed_at", "change_id"],
    delete_when=IS_DELETE,
    accept_when=IS_KNOWN_OPERATION,
    parse_times={
        "changed_at": {"from": "operation_date", "format": CONTACT_TIME_FORMAT}
    },
)
CONTACT_LINE_CDC_SETTINGS = replace(
    CONTACT_CDC_SETTINGS, sequence_by=["changed_at", "line_id"]
)
INVOICE_CDC_SETTINGS = ChangeSettings(
    ["store_code", "invoice_no"], ["revision"], "status = 'VOID'"
)


def get_first_and_last_exports(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the earliest and latest customer exports by ``extract_date``."""
    min_date, max_date = df.agg(F.min("extract_date"), F.max("extract_date")).first()
    extract_date = F.col("extract_date")
    return df.filter(extract_date == F.lit(min_date)), df.filter(
        extract_date == F.lit(max_date)
    )
