"""JSON Lines ingestion jobs: declared and inferred schemas, rescued data and corrupt records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow import schemas
from layerflow.jobs.feeds import (
    CONTACT_FIELDS,
    CONTACT_LINE_CDC_SETTINGS,
    CONTACT_SCHEMA,
    CONTACT_TIME_FORMAT,
    CONTACT_VALUES,
    SALES_SCHEMA,
)
from layerflow.jobs.workspace import Workspace, source_table
from layerflow.operators.quality import Action, Rule
from layerflow.operators.skew import repartition_for_parsing
from layerflow.plans.flow import run_flow
from layerflow.plans.spec import FlowSpec
from layerflow.session import run_concurrently
from layerflow.sinks import tables
from layerflow.sources import archive, json_fields, json_records
from layerflow.sources.json_records import CORRUPT_RECORD
from layerflow.sources.source import RESCUED_DATA, Source
from layerflow.storage import materialize

_IS_PARSEABLE = f"{CORRUPT_RECORD} IS NULL"

_TYPED_SALES_SCHEMA = """{"type": "struct", "fields": [
  {"name": "id", "type": "string"},
  {"name": "operation", "type": "string"},
  {"name": "operation_date", "type": "timestamp_ntz"},
  {"name": "amount", "type": "double"},
  {"name": "points", "type": "long"},
  {"name": "opt_in", "type": "boolean"},
  {"name": "device", "type": {"type": "struct", "fields": [{"name": "os", "type": "string"}]}}
]}"""


def sales_json_to_intg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load JSON Lines files into raw and intg, inferring a column for every field."""
    workspace = Workspace(spark, sf_dir)
    # Read IDs and names as strings, even if all their source values are numeric.
    options = {"schemaHints": CONTACT_SCHEMA.toDDL(), "recursiveFileLookup": "true"}
    source = Source("json", workspace.path("landing"), options)
    archive.restore_lines(workspace.rows("sales_json"), source.path)
    sales_df = workspace.load(*workspace.both_layers(source, "sales"))
    return sales_df.selectExpr(*CONTACT_FIELDS, f"{CORRUPT_RECORD} AS corrupt_record")


def json_declared_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load JSON Lines with a declared schema; a type mismatch affects only that field."""
    workspace = Workspace(spark, sf_dir)
    source = workspace.source(
        "sales_json",
        "json_lines",
        options={"timestampFormat": CONTACT_TIME_FORMAT, "originColumns": "file_name"},
        schema=schemas.parse_schema(_TYPED_SALES_SCHEMA),
    )
    rules = (Rule("readable", Action.DROP, _IS_PARSEABLE),)
    raw_df = workspace.load(
        FlowSpec(source, workspace.table("raw", "sales"), rules=rules)
    )
    return raw_df.withColumn("device_os", F.col("device.os")).drop(
        "device", CORRUPT_RECORD
    )


def json_infer_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the fields of a JSON source from all its lines, and save them as a schema."""
    workspace = Workspace(spark, sf_dir)
    fields_df = materialize(
        json_fields.infer_fields(repartition_for_parsing(workspace.rows("sales_json"))),
        "fields",
    )
    schemas.save_schema(
        spark,
        workspace.path("schemas", "sales.json"),
        json_fields.build_schema(fields_df),
    )
    return fields_df


def _load_sales_with_rescued_data(workspace: Workspace) -> DataFrame:
    options = {"rescuedDataColumn": RESCUED_DATA, "originColumns": "line_id"}
    source = workspace.source(
        "sales_json", "json_lines", options=options, schema=SALES_SCHEMA
    )
    return workspace.load(FlowSpec(source, workspace.table("raw", "sales")))


def json_rescued_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load JSON Lines without data loss and return one row per rescued value."""
    raw_df = _load_sales_with_rescued_data(Workspace(spark, sf_dir))
    return json_records.explode_rescued_values(
        raw_df, RESCUED_DATA, SALES_SCHEMA.names, keep=["line_id"]
    )


def json_promote_rescued(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promote three rescued fields from raw to intg columns without rereading the source files."""
    workspace = Workspace(spark, sf_dir)
    raw_df = _load_sales_with_rescued_data(workspace)
    intg_table = workspace.table("intg", "sales")
    promoted_schema = schemas.parse_schema(
        "discount double, till bigint, opt_in boolean"
    )
    tables.overwrite(
        json_records.promote_rescued(raw_df, RESCUED_DATA, promoted_schema), intg_table
    )
    still_rescued = f"{RESCUED_DATA} IS NOT NULL AS still_rescued"
    return (
        workspace.read(intg_table)
        .filter(_IS_PARSEABLE)
        .selectExpr("line_id", *promoted_schema.names, still_rescued)
    )


def json_corrupt_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load parseable lines and quarantine corrupt ones with their location for the producer."""
    workspace = Workspace(spark, sf_dir)
    options = {"rescuedDataColumn": RESCUED_DATA, "originColumns": "file_name, line_id"}
    raw_spec = FlowSpec(
        workspace.source(
            "sales_json", "json_lines", options=options, schema=SALES_SCHEMA
        ),
        workspace.table("raw", "sales"),
        rules=(Rule("readable", Action.DROP, _IS_PARSEABLE),),
    )
    corrupt_df = json_records.find_corrupt_lines(
        repartition_for_parsing(workspace.rows("sales_json"))
    )
    quarantine_table = workspace.table("quarantine", "corrupt_sales")
    run_concurrently(
        spark,
        [
            partial(run_flow, spark, raw_spec),
            partial(tables.overwrite, corrupt_df, quarantine_table),
        ],
    )
    return workspace.read(quarantine_table)


def json_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report when fields appeared, disappeared or changed type, prior to schema enforcement."""
    lines_df = repartition_for_parsing(source_table(spark, sf_dir, "sales_json"))
    return json_fields.summarize_field_drift(lines_df, CONTACT_FIELDS)


def sales_json_to_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply JSON CDC files to the contacts table; quarantine corrupt lines and invalid changes."""
    workspace = Workspace(spark, sf_dir)
    options = {"originColumns": "file_name, line_id"}
    raw_spec = FlowSpec(
        workspace.source(
            "sales_json", "json_lines", options=options, schema=CONTACT_SCHEMA
        ),
        workspace.table("raw", "contact_changes"),
        rules=(Rule("corrupt_line", Action.QUARANTINE, _IS_PARSEABLE),),
        quarantine=workspace.table("quarantine", "corrupt_lines"),
    )
    intg_spec = raw_spec.onward(
        workspace.table("intg", "contacts"),
        changes=CONTACT_LINE_CDC_SETTINGS,
        quarantine=workspace.table("quarantine", "unusable_changes"),
    )
    return workspace.load(raw_spec, intg_spec).select(
        "id", "changed_at", *CONTACT_VALUES, "file_name"
    )
