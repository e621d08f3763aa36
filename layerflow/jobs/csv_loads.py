"""CSV ingestion jobs covering dialects, declared and inferred schemas, and header drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow import schemas
from layerflow.jobs.feeds import CONTACT_SCHEMA, CUSTOMER_FIELDS, CUSTOMER_SCHEMA
from layerflow.jobs.workspace import Workspace, build_period_filters
from layerflow.operators.changes import ChangeSettings
from layerflow.operators.gate import load_valid_groups
from layerflow.operators.quality import Action, Rule
from layerflow.plans import loading
from layerflow.plans.flow import run_flow
from layerflow.plans.runner import run
from layerflow.plans.spec import FlowSpec
from layerflow.sources import archive
from layerflow.sources.csv_headers import CsvFilesWithHeaders, save_schemas
from layerflow.sources.csv_records import Dialect
from layerflow.sources.reading import read_source
from layerflow.sources.source import RESCUED_DATA, Source
from layerflow.storage import materialize

PARTNER_FIELDS = [*CUSTOMER_FIELDS, "balance", "joined_on", "is_active", "visits"]

_WELL_FORMED_RULE = Rule("well_formed", Action.QUARANTINE, f"{RESCUED_DATA} IS NULL")
_ID_PRESENT_RULE = Rule("id_present", Action.QUARANTINE, "cus_id IS NOT NULL")


def _customer_csv_source(workspace: Workspace, origin_columns: str, **kwargs) -> Source:
    options = {
        "header": "true",
        "rescuedDataColumn": RESCUED_DATA,
        "originColumns": origin_columns,
    }
    return workspace.source("customer_csv", "csv_lines", options=options, **kwargs)


def customers_csv_to_intg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load customer CSV files with headers into raw and intg, with all columns as strings."""
    workspace = Workspace(spark, sf_dir)
    source = Source(
        "csv",
        workspace.path("landing"),
        {"header": "true", "recursiveFileLookup": "true"},
    )
    archive.restore_lines(workspace.rows("customer_csv"), source.path, header=True)
    customers_df = workspace.load(*workspace.both_layers(source, "customers"))
    return customers_df.select(
        [customers_df[i].alias(name) for i, name in enumerate(CUSTOMER_FIELDS)]
    )


def csv_declared_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load customer files using the flow's schema file and quarantine malformed lines."""
    workspace = Workspace(spark, sf_dir)
    schema_path = workspace.path("config", "schema.json")
    schemas.save_schema(spark, schema_path, CUSTOMER_SCHEMA)
    source = _customer_csv_source(
        workspace, "file_name", details={"source_schema_path": schema_path}
    )
    entry = workspace.control_entry("customers", source, "prod")
    entry |= workspace.rule_fields("customers", [_WELL_FORMED_RULE], "prod")
    run(
        spark,
        workspace.control_file([entry]),
        workspace.control_metadata(),
        "prod",
        layer="raw",
    )
    return workspace.read(workspace.table("raw", "customers")).select(
        "file_name", *CUSTOMER_FIELDS
    )


def csv_reader_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load legacy CSV exports whose dialect is defined only by the flow's reader options."""
    workspace = Workspace(spark, sf_dir)
    options = {
        "header": "false",
        "sep": "|",
        "comment": "#",
        "nullValue": "\\N",
        "quote": "",
        "ignoreLeadingWhiteSpace": "true",
        "ignoreTrailingWhiteSpace": "true",
        # Spark's built-in reader would trim all control characters, not just spaces and tabs.
        "strictParsing": "true",
        "folderColumns": "file_name string",
        "originColumns": "file_name",
    }
    source = Source(
        "csv", workspace.path("landing"), options, schemas.text_schema(CUSTOMER_FIELDS)
    )
    archive.restore_lines(workspace.rows("legacy_csv"), source.path)
    return workspace.load(FlowSpec(source, workspace.table("raw", "legacy_customers")))


def csv_multiline_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load RFC 4180 files whose quoted values contain line breaks, without splitting records."""
    workspace = Workspace(spark, sf_dir)
    options = {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        # Spark's built-in reader detects one line ending per file, but these files may mix them.
        "strictParsing": "true",
        "folderColumns": "file_id bigint",
        "originColumns": "file_id",
    }
    source = Source("csv", workspace.path("landing"), options, CONTACT_SCHEMA)
    archive.restore_contents(workspace.rows("sales_csv"), source.path, key="file_id")
    return workspace.load(FlowSpec(source, workspace.table("raw", "contact_changes")))


def csv_infer_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer column types from all values and save one schema per partner."""
    workspace = Workspace(spark, sf_dir)
    files = CsvFilesWithHeaders.of(workspace.rows("partner_csv"), Dialect(quote=""))
    column_types_df = materialize(files.typed_columns(by=["folder"]), "columns")
    save_schemas(column_types_df, "folder", workspace.path("schemas"))
    return column_types_df.select(
        "folder", "column_name", "inferred_type", "value_count"
    )


def csv_header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load partner files with different schemas into one table, matching columns by name."""
    workspace = Workspace(spark, sf_dir)
    options = {
        "quote": "",
        "originColumns": "folder AS _folder, file_name AS _file_name",
    }
    source = workspace.source("partner_csv", "csv_lines", options=options)
    raw_df = workspace.load(
        FlowSpec(source, workspace.table("raw", "partner_customers"))
    )
    select_exprs = [
        c if c in raw_df.columns else f"string(NULL) AS {c}" for c in PARTNER_FIELDS
    ]
    return raw_df.selectExpr(
        "_folder AS folder", "_file_name AS file_name", *select_exprs
    )


def csv_file_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load only customer files with no malformed records and return per-file validation results."""
    workspace = Workspace(spark, sf_dir)
    source = _customer_csv_source(
        workspace, "file_name, line_id", schema=CUSTOMER_SCHEMA
    )
    is_malformed = _WELL_FORMED_RULE.failed
    validation_df = load_valid_groups(
        read_source(spark, source),
        ["file_name"],
        is_malformed,
        workspace.table("raw", "customers"),
        evidence=[
            F.min(F.when(is_malformed, F.col("line_id"))).alias("first_bad_line_id")
        ],
    )
    # Files with no records are considered valid.
    files_df = workspace.rows("customer_csv").select("file_name").distinct()
    return files_df.join(validation_df, "file_name", "left").selectExpr(
        "file_name",
        "zeroifnull(row_count) AS record_count",
        "zeroifnull(failing_count) AS malformed_count",
        "first_bad_line_id",
        "coalesce(accepted, true) AS accepted",
        "zeroifnull(loaded_count) AS loaded_count",
    )


def customers_csv_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally upsert customer files, keeping each customer's latest record by arrival."""
    workspace = Workspace(spark, sf_dir)
    raw_spec = FlowSpec(
        _customer_csv_source(
            workspace, "file_name, landed_at, line_id", schema=CUSTOMER_SCHEMA
        ),
        workspace.table("raw", "customers"),
        rules=(_ID_PRESENT_RULE, _WELL_FORMED_RULE),
        quarantine=workspace.table("quarantine", "customers"),
    )
    cdc_settings = ChangeSettings(keys=["cus_id"], sequence_by=["landed_at", "line_id"])
    intg_spec = raw_spec.onward(
        workspace.table("intg", "customers"), changes=cdc_settings
    )
    source_df = read_source(spark, raw_spec.source)
    for run_index, period_filter in enumerate(
        build_period_filters(workspace.rows("customer_csv"), "landed_at", 2)
    ):
        loading.add(source_df.filter(period_filter), raw_spec, f"run-{run_index}")
        run_flow(spark, intg_spec, overwrite=False)
    return workspace.read(intg_spec.target).select(*CUSTOMER_FIELDS, "file_name")
