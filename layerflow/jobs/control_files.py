"""Jobs over control files submitted by multiple teams: validation, spec tables and lineage."""

from pyspark.sql import DataFrame, SparkSession

from layerflow.jobs.workspace import Workspace, source_table
from layerflow.operators import lineage
from layerflow.operators.skew import repartition_for_parsing
from layerflow.plans import control, spec_tables, validation
from layerflow.plans.control import ENTRY_KEY
from layerflow.sinks import tables

_SPEC_LEADING_COLUMNS = [
    *ENTRY_KEY,
    "dataFlowId AS data_flow_id",
    "dataFlowGroup AS data_flow_group",
    "sourceFormat AS source_format",
]
_SPEC_TRAILING_COLUMNS = [
    "targetFormat AS target_format",
    "targetDetails.database AS target_database",
    "targetDetails.table AS target_table",
    "targetDetails.path AS target_path",
    "partitionColumns[0] AS partition_columns",
    "cdcApplyChanges AS cdc_apply_changes",
]


def _read_control_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_for_parsing(source_table(spark, sf_dir, "control_files"))


def _read_control_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return control.parse_entries(_read_control_files(spark, sf_dir))


def _save_and_read_specs(
    spark: SparkSession, sf_dir: str, layer: str, env: str
) -> DataFrame:
    workspace = Workspace(spark, sf_dir)
    entries_df = validation.get_accepted_entries(_read_control_files(spark, sf_dir))
    table = workspace.table("control", f"{layer}_specs")
    tables.overwrite(
        spec_tables.build_layer_specs(entries_df, layer, env, keep=ENTRY_KEY), table
    )
    return workspace.read(table)


def load_raw_specs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the raw specs of all accepted control files for dev and return them flattened."""
    options_expr = """array_join(transform(sort_array(map_entries(readerConfigOptions)),
                                      option -> option.key || '=' || option.value), '&')"""
    return _save_and_read_specs(spark, sf_dir, "raw", "dev").selectExpr(
        *_SPEC_LEADING_COLUMNS,
        "sourceDetails.source_database AS source_database",
        "sourceDetails.source_table AS source_table",
        "sourceDetails.path AS source_path",
        f"{options_expr} AS reader_options",
        *_SPEC_TRAILING_COLUMNS,
    )


def load_intg_specs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and return the intg specs for prod. Each flow reads from its own raw target."""
    return _save_and_read_specs(spark, sf_dir, "intg", "prod").selectExpr(
        *_SPEC_LEADING_COLUMNS,
        "sourceDetails.database AS source_database",
        "sourceDetails.table AS source_table",
        "sourceDetails.path AS source_path",
        *_SPEC_TRAILING_COLUMNS,
    )


def control_file_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accept or reject each control file of plain file-based flows, reporting the first failure."""
    files_df = control.parse_files(_read_control_files(spark, sf_dir))
    return validation.validate_files(files_df).select(
        "file_id", "entry_count", "verdict"
    )


def control_duplicate_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate flow ids within each control file."""
    return validation.find_duplicate_ids(_read_control_entries(spark, sf_dir))


def control_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every prod validation error for each entry, so teams can fix them all at once."""
    return validation.find_violations(_read_control_entries(spark, sf_dir), "prod")


def control_cdc_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the CDC settings for each flow and layer, and whether they are valid."""
    return validation.validate_change_settings(_read_control_entries(spark, sf_dir))


def control_quarantine_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rule file and quarantine target for each flow with data quality rules in prod."""
    return spec_tables.get_quarantine_targets(
        _read_control_entries(spark, sf_dir), "raw", "prod"
    )


def control_message_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the connection details in broker flow specs without contacting a broker."""
    return spec_tables.get_broker_details(_read_control_entries(spark, sf_dir), "prod")


def control_target_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find flows across all control files that would overwrite each other's prod target path."""
    return validation.find_target_conflicts(
        _read_control_entries(spark, sf_dir), "prod"
    )


def lineage_downstream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all prod paths directly or transitively downstream of each root source."""
    return lineage.find_downstream_paths(
        validation.get_lineage_edges(_read_control_entries(spark, sf_dir), "prod")
    )
