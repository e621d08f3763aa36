"""End-to-end control file runs: all flows, a single group, saved specs and database mirroring."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow import storage
from layerflow.functions.columns import create_small_dataframe, union_all
from layerflow.jobs.feeds import (
    CUSTOMER_FIELDS,
    INVOICE_CDC_SETTINGS,
    IS_BEFORE_CUTOFF,
    SECOND_INVOICE_BATCH_DATE,
)
from layerflow.jobs.quality_checks import load_quality_rules
from layerflow.jobs.workspace import Workspace
from layerflow.operators import copies
from layerflow.operators.quality import Action
from layerflow.plans.runner import catalogue_specs, reload_specs, run
from layerflow.plans.spec_tables import ControlMetadata
from layerflow.schemas import save_schema, text_schema
from layerflow.session import run_concurrently
from layerflow.sources import archive
from layerflow.sources.lines import with_file_landed_at
from layerflow.sources.source import FILE_FORMATS, Source

MAX_CONCURRENT_FLOWS = 8
MIRRORED_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)


@dataclass(frozen=True)
class Deployment:
    """A workspace with a control file built from the ``control_flows`` table."""

    work: Workspace
    flows: list[dict]
    control_file: str
    metadata: dict[str, str]

    @classmethod
    def create(cls, spark: SparkSession, sf_dir: str) -> "Deployment":
        workspace = Workspace(spark, sf_dir)
        flows = [
            row.asDict(recursive=True)
            for row in workspace.rows("control_flows").collect()
        ]
        return cls(
            workspace,
            flows,
            workspace.control_file(flows),
            workspace.control_metadata(),
        )

    def _land(self, flow: dict, env: str) -> None:
        details = flow["source_details"]
        options = flow["raw_reader_options"] or {}
        source_df = self.work.rows(details["source_table"].lower())
        landing_dir = self.work.path(details[f"source_path_{env}"])
        if flow["source_format"].lower() == "parquet":
            source_df.write.parquet(landing_dir)
        else:
            has_header = (options.get("header") or "").lower() == "true"
            comment = options.get("comment") or ""
            # The underscore prefix keeps the partition column distinct from the data columns.
            archive.restore_lines(
                source_df, landing_dir, header=has_header, comment=comment, prefix="_"
            )

    def land(self, flows: list[dict], env: str) -> None:
        """Write each flow's source table to its landing directory."""
        run_concurrently(
            self.work.spark, [partial(self._land, flow, env) for flow in flows]
        )

    def run(self, env: str, *, reload: bool = True, **settings) -> DataFrame:
        control_file = self.control_file if reload else None
        settings = {
            "root": self.work.root,
            "flows_at_once": MAX_CONCURRENT_FLOWS,
        } | settings
        return run(
            self.work.spark, control_file, self.metadata, env, reload=reload, **settings
        )


def run_all_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all flows in dev: save the specs, load raw and intg, and return the row counts."""
    deployment = Deployment.create(spark, sf_dir)
    deployment.land(deployment.flows, "dev")
    return deployment.run("dev")


def run_flow_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run only the ``crm`` group so it can be scheduled separately. All specs are still saved."""
    deployment = Deployment.create(spark, sf_dir)
    deployment.land(
        [flow for flow in deployment.flows if flow["data_flow_group"] == "crm"], "dev"
    )
    return deployment.run("dev", group="crm")


def run_saved_specs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily load without a reload: saved prod specs apply regardless of the env passed."""
    deployment = Deployment.create(spark, sf_dir)
    metadata = ControlMetadata.load(spark, deployment.metadata)
    reload_specs(
        spark, deployment.control_file, metadata, "prod", root=deployment.work.root
    )
    deployment.land(deployment.flows, "prod")
    return deployment.run("dev", reload=False)


def run_database_mirror(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mirror a database using only configuration and validate each column against its source."""
    workspace = Workspace(spark, sf_dir)
    entries = [
        workspace.control_entry(name, workspace.source(name), "prod")
        for name in MIRRORED_TABLES
    ]
    control_file = workspace.control_file(entries)
    run(
        spark,
        control_file,
        workspace.control_metadata(),
        "prod",
        flows_at_once=MAX_CONCURRENT_FLOWS,
    )

    def compare_with_source(name: str) -> DataFrame:
        comparison_df = copies.compare_copy(
            workspace.rows(name), workspace.read(workspace.table("intg", name))
        )
        return comparison_df.select(F.lit(name).alias("table_name"), "*")

    return union_all(map(compare_with_source, MIRRORED_TABLES))


def run_describe_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all flows in dev and report their specs and the catalog metadata of their tables."""
    deployment = Deployment.create(spark, sf_dir)
    deployment.land(deployment.flows, "dev")
    spec_columns = ["source_format", "source_path", "target_database", "target_table"]
    catalog_columns = ["location", "table_type", "provider", "partition_columns"]
    report_df = deployment.run("dev", describe=True)
    return report_df.select(
        "data_flow_id",
        "layer",
        *spec_columns,
        *catalog_columns,
        "column_types",
        "column_names",
    )


def control_glob_specs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload the specs from a glob of core control files, then from a glob of all team files.

    Returns each matching file's validation result and its final number of saved specs.
    """
    workspace = Workspace(spark, sf_dir)
    metadata = ControlMetadata.load(spark, workspace.control_metadata())
    core_exprs = "data_flow_id || '.json' AS name", "to_json(struct(*)) AS content"
    team_exprs = "file_id || '_' || file_name AS name", "content"

    def write_and_reload_specs(directory: str, files_df: DataFrame) -> DataFrame:
        archive.restore_contents(
            files_df, workspace.path(directory), key="name", flat=True
        )
        pattern = workspace.path(directory, "*.json")
        results_df = catalogue_specs(
            spark, pattern, metadata, "dev", formats=FILE_FORMATS
        )
        return results_df.withColumn("folder", F.lit(directory))

    results_df = write_and_reload_specs(
        "core", workspace.rows("control_flows").selectExpr(*core_exprs)
    )
    results_df = results_df.union(
        write_and_reload_specs(
            "teams", workspace.rows("control_files").selectExpr(*team_exprs)
        )
    )
    spec_counts_df = workspace.read(metadata.tables["raw"]).groupBy("file_name").count()
    return results_df.join(spec_counts_df, "file_name", "left").selectExpr(
        "folder",
        "url_decode(replace(substring_index(file_name, '/name=', -1), '+', '%2B')) AS file_name",
        "is_readable",
        "entry_count",
        "repeated_count",
        "accepted",
        "zeroifnull(count) AS spec_count",
    )


def run_mixed_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate daily runs of validated, CDC and streaming flows, counting rows per table and run.

    New files arrive before the second run. Before the third, existing files are only redelivered.
    """
    workspace = Workspace(spark, sf_dir)
    rules = load_quality_rules(
        workspace, "prod", "sales_changes", Action.DROP, Action.QUARANTINE
    )
    contacts, invoices = (
        Source("parquet", workspace.path(name)) for name in ("contacts", "invoices")
    )
    accounts = workspace.new_files("csv", header="true", recursiveFileLookup="true")
    accounts = replace(
        accounts,
        details={"source_schema_path": workspace.path("config", "schema.json")},
    )
    save_schema(
        spark, accounts.details["source_schema_path"], text_schema(CUSTOMER_FIELDS)
    )
    cdc_config = {"intg_cdc_apply_changes": INVOICE_CDC_SETTINGS.as_dict()}
    quality_config = workspace.rule_fields("contacts", rules, "prod")
    entries = [
        workspace.control_entry("contacts", contacts, "prod") | quality_config,
        workspace.control_entry("invoices", invoices, "prod") | cdc_config,
        workspace.control_entry("accounts", accounts, "prod"),
    ]
    deployment = Deployment(
        workspace,
        entries,
        workspace.control_file(entries),
        workspace.control_metadata(),
    )
    lines_df = with_file_landed_at(workspace.rows("customer_csv"), earliest=True)

    def land_batch(is_first_batch: bool) -> None:
        in_landing_batch = F.expr(IS_BEFORE_CUTOFF) == is_first_batch
        in_export_batch = (
            F.col("export_date") < SECOND_INVOICE_BATCH_DATE
        ) == is_first_batch
        workspace.rows("sales_changes").filter(in_landing_batch).write.parquet(
            contacts.path, "append"
        )
        workspace.rows("invoice_exports").filter(in_export_batch).write.parquet(
            invoices.path, "append"
        )
        archive.restore_lines(
            lines_df.filter(in_landing_batch), accounts.path, header=True
        )

    def touch_source_files() -> None:
        for directory in (contacts.path, invoices.path, f"{accounts.path}/*"):
            for file in storage.glob(spark, f"{directory}/part-*"):
                storage.touch(spark, file)

    row_counts = []
    for run_no, prepare_sources in enumerate(
        [partial(land_batch, True), partial(land_batch, False), touch_source_files], 1
    ):
        prepare_sources()
        report_df = deployment.run("prod", reload=run_no == 1, overwrite=False)
        quarantined_df = workspace.read(workspace.table("quarantine", "contacts"))
        counts_df = report_df.select("data_flow_id", "layer", "row_count")
        counts_df = counts_df.union(
            quarantined_df.selectExpr("'contacts'", "'quarantine'", "count(*)")
        )
        row_counts += [
            {"run_no": run_no, **row.asDict()} for row in counts_df.collect()
        ]
    schema = "run_no int, data_flow_id string, layer string, row_count long"
    return create_small_dataframe(spark, row_counts, schema)
