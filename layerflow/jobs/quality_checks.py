"""Data quality jobs: rule metrics, quarantine, batch validation and reconciliation."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.errors import DataError
from layerflow.functions.columns import union_all
from layerflow.jobs.feeds import CONTACT_CDC_SETTINGS
from layerflow.jobs.workspace import Workspace
from layerflow.operators import change_reports, quality
from layerflow.operators.gate import load_valid_groups
from layerflow.operators.quality import FAILED_RULES, Action, Rule
from layerflow.plans.flow import run_flow
from layerflow.plans.replay import OUTCOME, replay
from layerflow.plans.runner import run
from layerflow.plans.spec import FlowSpec
from layerflow.session import run_concurrently
from layerflow.storage import materialize

CHECKED_TABLES = ("sales_changes", "invoice_exports", "customer_extracts")

_BLOCKING_ACTIONS = (Action.DROP, Action.QUARANTINE)
_LANDING_DATE_PARTITION = {"landed_on": "to_date(landed_at)"}


def load_quality_rules(
    workspace: Workspace, env: str, table: str, *actions: Action
) -> tuple[Rule, ...]:
    """Load a source table's rules from ``quality_rules``, filtered to the given actions."""
    rules = quality.rules_from_table(workspace.rows("quality_rules"), env, table)
    return quality.filter_by_action(rules, *actions)


def _build_validated_changes_spec(
    workspace: Workspace, *quarantine_partitions: str
) -> FlowSpec:
    return FlowSpec(
        workspace.source("sales_changes"),
        workspace.table("raw", "contact_changes"),
        rules=load_quality_rules(
            workspace, "prod", "sales_changes", *_BLOCKING_ACTIONS
        ),
        quarantine=workspace.table(
            "quarantine", "contact_changes", *quarantine_partitions
        ),
        derived=_LANDING_DATE_PARTITION,
    )


def quality_rule_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count passing and failing rows for each prod rule, scanning each table once."""
    workspace = Workspace(spark, sf_dir)
    rules_df = workspace.rows("quality_rules")

    def compute_table_metrics(table: str) -> DataFrame:
        rules = quality.rules_from_table(rules_df, "prod", table)
        counts_df = quality.compute_rule_metrics(workspace.rows(table), rules)
        return counts_df.withColumn("source_table", F.lit(table))

    rule_ids_df = rules_df.filter("env = 'prod'").select(
        "rule_id", "source_table", "rule_name"
    )
    metrics_df = rule_ids_df.join(
        union_all(map(compute_table_metrics, CHECKED_TABLES)),
        ["source_table", "rule_name"],
    )
    return metrics_df.select(
        *rule_ids_df.columns, "rule_action", "passed_count", "failed_count"
    )


def quality_clean_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the customers that pass all blocking rules and flag rows that fail warning rules."""
    workspace = Workspace(spark, sf_dir)
    rules = load_quality_rules(
        workspace, "prod", "customer_extracts", Action.WARN, *_BLOCKING_ACTIONS
    )
    spec = FlowSpec(
        workspace.source("customer_extracts"),
        workspace.table("raw", "customers"),
        rules=rules,
        quarantine=workspace.table("quarantine", "customers"),
    )
    raw_df = workspace.load(spec)
    return raw_df.withColumn(quality.WARNINGS, quality.get_warnings_column(raw_df))


def quality_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the contact feed into raw and a date-partitioned quarantine; return the quarantine."""
    workspace = Workspace(spark, sf_dir)
    spec = _build_validated_changes_spec(workspace, "landed_on")
    run_flow(spark, spec)
    quarantined_df = workspace.read(spec.quarantine)
    return quarantined_df.select(
        *quarantined_df.drop(FAILED_RULES).columns, FAILED_RULES
    )


def quality_quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load with the prod rules, then revalidate the quarantined rows against the dev rules."""
    workspace = Workspace(spark, sf_dir)
    spec = _build_validated_changes_spec(workspace)
    run_flow(spark, spec, overwrite=False, delivery="first")
    dev_rules = load_quality_rules(
        workspace, "dev", "sales_changes", *_BLOCKING_ACTIONS
    )
    outcomes_df = replay(spark, replace(spec, rules=dev_rules))
    return outcomes_df.select("change_id", "id", OUTCOME, FAILED_RULES)


def quality_fail_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reject invoice batches in which any row violates a fatal rule, and load the rest."""
    workspace = Workspace(spark, sf_dir)
    fatal_rules = load_quality_rules(workspace, "prod", "invoice_exports", Action.FAIL)
    return load_valid_groups(
        workspace.rows("invoice_exports"),
        ["export_date"],
        quality.fails_any(fatal_rules),
        workspace.table("raw", "invoices"),
        evidence=[quality.aggregate_failed_rule_names(fatal_rules).alias(FAILED_RULES)],
    )


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply quality rules followed by CDC, and count the source rows by outcome.

    The counts are computed from the source alone and must reconcile with the three output tables.
    """
    workspace = Workspace(spark, sf_dir)
    rules = load_quality_rules(workspace, "prod", "sales_changes", *_BLOCKING_ACTIONS)
    entry = workspace.control_entry(
        "contacts", workspace.source("sales_changes"), "prod"
    )
    entry |= workspace.rule_fields("contacts", rules, "prod")
    entry["intg_cdc_apply_changes"] = CONTACT_CDC_SETTINGS.as_dict()
    run_pipeline = partial(
        run,
        spark,
        workspace.control_file([entry]),
        workspace.control_metadata(),
        "prod",
    )

    def count_source_outcomes() -> DataFrame:
        feed_df = workspace.rows("sales_changes").withColumn(
            "landed_on", F.to_date("landed_at")
        )
        outcomes_df = change_reports.count_row_outcomes(
            feed_df, rules, CONTACT_CDC_SETTINGS, "landed_on"
        )
        return materialize(outcomes_df, "outcomes")

    _, outcome_counts_df = run_concurrently(
        spark, [run_pipeline, count_source_outcomes]
    )
    totals = dict(outcome_counts_df.groupBy("outcome").sum("row_count").collect())
    expected = {
        "quarantine": totals.get("quarantined", 0),
        "raw": sum(
            n
            for outcome, n in totals.items()
            if outcome not in ("dropped", "quarantined")
        ),
        "intg": totals.get("current", 0),
    }
    actual = {
        layer: workspace.read(workspace.table(layer, "contacts")).count()
        for layer in expected
    }
    if actual != expected:
        raise DataError(
            f"the tables hold {actual} rows, but the source accounts for {expected}"
        )
    return outcome_counts_df
