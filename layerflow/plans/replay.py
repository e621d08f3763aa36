"""Revalidate a flow's quarantined rows after its quality rules have changed."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.errors import ConfigError
from layerflow.functions.columns import first_matching_label
from layerflow.operators import quality
from layerflow.operators.quality import FAILED_RULES, WARNINGS, Action
from layerflow.plans import loading
from layerflow.plans.spec import FlowSpec
from layerflow.sinks import folders, folding, markers
from layerflow.sinks.layout import DELIVERY
from layerflow.sources.source import Source
from layerflow.storage import Journal

OUTCOME = "outcome"


def _classify_quarantined_rows(spark: SparkSession, spec: FlowSpec) -> DataFrame:
    path = spec.quarantine.path
    layout = folding.require_append_layout(spark, spec.quarantine)
    quarantined_df = folders.read_deliveries(
        spark, path, layout, markers.list_completed(spark, path)
    )
    quarantined_df, rules = loading.prepare_records(quarantined_df, spec)
    conditions = {
        "dropped": quality.fails_any(quality.filter_by_action(rules, Action.DROP)),
        "held": quality.fails_any(quality.filter_by_action(rules, Action.QUARANTINE)),
    }
    rules_by_column = {
        FAILED_RULES: quality.filter_by_action(rules, Action.DROP, Action.QUARANTINE)
    }
    if (
        quality.filter_by_action(rules, Action.WARN)
        or WARNINGS in quarantined_df.columns
    ):
        rules_by_column[WARNINGS] = quality.filter_by_action(rules, Action.WARN)
        quarantined_df = quarantined_df.withColumn(
            WARNINGS, quality.get_warnings_column(quarantined_df)
        )
    updated_columns = {
        name: quality.failed_rule_names(column_rules)
        for name, column_rules in rules_by_column.items()
    }
    return (
        quarantined_df.withColumns(
            {
                OUTCOME: first_matching_label(conditions, "released"),
                "_old": F.struct(*rules_by_column),
            }
        )
        .withColumns(updated_columns)
        .withColumn(
            "_changed",
            (F.col(OUTCOME) != "held") | (F.struct(*rules_by_column) != F.col("_old")),
        )
        .drop("_old")
    )


def _filter_by_outcome(outcomes_df: DataFrame, outcome: str) -> DataFrame:
    return outcomes_df.filter(F.col(OUTCOME) == outcome).drop(OUTCOME, "_changed")


def _get_released_rows(outcomes_df: DataFrame) -> DataFrame:
    return _filter_by_outcome(outcomes_df, "released").drop(DELIVERY, FAILED_RULES)


def _apply_outcomes(outcomes_df: DataFrame, spec: FlowSpec, replay_id: str) -> None:
    """Apply the persisted outcomes idempotently, with one write per table."""
    has_released_rows = F.bool_or(F.col(OUTCOME) == "released")
    changed_deliveries = dict(
        outcomes_df.filter("_changed")
        .groupBy(DELIVERY)
        .agg(has_released_rows)
        .collect()
    )
    if any(changed_deliveries.values()):
        loading.add(
            _get_released_rows(outcomes_df),
            replace(spec, rules=()),
            replay_id,
            [spec.target],
        )
    if changed_deliveries:
        quarantined_df = _filter_by_outcome(outcomes_df, "held").filter(
            F.col(DELIVERY).isin(*changed_deliveries)
        )
        folding.replace_deliveries(
            outcomes_df.sparkSession,
            spec.quarantine,
            list(changed_deliveries),
            quarantined_df,
        )


def replay(spark: SparkSession, spec: FlowSpec) -> DataFrame:
    """Release quarantined rows that pass the flow's current rules, leaving only 'held' rows.

    Released rows are appended or merged like any delivery, with warnings from the new rules. If
    any of them violates a FAIL rule, no rows are moved. The flow must have been loaded with
    overwrite off; otherwise, rerun it instead. Outcomes are persisted before any row is moved, so
    an interrupted replay is completed by the next one.

    Returns the revalidated rows with their ``outcome`` (dropped, held or released) and updated
    ``failed_rules``.
    """
    if spec.quarantine is None:
        raise ConfigError(f"{spec.target.identifier} has no quarantine to replay")
    spec = replace(spec, source=Source("parquet", spec.quarantine.path), derived={})
    journal = Journal(spark, f"{spec.quarantine.state_path}/replays")

    def read_outcomes(replay_id: str) -> DataFrame:
        return spark.read.parquet(f"{journal.folder}/{replay_id}")

    def commit_replay(outcomes_df: DataFrame, replay_id: str) -> None:
        _apply_outcomes(outcomes_df, spec, replay_id)
        journal.add({"unfinished": None})

    if pending_id := (journal.latest() or {}).get("unfinished"):
        commit_replay(read_outcomes(pending_id), pending_id)
    replay_id = f"replay-{uuid.uuid4().hex[:12]}"
    _classify_quarantined_rows(spark, spec).write.parquet(
        f"{journal.folder}/{replay_id}"
    )
    outcomes_df = read_outcomes(replay_id)
    loading.split(_get_released_rows(outcomes_df), spec)
    journal.add({"unfinished": replay_id})
    commit_replay(outcomes_df, replay_id)
    return outcomes_df.drop("_changed")
