"""Data quality rules: SQL predicates that valid rows satisfy, and actions for rows that fail.

A row passes a rule only if the predicate is true, so a null result fails. All rules for a table
are evaluated in a single pass without shuffling the rows.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow import storage
from layerflow.errors import ConfigError, DataError
from layerflow.functions.columns import all_of, is_true, condition_labels

FAILED_RULES = "failed_rules"
WARNINGS = "warnings"


class Action(StrEnum):
    """The action to take when a row fails a rule."""

    WARN = "warn"
    DROP = "drop"
    QUARANTINE = "quarantine"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate and the :class:`Action` for rows that fail it."""

    name: str
    action: str
    predicate: str

    @property
    def failed(self) -> Column:
        return ~is_true(F.expr(self.predicate))


def _sort_by_name(rules: Iterable[Rule]) -> tuple[Rule, ...]:
    return tuple(sorted(rules, key=lambda rule: rule.name))


def load_rules(spark: SparkSession, path: str) -> tuple[Rule, ...]:
    """Load rules from an ``{action: {rule name: predicate}}`` file, sorted by name."""
    actions = storage.read_settings(spark, path).items()
    if not all(isinstance(predicates, dict) for _, predicates in actions):
        raise ConfigError(
            f"{path} must map each action to an object of named conditions"
        )
    return _sort_by_name(
        Rule(n, action, p)
        for action, predicates in actions
        for n, p in predicates.items()
    )


def save_rules(spark: SparkSession, path: str, rules: Iterable[Rule]) -> None:
    """Write rules to a JSON file that a flow can reference."""
    rules_by_action: dict[str, dict[str, str]] = {}
    for rule in rules:
        rules_by_action.setdefault(rule.action, {})[rule.name] = rule.predicate
    storage.write_text(spark, path, json.dumps(rules_by_action, indent=2))


def rules_from_table(
    rules_df: DataFrame, env: str, source_table: str
) -> tuple[Rule, ...]:
    """Return the deployed rules for an environment and source table, sorted by name."""
    matching_df = rules_df.filter(
        (F.col("env") == env) & (F.col("source_table") == source_table)
    )
    return _sort_by_name(
        Rule(r.rule_name, r.rule_action, r.predicate) for r in matching_df.collect()
    )


def filter_by_action(rules: Iterable[Rule], *actions: Action) -> tuple[Rule, ...]:
    return tuple(rule for rule in rules if rule.action in actions)


def passes_all(rules: Iterable[Rule]) -> Column:
    """Return a condition that is true if a row passes all rules. Supports predicate pushdown."""
    return all_of(F.expr(rule.predicate) for rule in rules)


def fails_any(rules: Iterable[Rule]) -> Column:
    """Return a condition that is true if a row fails any rule. It is never null."""
    return ~is_true(passes_all(rules))


def failed_rule_names(rules: Iterable[Rule]) -> Column:
    """Return the comma-separated names of the rules that a row fails, in rule order."""
    return F.concat_ws(",", *(F.when(rule.failed, rule.name) for rule in rules))


def _with_warnings(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    warn_rules = filter_by_action(rules, Action.WARN)
    return df.withColumn(WARNINGS, failed_rule_names(warn_rules)) if warn_rules else df


def get_warnings_column(df: DataFrame) -> Column:
    """Return the ``warnings`` column, or an empty string if the flow has no ``warn`` rules."""
    return (F.col(WARNINGS) if WARNINGS in df.columns else F.lit("")).alias(WARNINGS)


def get_accepted_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows not dropped or quarantined, adding ``warnings`` if there are ``warn`` rules."""
    blocking_rules = filter_by_action(rules, Action.DROP, Action.QUARANTINE)
    return _with_warnings(df.filter(passes_all(blocking_rules)), rules)


def get_quarantined_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that fail a quarantine rule but no drop rule, with their ``failed_rules``."""
    quarantine_rules = filter_by_action(rules, Action.QUARANTINE)
    quarantined_df = df.filter(
        passes_all(filter_by_action(rules, Action.DROP)) & fails_any(quarantine_rules)
    )
    return _with_warnings(quarantined_df, rules).withColumn(
        FAILED_RULES, failed_rule_names(quarantine_rules)
    )


def compute_rule_metrics(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows that pass and fail each rule, without applying any actions."""
    failure_counts = [
        F.struct(F.lit(rule.name), F.lit(str(rule.action)), F.count_if(rule.failed))
        for rule in rules
    ]
    schema = "array<struct<rule_name:string, rule_action:string, failed_count:bigint>>"
    return (
        df.agg(
            F.count("*").alias("total"),
            F.array(*failure_counts).cast(schema).alias("rules"),
        )
        .select("total", F.inline("rules"))
        .selectExpr(
            "rule_name",
            "rule_action",
            "total - failed_count passed_count",
            "failed_count",
        )
    )


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise ``DataError`` if any row violates a rule whose action is ``fail``."""
    if fatal_rules := filter_by_action(rules, Action.FAIL):
        violations = (
            compute_rule_metrics(df, fatal_rules).filter("failed_count > 0").collect()
        )
        if violations:
            summary = ", ".join(
                f"{row.rule_name} ({row.failed_count} rows)" for row in violations
            )
            raise DataError(f"fatal quality rules failed: {summary}")


def aggregate_failed_rule_names(rules: Iterable[Rule]) -> Column:
    """Return an aggregate expression listing the rules failed by any row in the group."""
    failures: Mapping[str, Column] = {
        rule.name: F.bool_or(rule.failed) for rule in rules
    }
    return F.concat_ws(",", *condition_labels(failures))
