"""Apply a flow's quality rules and CDC settings to a batch of records and write its tables.

Batch and streaming runs share these steps, so a flow behaves the same in both modes.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.operators import changes, keys, quality
from layerflow.operators.apply_changes import apply_changes
from layerflow.operators.merge import merge
from layerflow.plans.spec import FlowSpec
from layerflow.session import run_concurrently
from layerflow.sinks import tables
from layerflow.sinks.layout import DELIVERY, Table, WriteMode
from layerflow.storage import materialized


class RecordSplit(NamedTuple):
    """Accepted records for the target, and quarantined records if the flow has a quarantine table."""

    kept: DataFrame
    held: DataFrame | None


def prepare_records(
    records: DataFrame, spec: FlowSpec
) -> tuple[DataFrame, tuple[quality.Rule, ...]]:
    """Add the flow's derived columns and return the records with all applicable quality rules."""
    if spec.derived:
        records = records.withColumns(
            {name: F.expr(sql) for name, sql in spec.derived.items()}
        )
    if not spec.changes:
        return records, spec.rules
    rules = (*spec.rules, *changes.build_validity_rules(spec.changes))
    return changes.with_parsed_timestamps(records, spec.changes), rules


def split(records: DataFrame, spec: FlowSpec) -> RecordSplit:
    """Split records into accepted and quarantined rows using the flow's quality rules.

    Violations of FAIL rules and duplicate keys raise here, before any write.
    """
    records, rules = prepare_records(records, spec)
    quality.enforce_rules(records, rules)
    accepted_df = quality.get_accepted_rows(records, rules)
    if spec.unique_by:
        delivery_key = [DELIVERY] if DELIVERY in accepted_df.columns else []
        keys.require_unique(accepted_df, [*delivery_key, *spec.unique_by])
    return RecordSplit(
        accepted_df,
        quality.get_quarantined_rows(records, rules) if spec.quarantine else None,
    )


def _write_outputs(
    records: DataFrame,
    spec: FlowSpec,
    outputs: Sequence[Table],
    write: Callable[[DataFrame, Table], None],
    is_merged: bool = False,
) -> None:
    """Call ``write`` with each output table's rows.

    Non-Parquet input that is read more than once is materialized to avoid parsing it again.
    """
    fail_rules = quality.filter_by_action(spec.rules, quality.Action.FAIL)
    is_reused = is_merged or fail_rules or spec.unique_by or len(outputs) > 1
    should_materialize = is_reused and spec.source.content != "parquet"
    with (
        materialized(records, "records") if should_materialize else nullcontext(records)
    ) as records:
        accepted_df, quarantined_df = split(records, spec)
        writes = [
            partial(
                write, accepted_df if table == spec.target else quarantined_df, table
            )
            for table in outputs
        ]
        run_concurrently(records.sparkSession, writes)


def replace(records: DataFrame, spec: FlowSpec) -> None:
    """Overwrite the flow's tables with these records.

    If any table has been loaded incrementally, none of them is modified.
    """
    for table in spec.outputs:
        tables.require_write_mode(records.sparkSession, table, WriteMode.REPLACED)

    def write(df: DataFrame, table: Table) -> None:
        is_cdc_target = spec.changes and table == spec.target
        tables.overwrite(
            apply_changes(df, spec.changes) if is_cdc_target else df, table
        )

    _write_outputs(records, spec, spec.outputs, write)


def add(
    records: DataFrame,
    spec: FlowSpec,
    delivery: str,
    outputs: Sequence[Table] | None = None,
) -> None:
    """Append a delivery, or merge it for a CDC flow. The write is idempotent.

    ``outputs`` optionally restricts the write to a subset of the flow's tables.
    """

    def write(df: DataFrame, table: Table) -> None:
        if spec.changes and table == spec.target:
            merge(df, table, spec.changes, [delivery])
        else:
            tables.append(df, table, delivery)

    _write_outputs(
        records, spec, outputs or spec.outputs, write, is_merged=bool(spec.changes)
    )
