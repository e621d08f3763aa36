"""Roll back bad deliveries from a flow's tables without rereading the source files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from layerflow.operators import merge, quality
from layerflow.plans import loading
from layerflow.plans.flow import run_flow
from layerflow.plans.spec import FlowSpec
from layerflow.sinks import folders, folding, markers
from layerflow.sinks.layout import DELIVERY, WriteMode, read_layout


def _rebuild_withdrawn_keys(
    spark: SparkSession, raw: FlowSpec, intg: FlowSpec, withdrawn: Sequence[str]
) -> None:
    """Recompute the keys affected by the withdrawn deliveries from the remaining raw rows."""
    path = raw.target.path
    layout = folding.require_append_layout(spark, raw.target)

    def load_records(
        deliveries: Sequence[str],
    ) -> tuple[DataFrame, Sequence[quality.Rule]]:
        raw_df = folders.read_deliveries(spark, path, layout, deliveries)
        return loading.prepare_records(raw_df.drop(DELIVERY), intg)

    remaining = sorted(set(markers.list_completed(spark, path)).difference(withdrawn))
    withdrawn_df, _ = load_records(withdrawn)
    merge.rebuild_keys(
        withdrawn_df,
        quality.get_accepted_rows(*load_records(remaining)),
        intg.target,
        intg.changes,
    )


def withdraw(
    spark: SparkSession, raw: FlowSpec, intg: FlowSpec, deliveries: Sequence[str]
) -> None:
    """Roll back deliveries to an append-mode raw table in both the raw and intg layers.

    In a merged intg table, only the affected keys and their tombstones are rebuilt. Rows are removed
    from raw last, so an interrupted withdrawal can be completed by rerunning it. Deliveries not found
    in raw are ignored. A withdrawn name cannot be reused, so send corrections under a new name.
    Rows released by a replay belong to that replay's delivery.
    """
    folding.require_append_layout(spark, raw.target)
    withdrawn = [
        name for name in deliveries if markers.is_complete(spark, raw.target.path, name)
    ]
    if not withdrawn:
        return
    # Mark the withdrawn deliveries complete so intg never loads them, then load all pending ones.
    for table in intg.outputs:
        markers.mark(spark, table.path, withdrawn)
    run_flow(spark, intg, overwrite=False)
    for table in reversed([*raw.outputs, *intg.outputs]):
        layout = read_layout(spark, table.path)
        if layout and layout.upkeep == WriteMode.MERGED:
            _rebuild_withdrawn_keys(spark, raw, intg, withdrawn)
        elif layout:
            folding.replace_deliveries(spark, table, withdrawn)
