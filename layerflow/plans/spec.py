"""The resolved, runnable spec for one flow in one layer."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Row, SparkSession

from layerflow import schemas, storage
from layerflow.errors import ConfigError
from layerflow.operators import quality
from layerflow.operators.changes import ChangeSettings
from layerflow.operators.quality import Action, Rule
from layerflow.sinks.layout import Table
from layerflow.sources.source import Source


@dataclass(frozen=True)
class FlowSpec:
    """A flow's source, transformations and output tables.

    Records from ``source`` get the ``derived`` columns (name to SQL expression), are validated
    against ``rules``, and are applied as CDC events if ``changes`` is set. Rows that fail a
    quarantine rule go to ``quarantine``. Invalid CDC events are also quarantined, or skipped if
    there is no quarantine table. A load fails if it has duplicates on the ``unique_by`` columns.
    """

    source: Source
    target: Table
    changes: ChangeSettings | None = None
    rules: tuple[Rule, ...] = ()
    quarantine: Table | None = None
    derived: Mapping[str, str] = field(default_factory=dict)
    unique_by: tuple[str, ...] = ()

    def __post_init__(self):
        for rule in self.rules:
            if rule.action not in Action:
                raise ConfigError(
                    f"rule {rule.name} has the unknown action {rule.action!r}"
                )
        if self.quarantine is None and quality.filter_by_action(
            self.rules, Action.QUARANTINE
        ):
            raise ConfigError(
                f"{self.target.identifier} has quarantine rules but no such table"
            )

    @property
    def outputs(self) -> list[Table]:
        return [self.target, self.quarantine] if self.quarantine else [self.target]

    def onward(self, target: Table, **settings) -> "FlowSpec":
        """Build the spec for the downstream layer, using this flow's target as its source."""
        return FlowSpec(Source("parquet", self.target.path), target, **settings)


def require_separate_folders(spark: SparkSession, spec: FlowSpec) -> None:
    """Raise if any of a flow's source, target and quarantine paths overlap.

    Spark clears a directory before overwriting it, so the data would be lost before the job failed.
    """
    paths = [table.path for table in spec.outputs] + [spec.source.path] * bool(
        spec.source.path
    )
    for first, second in combinations(
        [storage.qualify(spark, path) for path in paths], 2
    ):
        if storage.overlaps(first, second):
            raise ConfigError(f"the folders {first} and {second} of one flow overlap")


def _parse_column_list(*values: str | None) -> tuple[str, ...]:
    names = (name.strip() for value in values for name in (value or "").split(","))
    return tuple(filter(None, names))


def spec_from_row(spark: SparkSession, row: Row, root: str | None = None) -> FlowSpec:
    """Resolve a spec table row: qualify its paths, load its rules and validate its settings."""
    if row.targetFormat.lower() != "parquet":
        raise ConfigError(
            f"flow {row.dataFlowId}: targets are Parquet, not {row.targetFormat}"
        )
    details = row.targetDetails

    def resolve_path(path: str | None) -> str | None:
        return storage.qualify(spark, path, root) if path else None

    def build_table(prefix: str, partition_columns: tuple[str, ...]) -> Table:
        database, name, path = (
            details.get(prefix + key) for key in ("database", "table", "path")
        )
        if not (database and name and path):
            raise ConfigError(
                f"flow {row.dataFlowId} lacks its {prefix}database, table or path"
            )
        options = row.writerConfigOptions or {}
        return Table(database, name, resolve_path(path), partition_columns, options)

    quarantine = None
    if details.get("quarantine_table"):
        quarantine = build_table(
            "quarantine_",
            _parse_column_list(details.get("quarantine_partition_columns")),
        )
    rules_path = resolve_path(details.get("rules_path"))
    return FlowSpec(
        source=Source(
            format=row.sourceFormat,
            path=resolve_path(row.sourceDetails.get("path")),
            options={
                k: v
                for k, v in (row.readerConfigOptions or {}).items()
                if v is not None
            },
            schema=schemas.parse_schema(row.schema) if row.schema else None,
            details=row.sourceDetails,
        ),
        target=build_table("", _parse_column_list(*row.partitionColumns or ())),
        changes=(
            ChangeSettings.from_json(row.cdcApplyChanges)
            if row.cdcApplyChanges
            else None
        ),
        rules=quality.load_rules(spark, rules_path) if rules_path else (),
        quarantine=quarantine,
        derived=json.loads(details.get("derived_columns") or "{}"),
        unique_by=_parse_column_list(details.get("unique_columns")),
    )
