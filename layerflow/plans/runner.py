"""Orchestrate the job: build specs from the control file, then run the raw and intg layers in order."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from layerflow import storage
from layerflow.errors import ConfigError, FlowError
from layerflow.functions.columns import (
    sql_string_literal,
    create_small_dataframe,
    union_all,
)
from layerflow.plans import control, spec_tables
from layerflow.plans.control import LAYERS
from layerflow.plans.flow import run_flow
from layerflow.plans.spec import FlowSpec, spec_from_row
from layerflow.plans.spec_tables import ControlMetadata, SchemaLoader
from layerflow.plans.validation import validate_across_files, require_runnable
from layerflow.schemas import load_schema
from layerflow.session import run_concurrently, tune_session
from layerflow.sinks import catalog, tables
from layerflow.sources.source import ALL_FORMATS

log = logging.getLogger(__name__)

_SUMMARY_LABELS = (
    "data_flow_id",
    "layer",
    "target_database",
    "target_table",
    "target_path",
)
_DESCRIPTION_SCHEMA = """data_flow_id string, layer string, location string, is_in_place boolean,
    table_type string, provider string, levels string, has_its_levels boolean,
    column_types string, column_names string"""
_MAX_SHOW_ROWS = 2**31 - 1


@dataclass(frozen=True)
class Step:
    """One flow in one layer. ``configured_path`` is the target path as given in the control file."""

    flow_id: str
    layer: str
    configured_path: str
    spec: FlowSpec

    def reads_from(self, other: "Step") -> bool:
        path = self.spec.source.path
        return bool(path) and any(
            storage.overlaps(path, table.path) for table in other.spec.outputs
        )


def _require_unique_targets(steps: Sequence[Step], metadata: ControlMetadata) -> None:
    """Raise if any two output or spec tables have overlapping paths or the same name."""
    outputs = [
        *metadata.tables.values(),
        *(table for step in steps for table in step.spec.outputs),
    ]
    for first, second in pairwise(sorted(table.path + "/" for table in outputs)):
        if storage.overlaps(first, second):
            raise ConfigError(f"the targets {first} and {second} overlap")
    for first, second in pairwise(
        sorted(table.identifier.lower() for table in outputs)
    ):
        if first == second:
            raise ConfigError(f"two targets are named {first}")


def _require_safe_sources(steps: Sequence[Step]) -> None:
    """Raise if a target would overwrite a source.

    Only a Parquet source may point to another flow's target, and none may point to its own flow's.
    """
    readers = [step for step in steps if step.layer == "raw"]
    for reader, writer in product(readers, steps):
        may_chain = (
            reader.flow_id != writer.flow_id and reader.spec.source.is_stored_as_parquet
        )
        if not may_chain and reader.reads_from(writer):
            raise ConfigError(
                f"the source of flow {reader.flow_id} and the {writer.layer} target "
                f"of flow {writer.flow_id} overlap"
            )


def _build_validated_steps(
    spark: SparkSession,
    specs: Mapping[str, Sequence[Row]],
    metadata: ControlMetadata,
    group: str | None,
    root: str | None,
) -> list[Step]:
    """Build and validate steps from the specs, ordered by layer (raw, then intg) and flow id."""
    steps = [
        Step(
            row.dataFlowId,
            layer,
            row.targetDetails["path"],
            spec_from_row(spark, row, root),
        )
        for layer in LAYERS
        for row in sorted(specs[layer], key=lambda row: row.dataFlowId or "")
        if group is None or row.dataFlowGroup == group
    ]
    _require_unique_targets(steps, metadata)
    _require_safe_sources(steps)
    return steps


def reload_specs(
    spark: SparkSession,
    control_file: str,
    metadata: ControlMetadata,
    env: str,
    *,
    root: str | None = None,
    schema_loader: SchemaLoader = load_schema,
) -> dict[str, list[Row]]:
    """Overwrite and register both spec tables from a control file, and return the specs by layer.

    The path may be a glob, whose matches are treated as one control file. The files and the schemas
    and rules they reference are validated first. If validation fails, the saved specs are left
    unchanged, so runs without reload keep working.
    """
    files = control.read_control_files(
        spark, storage.qualify(spark, control_file, root)
    )
    entries = control.parse_entries(files)
    collect_tasks = [
        spec_tables.build_layer_specs(entries, layer, env).collect for layer in LAYERS
    ]
    _, raw_specs, intg_specs = run_concurrently(
        spark, [partial(require_runnable, files, env), *collect_tasks]
    )
    raw_specs = [
        spec_tables.with_schema(spark, spec, schema_loader, root) for spec in raw_specs
    ]
    specs = {"raw": raw_specs, "intg": intg_specs}
    _build_validated_steps(spark, specs, metadata, None, root)
    save_tasks = [
        partial(spec_tables.save_specs, spark, specs[layer], metadata.tables[layer])
        for layer in LAYERS
    ]
    run_concurrently(spark, save_tasks)
    return specs


def catalogue_specs(
    spark: SparkSession,
    control_file: str,
    metadata: ControlMetadata,
    env: str,
    *,
    root: str | None = None,
    formats: Sequence[str] = ALL_FORMATS,
) -> DataFrame:
    """Rebuild the spec tables like :func:`reload_specs`, but at organisation-wide scale.

    Entries are not collected to the driver, and a flow is only fully validated when its group runs.
    All files are rejected, leaving the saved specs unchanged, if any file is unreadable, an id is
    duplicated, or a source format is not in ``formats``. A glob with no matches is also rejected.
    Each spec records its ``file_name``.

    Returns the per-file results of :func:`validate_across_files` with an overall ``accepted`` flag.
    """
    path = storage.qualify(spark, control_file, root)
    parsed_files = control.parse_files(control.read_control_files(spark, path))
    parsed_files = storage.materialize(
        parsed_files.withColumn("file_id", F.col("file_name")), "control-files"
    )
    validation_df = storage.materialize(
        validate_across_files(parsed_files, formats), "verdicts"
    )
    all_valid_expr = "every(is_readable AND repeated_count + unsupported_count = 0)"
    accepted = bool(validation_df.selectExpr(all_valid_expr).first()[0])
    if accepted:
        entries = control.explode_entries(parsed_files).withColumnRenamed(
            "file_id", "file_name"
        )
        for layer, table in metadata.tables.items():
            tables.overwrite(
                spec_tables.build_layer_specs(entries, layer, env, ["file_name"]), table
            )
    return validation_df.withColumn("accepted", F.lit(accepted))


def load_steps(
    spark: SparkSession,
    metadata: ControlMetadata,
    group: str | None = None,
    root: str | None = None,
) -> list[Step]:
    """Load steps from the saved spec tables, in execution order."""
    specs = {
        layer: spec_tables.read_specs(spark, table, group)
        for layer, table in metadata.tables.items()
    }
    specs["raw"] = [
        spec_tables.with_schema(spark, spec, load_schema, root) for spec in specs["raw"]
    ]
    return _build_validated_steps(spark, specs, metadata, group, root)


def _split_into_waves(steps: Sequence[Step]) -> Iterator[list[Step]]:
    """Group consecutive steps into waves that share a layer and have no read/write dependencies."""
    wave: list[Step] = []
    for step in steps:
        if any(
            s.layer != step.layer or step.reads_from(s) or s.reads_from(step)
            for s in wave
        ):
            yield wave
            wave = []
        wave.append(step)
    yield wave


def summarize_steps(spark: SparkSession, steps: Sequence[Step]) -> DataFrame:
    """Return one row per step with its target's ``row_count``, or null if not yet loaded."""
    schema = (
        ", ".join(f"{name} string" for name in _SUMMARY_LABELS) + ", row_count bigint"
    )
    count_dfs, unloaded_rows = [], []
    for step in steps:
        target = step.spec.target
        values = (
            step.flow_id,
            step.layer,
            target.database,
            target.name,
            step.configured_path,
        )
        labels = dict(zip(_SUMMARY_LABELS, values))
        if storage.exists(spark, target.path) and catalog.is_registered(spark, target):
            label_exprs = [
                f"{sql_string_literal(value)} AS {name}"
                for name, value in labels.items()
            ]
            count_dfs.append(
                catalog.read(spark, target).selectExpr(
                    *label_exprs, "count(*) AS row_count"
                )
            )
        else:
            unloaded_rows.append(labels)
    return union_all([*count_dfs, create_small_dataframe(spark, unloaded_rows, schema)])


def describe_steps(
    spark: SparkSession, steps: Sequence[Step], metadata: ControlMetadata
) -> DataFrame:
    """Return one row per step, combining its spec with the catalog metadata of its target.

    ``location`` and ``partition_columns`` use the spec's formatting when they match the spec.
    """
    catalog_rows = []
    for step in steps:
        target, catalog_info = step.spec.target, catalog.describe(
            spark, step.spec.target
        )
        partition_columns = [
            [name.lower() for name in table.partition_columns]
            for table in (target, catalog_info)
        ]
        catalog_rows.append(
            {
                "data_flow_id": step.flow_id,
                "layer": step.layer,
                "location": catalog_info.location,
                "is_in_place": storage.qualify(spark, catalog_info.location)
                == target.path,
                "table_type": catalog_info.table_type,
                "provider": catalog_info.provider,
                "levels": ",".join(catalog_info.partition_columns),
                "has_its_levels": partition_columns[0] == partition_columns[1],
                "column_types": ", ".join(map(" ".join, catalog_info.columns.items())),
                "column_names": ",".join(
                    sorted(
                        name
                        for name in catalog_info.columns
                        if not name.startswith("_")
                    )
                ),
            }
        )
    specs = union_all(
        catalog.read(spark, table).selectExpr(
            "dataFlowId AS data_flow_id", f"'{layer}' AS layer", "*"
        )
        for layer, table in metadata.tables.items()
    )
    joined_df = specs.join(
        create_small_dataframe(spark, catalog_rows, _DESCRIPTION_SCHEMA),
        ["data_flow_id", "layer"],
    )
    return joined_df.selectExpr(
        "data_flow_id",
        "layer",
        "sourceFormat AS source_format",
        "sourceDetails.path AS source_path",
        "targetDetails.database AS target_database",
        "targetDetails.table AS target_table",
        "if(is_in_place, targetDetails.path, location) AS location",
        "table_type",
        "provider",
        "if(has_its_levels, array_join(partitionColumns, ','), levels) AS partition_columns",
        "column_types",
        "column_names",
    )


def show_tables(
    spark: SparkSession, steps: Sequence[Step], metadata: ControlMetadata
) -> None:
    """Print the steps' rows from both spec tables and each target's description, untruncated."""
    is_selected = F.col("dataFlowId").isin({step.flow_id for step in steps})
    spec_dfs = [
        catalog.read(spark, table).filter(is_selected)
        for table in metadata.tables.values()
    ]
    for df in [
        *spec_dfs,
        *(catalog.describe_extended(spark, step.spec.target) for step in steps),
    ]:
        df.show(_MAX_SHOW_ROWS, truncate=False)


def run(
    spark: SparkSession,
    control_file: str | None,
    control_metadata: str | Mapping[str, str],
    env: str,
    *,
    reload: bool = True,
    group: str | None = None,
    layer: str | None = None,
    overwrite: bool = True,
    delivery: str | None = None,
    root: str | None = None,
    flows_at_once: int = 1,
    describe: bool = False,
    schema_loader: SchemaLoader = load_schema,
) -> DataFrame:
    """Load every flow into raw and then into intg, and return the :func:`summarize_steps` result.

    The first failing flow aborts the run with a :class:`FlowError`. Tables already written stay
    registered, and rerunning completes the load.

    Args:
        control_file: Path or glob of the JSON control files; only required with ``reload``.
        control_metadata: Names and paths of the spec tables, or a JSON file containing them.
        env: The environment whose settings are read from the control file.
        reload: Rebuild the spec tables first. Otherwise only the saved specs are used.
        group: Run only the flows with exactly this ``data_flow_group``.
        layer: Run only this layer, 'raw' or 'intg'.
        overwrite: Overwrite the targets. Otherwise load each source as an incremental delivery.
        delivery: Name of that delivery, used as an idempotency key for retries.
        root: Base directory for relative paths; defaults to the working directory.
        flows_at_once: Maximum number of independent flows in a layer to run concurrently.
        describe: Print the specs and each target's description after the load, and join the
            :func:`describe_steps` result to the summary.
        schema_loader: Loads the schema file referenced by a flow's ``source_schema_path``.
    """
    if layer not in (None, *LAYERS):
        raise ConfigError(f"the layers are {LAYERS}, not {layer!r}")
    tune_session(spark)
    metadata = ControlMetadata.load(spark, control_metadata, root)
    if not reload:
        steps = load_steps(spark, metadata, group, root)
    elif control_file is None:
        raise ConfigError("reloading the specs needs a control file")
    else:
        specs = reload_specs(
            spark, control_file, metadata, env, root=root, schema_loader=schema_loader
        )
        steps = _build_validated_steps(spark, specs, metadata, group, root)
    steps = [step for step in steps if layer in (None, step.layer)]

    def run_step(step: Step) -> None:
        log.info("flow %s: loading %s", step.flow_id, step.spec.target.identifier)
        try:
            run_flow(spark, step.spec, overwrite=overwrite, delivery=delivery)
        except Exception as error:
            raise FlowError(step.flow_id, step.layer, error) from error

    for wave in _split_into_waves(steps):
        run_concurrently(
            spark, [partial(run_step, step) for step in wave], flows_at_once
        )
    if not describe:
        return summarize_steps(spark, steps)
    show_tables(spark, steps, metadata)
    join_keys = ["data_flow_id", "layer", "target_database", "target_table"]
    return summarize_steps(spark, steps).join(
        describe_steps(spark, steps, metadata), join_keys
    )
