"""Raw and intg spec tables: control entries resolved for an environment, one row per flow and layer."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerflow import storage
from layerflow.errors import ConfigError
from layerflow.functions.columns import fast_lower, create_small_dataframe
from layerflow.plans import control
from layerflow.plans.control import ENTRY_KEY, LAYERS
from layerflow.sinks import catalog, tables
from layerflow.sinks.layout import Table
from layerflow.sources.source import BROKER_FORMATS

# Spec table schema: column name to SQL type.
SPEC_FIELDS = {
    "dataFlowId": "string",
    "dataFlowGroup": "string",
    "sourceFormat": "string",
    "sourceDetails": "map<string,string>",
    "readerConfigOptions": "map<string,string>",
    "targetFormat": "string",
    "targetDetails": "map<string,string>",
    "writerConfigOptions": "map<string,string>",
    "schema": "string",
    "partitionColumns": "array<string>",
    "cdcApplyChanges": "string",
}

type SchemaLoader = Callable[[SparkSession, str], StructType]


@dataclass(frozen=True)
class ControlMetadata:
    """The name and location of each layer's spec table in a deployment."""

    tables: Mapping[str, Table]

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        config: str | Mapping[str, str],
        root: str | None = None,
    ) -> "ControlMetadata":
        """Load the metadata from a JSON file or a dictionary with the same structure."""
        if isinstance(config, str):
            config = storage.read_settings(spark, storage.qualify(spark, config, root))

        def build_table(layer: str) -> Table:
            path = storage.qualify(
                spark, config[f"control_flow_table_path_{layer}"], root
            )
            return Table(
                config["control_database"], config[f"control_flow_table_{layer}"], path
            )

        try:
            return cls({layer: build_table(layer) for layer in LAYERS})
        except KeyError as missing_key:
            raise ConfigError(f"the control metadata lacks {missing_key}") from None


def _as_map(values: Mapping[str, Column]) -> Column:
    return F.create_map(
        *(part for name, value in values.items() for part in (F.lit(name), value))
    )


def _drop_null_values(settings: Column) -> Column:
    return F.map_filter(settings, lambda _, value: value.isNotNull())


def _is_broker() -> Column:
    return fast_lower(control.text("source_format")).isin(*BROKER_FORMATS)


def _source_details(env: str) -> Column:
    """Return broker details unchanged, or file source details with the path resolved for ``env``."""
    details = control.text_map("source_details")
    other_details = F.map_filter(
        _drop_null_values(details), lambda name, _: ~name.rlike("^(path$|source_path_)")
    )
    path_map = _as_map({"path": details[f"source_path_{env}"]})
    file_details = F.map_zip_with(
        path_map, other_details, lambda _, left, right: F.coalesce(left, right)
    )
    return F.when(_is_broker(), details).otherwise(file_details)


def _build_source_fields(layer: str, env: str) -> dict[str, Column]:
    if layer == "raw":
        return {
            "sourceFormat": control.text("source_format"),
            "sourceDetails": _source_details(env),
            "readerConfigOptions": _drop_null_values(
                control.text_map("raw_reader_options")
            ),
        }
    return {
        "sourceFormat": F.lit("parquet"),
        "sourceDetails": _as_map(control.target("raw", env)),
        "readerConfigOptions": F.create_map().cast("map<string,string>"),
    }


def _build_target_fields(layer: str, env: str) -> dict[str, Column]:
    optional_details = control.quality_settings(layer, env)
    optional_details |= {
        name: control.text(f"{layer}_{name}")
        for name in ("derived_columns", "unique_columns")
    }
    partition_columns = control.text(f"{layer}_partition_columns")
    if layer == "raw":
        partition_columns = F.coalesce(partition_columns, F.lit(""))
    return {
        "targetFormat": F.lit("parquet"),
        "targetDetails": F.map_concat(
            _as_map(control.target(layer, env)),
            _drop_null_values(_as_map(optional_details)),
        ),
        "writerConfigOptions": _drop_null_values(
            control.text_map(f"{layer}_writer_options")
        ),
        "partitionColumns": F.array(partition_columns),
        "cdcApplyChanges": F.expr(control.field(f"{layer}_cdc_apply_changes").json),
    }


def build_layer_specs(
    entries: DataFrame, layer: str, env: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Project entries to one layer's specs. ``keep`` lists entry columns to pass through."""
    spec_columns = {
        "dataFlowId": control.text("data_flow_id"),
        "dataFlowGroup": control.text("data_flow_group"),
        "schema": F.lit(None).cast("string"),
        **_build_source_fields(layer, env),
        **_build_target_fields(layer, env),
    }
    return entries.select(
        *keep, *(spec_columns[name].alias(name) for name in SPEC_FIELDS)
    )


def with_schema(
    spark: SparkSession, spec: Row, loader: SchemaLoader, root: str | None
) -> Row:
    """Populate a spec's missing ``schema`` from the file at ``source_schema_path``, if set."""
    path = spec.sourceDetails.get("source_schema_path")
    if spec["schema"] or not path:
        return spec
    schema = loader(spark, storage.qualify(spark, path, root))
    return Row(**spec.asDict() | {"schema": schema.json()})


def save_specs(spark: SparkSession, specs: Sequence[Row], table: Table) -> None:
    """Overwrite and register a deployment's spec table."""
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in SPEC_FIELDS.items())
    tables.overwrite(
        create_small_dataframe(spark, [spec.asDict() for spec in specs], schema), table
    )


def read_specs(
    spark: SparkSession, table: Table, group: str | None = None
) -> list[Row]:
    """Read the saved specs, optionally filtered by group.

    The table is re-registered in case it is missing from the catalog.
    """
    if not storage.exists(spark, table.path):
        raise ConfigError(
            f"no specs are saved at {table.path}; run once with reload on"
        )
    catalog.reset(spark, table)
    specs = catalog.read(spark, table)
    return (
        specs if group is None else specs.filter(F.col("dataFlowGroup") == group)
    ).collect()


def get_broker_details(entries: DataFrame, env: str) -> DataFrame:
    """Return one row per connection setting in each broker flow's spec."""
    specs = build_layer_specs(entries.filter(_is_broker()), "raw", env, ENTRY_KEY)
    return specs.select(
        *ENTRY_KEY,
        F.col("dataFlowId").alias("data_flow_id"),
        F.col("sourceFormat").alias("source_format"),
        F.explode("sourceDetails").alias("detail_name", "detail_value"),
    )


def get_quarantine_targets(entries: DataFrame, layer: str, env: str) -> DataFrame:
    """Return the rules path and quarantine target for each entry that defines both."""
    settings = control.quality_settings(layer, env)
    partition_columns = F.coalesce(
        settings.pop("quarantine_partition_columns"), F.lit("")
    )
    return entries.select(
        *ENTRY_KEY,
        control.text("data_flow_id").alias("data_flow_id"),
        *(value.alias(name) for name, value in settings.items()),
        partition_columns.alias("partition_columns"),
    ).filter("rules_path != '' AND quarantine_table != ''")
