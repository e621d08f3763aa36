"""Source tables for a job, and the output directories and databases for a single run."""

import json
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerflow import storage
from layerflow.operators import quality
from layerflow.plans.control import LAYERS
from layerflow.plans.flow import run_flow
from layerflow.plans.spec import FlowSpec
from layerflow.session import tune_session
from layerflow.sinks import catalog
from layerflow.sinks.layout import Table
from layerflow.sources.source import Source


def source_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def build_period_filters(
    df: DataFrame, time_col: str, num_periods: int
) -> list[Column]:
    """Build filters that split ``df`` into ``num_periods`` equal intervals of ``time_col``."""
    min_ts, max_ts = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_ts is None:
        return [F.lit(True)]
    ts = F.col(time_col)
    boundaries = [
        F.lit((min_ts + (max_ts - min_ts) * i / num_periods).isoformat()).cast(
            df.schema[time_col].dataType
        )
        for i in range(1, num_periods)
    ]
    middle_filters = [(ts >= start) & (ts < end) for start, end in pairwise(boundaries)]
    return [ts < boundaries[0], *middle_filters, ts >= boundaries[-1]]


def split_by_period(df: DataFrame, time_col: str, num_periods: int) -> list[DataFrame]:
    """Return one DataFrame per period from :func:`build_period_filters`, oldest first."""
    return [
        df.filter(condition)
        for condition in build_period_filters(df, time_col, num_periods)
    ]


class Workspace:
    """A per-run directory under ``spark.checkpoint.dir`` with its own databases.

    Runs never share a workspace, so they can execute concurrently. The workspace outlives the job
    because the DataFrame that a job returns reads from its tables.
    """

    def __init__(self, spark: SparkSession, sf_dir: str):
        tune_session(spark)
        self.spark = spark
        self.root = storage.scratch_folder(spark, "job")
        self._sf_dir = storage.qualify(spark, sf_dir)

    def rows(self, name: str) -> DataFrame:
        """Read a source table as a DataFrame."""
        return source_table(self.spark, self._sf_dir, name)

    def source(self, name: str, source_format: str = "parquet", **settings) -> Source:
        """Return a flow source for the named source table."""
        return Source(source_format, f"{self._sf_dir}/{name}.parquet", **settings)

    def new_files(
        self, content: str, schema: StructType | None = None, **options: str
    ) -> Source:
        """Return an incremental source that ingests each file in the landing directory once."""
        options = {"cloudFiles.format": content, **options}
        return Source("cloudFiles", self.path("landing"), options, schema)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(
        self, layer: str, name: str, *partition_columns: str, **options: str
    ) -> Table:
        """Define a target table and its writer options in this workspace's ``layer`` database."""
        database = f"{layer}_{self.root[-12:]}"
        catalog.create_database(self.spark, database, self.path("databases", database))
        return Table(database, name, self.path(layer, name), partition_columns, options)

    def read(self, table: Table) -> DataFrame:
        """Read a loaded table by its catalog name."""
        return catalog.read(self.spark, table)

    def load(self, *specs: FlowSpec) -> DataFrame:
        """Run flows sequentially and read the last flow's target table from the catalog."""
        for spec in specs:
            run_flow(self.spark, spec)
        return self.read(specs[-1].target)

    def both_layers(self, source: Source, name: str) -> tuple[FlowSpec, FlowSpec]:
        """Build pass-through flows that load a source into the raw layer and then into intg."""
        raw_spec = FlowSpec(source, self.table("raw", name))
        return raw_spec, raw_spec.onward(self.table("intg", name))

    def control_entry(self, name: str, source: Source, env: str) -> dict:
        """Build the control entry equivalent to :meth:`both_layers`."""
        entry = {
            "data_flow_id": name,
            "source_format": source.format,
            "source_details": {f"source_path_{env}": source.path, **source.details},
            "raw_reader_options": source.options,
        }
        for layer in LAYERS:
            target = self.table(layer, name)
            entry[f"{layer}_database_{env}"] = target.database
            entry[f"{layer}_table"] = target.name
            entry[f"{layer}_table_path_{env}"] = target.path
        return entry

    def rule_fields(self, name: str, rules: Sequence[quality.Rule], env: str) -> dict:
        """Write a rule file, and return the control fields that apply it to a flow's raw layer."""
        path = self.path("config", f"{name}_rules.json")
        quarantine = self.table("quarantine", name)
        quality.save_rules(self.spark, path, rules)
        return {
            f"raw_data_quality_expectations_json_{env}": path,
            f"raw_database_quarantine_{env}": quarantine.database,
            "raw_quarantine_table": quarantine.name,
            f"raw_quarantine_table_path_{env}": quarantine.path,
        }

    def control_file(self, entries: Sequence[Mapping]) -> str:
        """Write entries as a control file and return its path."""
        path = self.path("config", "flows.json")
        storage.write_text(self.spark, path, json.dumps(entries, indent=2))
        return path

    def control_metadata(self) -> dict[str, str]:
        """Build control metadata that places the spec tables in this workspace."""
        metadata = {}
        for layer in LAYERS:
            spec_table = self.table("control", f"{layer}_specs")
            metadata["control_database"] = spec_table.database
            metadata[f"control_flow_table_{layer}"] = spec_table.name
            metadata[f"control_flow_table_path_{layer}"] = spec_table.path
        return metadata
