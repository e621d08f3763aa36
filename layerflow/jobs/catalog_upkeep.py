"""Jobs that sync the catalog with table directories without modifying any data."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.columns import create_small_dataframe, union_all
from layerflow.jobs.feeds import get_first_and_last_exports
from layerflow.jobs.workspace import Workspace
from layerflow.plans.flow import run_flow
from layerflow.plans.spec import FlowSpec
from layerflow.session import run_concurrently
from layerflow.sinks import catalog

REBUILT_TABLES = ("customer", "orders", "lineitem")


def catalog_register_external(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register a table at the first export's location, then the latest's, and report each step.

    Registering an existing table is a no-op; only a reset changes its location.
    """
    workspace = Workspace(spark, sf_dir)
    table = workspace.table("raw", "customers")
    old_table, new_table = (
        replace(table, path=workspace.path(name)) for name in ("old", "new")
    )
    first_df, last_df = get_first_and_last_exports(workspace.rows("customer_extracts"))
    writes = [
        partial(first_df.write.parquet, old_table.path),
        partial(last_df.write.parquet, new_table.path),
    ]
    run_concurrently(spark, writes)

    actions = [
        ("register", catalog.register, old_table),
        ("register_again", catalog.register, new_table),
        ("reset", catalog.reset, new_table),
    ]
    results = []
    for step_no, (action, action_fn, target) in enumerate(actions, start=1):
        action_fn(spark, target)
        metadata = catalog.describe(spark, table)
        results.append(
            {
                "step_no": step_no,
                "action": action,
                "folder": metadata.location.rpartition("/")[2],
                "table_type": metadata.table_type,
                "provider": metadata.provider,
                "row_count": workspace.read(table).count(),
            }
        )
    schema = """step_no int, action string, folder string, table_type string, provider string,
                row_count bigint"""
    return create_small_dataframe(spark, results, schema)


def catalog_drop_and_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop a database from the catalog, then rebuild it using only its table directories."""
    workspace = Workspace(spark, sf_dir)
    targets = [workspace.table("mirror", name) for name in REBUILT_TABLES]
    flows = [FlowSpec(workspace.source(target.name), target) for target in targets]
    run_concurrently(spark, [partial(run_flow, spark, flow) for flow in flows])

    for target in targets:
        catalog.deregister(spark, target)
    catalog.drop_database(spark, targets[0].database)
    stats_after_drop = [
        (
            F.lit(target.name).alias("table_name"),
            F.lit(catalog.is_registered(spark, target)).alias("listed_after_drop"),
            F.lit(spark.read.parquet(target.path).count())
            .cast("bigint")
            .alias("rows_in_folder"),
        )
        for target in targets
    ]

    for target in targets:
        catalog.register(spark, target)
    return union_all(
        workspace.read(target).agg(*stats, F.count("*").alias("rows_after_rebuild"))
        for target, stats in zip(targets, stats_after_drop)
    )
