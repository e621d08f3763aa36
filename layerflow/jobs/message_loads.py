"""Broker message ingestion jobs covering archive backfill, topic streaming and topic routing."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.columns import union_all
from layerflow.jobs.feeds import CONTACT_FIELDS, CONTACT_SCHEMA, CUSTOMER_MESSAGE_SCHEMA
from layerflow.jobs.workspace import Workspace, split_by_period
from layerflow.operators.quality import Action, Rule
from layerflow.plans.flow import run_flow
from layerflow.plans.spec import FlowSpec
from layerflow.streaming.routing import TopicRoutes, start_routing

TOPIC_TABLES = {"crm.customers": "raw_customers", "shop.sales": "raw_sales"}
UNROUTED_TABLE = "unrouted"

_ENVELOPE_COLUMNS = ["partition_no", "offset_no", "enqueued_at", "msg_key"]


def _split_into_polls(df: DataFrame) -> list[DataFrame]:
    """Split messages into three polls by enqueue time, deferring redeliveries to the last poll."""
    *earlier_polls, last_poll_df = split_by_period(df, "enqueued_at", 3)
    duplicates_df = (
        union_all(earlier_polls).groupBy(*df.columns).count().filter("count > 1")
    )
    redeliveries_df = duplicates_df.select(
        *df.columns, F.expr("explode(sequence(2, count)) AS copy")
    )
    return [
        *(poll_df.distinct() for poll_df in earlier_polls),
        last_poll_df.unionByName(redeliveries_df.drop("copy")),
    ]


def message_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill raw from archived customer messages, decoding each payload once."""
    workspace = Workspace(spark, sf_dir)
    source = workspace.source(
        "topic_messages",
        "messages",
        schema=CUSTOMER_MESSAGE_SCHEMA,
        details={"subscribe": "crm.customers"},
    )
    raw_df = workspace.load(
        FlowSpec(source, workspace.table("raw", "customer_messages"))
    )
    return raw_df.select(
        *_ENVELOPE_COLUMNS, "payload_state", *CUSTOMER_MESSAGE_SCHEMA.names
    )


def stream_messages_to_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream deduplicated sales messages into raw; send undecodable ones to a dead-letter table."""
    workspace = Workspace(spark, sf_dir)
    source = workspace.new_files("messages", CONTACT_SCHEMA)
    spec = FlowSpec(
        replace(source, details={"subscribe": "shop.sales"}),
        workspace.table("raw", "sales_messages"),
        rules=(Rule("decoded", Action.QUARANTINE, "payload_state = 'decoded'"),),
        quarantine=workspace.table("quarantine", "dead_letters"),
    )
    for poll_df in _split_into_polls(workspace.rows("topic_messages")):
        poll_df.write.mode("append").parquet(source.path)
        run_flow(spark, spec)
    return workspace.read(spec.target).select(*_ENVELOPE_COLUMNS, *CONTACT_FIELDS)


def stream_topic_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route a multi-topic stream to one table per flow and return counts and offset ranges."""
    workspace = Workspace(spark, sf_dir)
    source = workspace.new_files("messages")
    routes = TopicRoutes(
        by_topic={
            topic: workspace.table("raw", name) for topic, name in TOPIC_TABLES.items()
        },
        fallback=workspace.table("raw", UNROUTED_TABLE),
    )
    for poll_df in _split_into_polls(workspace.rows("topic_messages")):
        poll_df.write.mode("append").parquet(source.path)
        start_routing(
            spark, source, routes, workspace.path("router")
        ).awaitTermination()
    routed_df = union_all(
        workspace.read(table).withColumn("destination", F.lit(table.name))
        for table in routes.destinations
    )
    return routed_df.groupBy("destination", "topic", "partition_no").agg(
        F.count("*").alias("message_count"),
        F.count_if(F.col("msg_value").isNull()).alias("tombstone_count"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
    )
