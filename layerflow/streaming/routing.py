"""Route a multi-topic stream to per-topic tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layerflow.session import run_concurrently
from layerflow.sinks import tables
from layerflow.sinks.layout import Table
from layerflow.sources.source import Source
from layerflow.streaming import batches
from layerflow.streaming.ingest import read_message_stream
from layerflow.streaming.redelivery import deliver_once


@dataclass(frozen=True)
class TopicRoutes:
    """A topic-to-table mapping, with a fallback table so that unmapped topics are not lost."""

    by_topic: Mapping[str, Table]
    fallback: Table

    @property
    def destinations(self) -> list[Table]:
        return list(
            {t.path: t for t in (*self.by_topic.values(), self.fallback)}.values()
        )

    def leads_to(self, destination: Table) -> Column:
        """Return a predicate that matches the messages routed to ``destination``."""
        topic = F.col("topic")
        is_routed = topic.isin(
            [name for name, table in self.by_topic.items() if table == destination]
        )
        return (
            is_routed | ~topic.isin([*self.by_topic])
            if destination == self.fallback
            else is_routed
        )


def start_routing(
    spark: SparkSession,
    source: Source,
    routes: TopicRoutes,
    state_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each raw message to its topic's table exactly once."""

    def write_messages(
        batch_name: str, messages_df: DataFrame, destinations: Sequence[Table]
    ) -> None:
        append_tasks = [
            partial(
                tables.append,
                messages_df.filter(routes.leads_to(table)),
                table,
                batch_name,
            )
            for table in destinations
        ]
        run_concurrently(messages_df.sparkSession, append_tasks)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        deliver_once(
            batch_df,
            batch_name,
            state_path,
            routes.destinations,
            partial(write_messages, batch_name),
        )

    stream_df = read_message_stream(spark, source)
    return batches.start(stream_df, state_path, write_batch, routes.destinations, every)
