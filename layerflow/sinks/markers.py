"""Track which deliveries have been fully written to a table.

The last step of every delivery writes a completion marker. The first step of an append records the
delivery in a sequential log. The log lets the next layer find new deliveries, and the next load
find incomplete ones, without listing the full history.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import SparkSession

from layerflow import storage
from layerflow.errors import ConfigError
from layerflow.sinks.layout import Table


def validate_delivery_name(delivery: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", delivery):
        raise ConfigError(
            f"a delivery is named with letters, digits and _ . - only: {delivery!r}"
        )
    return delivery


def _open_delivery_log(spark: SparkSession, path: str) -> storage.Journal:
    return storage.Journal(spark, f"{path}/_delivery_log")


def begin_deliveries(spark: SparkSession, path: str, deliveries: Sequence[str]) -> None:
    """Record the deliveries in the table's delivery log before they are written."""
    _open_delivery_log(spark, path).add(
        {"id": uuid.uuid4().hex, "deliveries": list(deliveries)}
    )


def mark(spark: SparkSession, path: str, deliveries: Sequence[str]) -> None:
    """Write a completion marker to the table's folder for each delivery."""
    for delivery in deliveries:
        storage.write_text(
            spark, f"{path}/_deliveries/{validate_delivery_name(delivery)}", ""
        )


def is_complete(spark: SparkSession, path: str, delivery: str) -> bool:
    return storage.exists(
        spark, f"{path}/_deliveries/{validate_delivery_name(delivery)}"
    )


def unfinished(spark: SparkSession, path: str) -> list[str]:
    """List the deliveries that the last load started but did not complete."""
    started = (_open_delivery_log(spark, path).latest() or {}).get("deliveries", [])
    return [delivery for delivery in started if not is_complete(spark, path, delivery)]


def list_completed(spark: SparkSession, path: str) -> list[str]:
    """List all completed deliveries of a table."""
    return storage.list_names(spark, f"{path}/_deliveries")


def get_log_id(spark: SparkSession, path: str) -> str:
    """Return the ID that distinguishes this table's log from earlier logs at the same path."""
    log = _open_delivery_log(spark, path)
    return log.record(1)["id"] if log.last_number() else ""


def list_completed_since(
    spark: SparkSession, path: str, position: int
) -> tuple[list[str], int]:
    """Return the deliveries completed after a log position, and the position to resume from."""
    log = _open_delivery_log(spark, path)
    all_completed = set()
    resume_position = position
    for entry_number in range(position + 1, log.last_number() + 1):
        started = log.record(entry_number)["deliveries"]
        completed = [
            delivery for delivery in started if is_complete(spark, path, delivery)
        ]
        all_completed.update(completed)
        # The latest entry may still be in progress.
        resume_position = entry_number if completed == started else entry_number - 1
    return sorted(all_completed), resume_position


def group_by_progress(
    outputs: Sequence[Table], get_completed: Callable[[Table], Iterable[str]]
) -> dict[frozenset[str], list[Table]]:
    """Group a flow's tables by their completed deliveries, which differ only after a failed load."""
    groups: dict[frozenset[str], list[Table]] = {}
    for table in outputs:
        groups.setdefault(frozenset(get_completed(table)), []).append(table)
    return groups
