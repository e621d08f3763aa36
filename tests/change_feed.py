"""A random CDC feed generator and a sequential reference implementation for applying it."""

import random
from collections import namedtuple
from dataclasses import replace
from datetime import date, datetime, timedelta

from layerflow import ChangeSettings
from tests.support import sort_nulls_first

Change = namedtuple("Change", "id at no operation name city day")
CHANGE_SCHEMA = """id string, at timestamp_ntz, no long, operation string,
             name string, city string, day date"""


def settings(mode: str = "latest", **overrides) -> ChangeSettings:
    defaults = ChangeSettings(["id"], ["at", "no"], "operation = 'DELETE'")
    return replace(defaults, mode=mode, **overrides)


def generate_random_feed(seed: int, size: int = 300) -> list[Change]:
    """Generate out-of-order changes with one hot key, tied timestamps, nulls and duplicates."""
    rng = random.Random(seed)
    feed = [
        Change(
            "hot" if rng.random() < 1 / 3 else f"key{rng.randrange(40)}",
            datetime(2024, 1, 1) + timedelta(minutes=20 * rng.randrange(30)),
            sequence_number,
            rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]),
            rng.choice([None, "", "ann", "bo"]),
            rng.choice([None, None, "oslo", "lima"]),
            date(2024, 2, rng.randint(1, 5)),
        )
        for sequence_number in range(size)
    ]
    feed += rng.choices(feed, k=size // 10)
    rng.shuffle(feed)
    return feed


def replay_feed(feed: list[Change], mode: str = "latest") -> list[tuple]:
    """Return the expected target rows after applying the changes in sequence order."""
    current: dict[str, Change] = {}
    closed_versions = []
    for change in sorted(set(feed), key=lambda change: (change.at, change.no)):
        previous = current.pop(change.id, None)
        if previous:
            closed_versions.append((*previous, previous.at, change.at, False))
        if previous and mode == "partial":
            change = Change(
                *(old if new is None else new for old, new in zip(previous, change))
            )
        if change.operation != "DELETE":
            current[change.id] = change
    if mode == "history":
        return sort_nulls_first(
            [
                *closed_versions,
                *((*latest, latest.at, None, True) for latest in current.values()),
            ]
        )
    return sort_nulls_first(current.values())
