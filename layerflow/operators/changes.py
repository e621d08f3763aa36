"""Apply-changes settings for a flow, and validation of change feed rows."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.errors import ConfigError
from layerflow.functions.columns import (
    with_pushdown_barrier,
    is_true,
    composite_sort_key,
    quote,
)
from layerflow.functions.scalars import parse_timestamp_strict
from layerflow.operators import quality
from layerflow.operators.quality import Action, Rule

MODES = ("latest", "partial", "history")


def _is_name_list(names: object) -> bool:
    return isinstance(names, list | tuple) and all(
        isinstance(name, str) for name in names
    )


@dataclass(frozen=True)
class ChangeSettings:
    """Settings for applying a change feed, mirroring a ``*_cdc_apply_changes`` object.

    Attributes:
        keys: Columns that identify a row in the target table.
        sequence_by: Columns that order the changes for a key. Changes with the same key and
            sequence values are treated as duplicates.
        delete_when: SQL condition that marks a change as a delete.
        accept_when: SQL condition on a change's operation; changes that do not meet it are
            rejected.
        parse_times: Timestamp columns to parse from strings first, as
            ``{name: {"from": column, "format": pattern}}``. Formats are never inferred.
        mode: ``latest`` keeps the latest change per key, ``partial`` treats null as unchanged,
            and ``history`` keeps every version with its validity period.
        shards: Number of key-based shards in an incrementally merged table. A merge rewrites only
            the affected shards, so use about one per gigabyte for a large table that receives
            small batches.
    """

    keys: Sequence[str] = ()
    sequence_by: Sequence[str] = ()
    delete_when: str | None = None
    accept_when: str | None = None
    parse_times: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    mode: str = "latest"
    shards: int = 1

    def __post_init__(self):
        for name in ("keys", "sequence_by"):
            if not getattr(self, name) or not _is_name_list(getattr(self, name)):
                raise ConfigError(
                    f"apply-changes settings need {name} as a list of column names"
                )
        if overlap := set(self.keys) & set(self.sequence_by):
            raise ConfigError(f"{sorted(overlap)} cannot be both key and sequence")
        if self.mode not in MODES:
            raise ConfigError(
                f"apply-changes mode must be one of {MODES}, not {self.mode!r}"
            )
        if not isinstance(self.shards, int) or self.shards < 1:
            raise ConfigError(
                f"shards must be a positive whole number, not {self.shards!r}"
            )
        if any(set(spec) != {"from", "format"} for spec in self.parse_times.values()):
            raise ConfigError('each of parse_times needs exactly "from" and "format"')

    @classmethod
    def from_json(cls, text: str) -> "ChangeSettings":
        try:
            kwargs = {
                name: value
                for name, value in json.loads(text).items()
                if value is not None
            }
            return cls(**kwargs)
        except (ValueError, TypeError, AttributeError) as error:
            raise ConfigError(
                f"not apply-changes settings: {text} ({error})"
            ) from error

    def as_dict(self) -> dict:
        return asdict(self)

    @property
    def identity(self) -> list[str]:
        """The key and sequence columns used to deduplicate changes."""
        return [*self.keys, *self.sequence_by]

    @property
    def position(self) -> Column:
        """The sort key that orders changes within a key."""
        return composite_sort_key(self.sequence_by)

    @property
    def is_delete(self) -> Column:
        return is_true(F.expr(self.delete_when)) if self.delete_when else F.lit(False)


def with_parsed_timestamps(feed: DataFrame, settings: ChangeSettings) -> DataFrame:
    """Check that the feed has the required columns, then add the parsed timestamp columns."""
    specs = settings.parse_times
    required = {*settings.identity} - {*specs} | {
        spec["from"] for spec in specs.values()
    }
    if missing := required - {*feed.columns}:
        raise ConfigError(f"the feed lacks the columns {sorted(missing)}")
    for name, spec in specs.items():
        feed = with_pushdown_barrier(
            feed,
            name,
            F.expr(parse_timestamp_strict(quote(spec["from"]), spec["format"])),
        )
    return feed


def build_validity_rules(settings: ChangeSettings) -> tuple[Rule, ...]:
    """Build quarantine rules that validate the output of :func:`with_parsed_timestamps`."""

    def build_not_null_sql(names: Sequence[str]) -> str:
        return " AND ".join(f"{quote(name)} IS NOT NULL" for name in names)

    raw_sequence_cols = [
        settings.parse_times.get(n, {"from": n})["from"] for n in settings.sequence_by
    ]
    predicates = {
        "null_key": build_not_null_sql(settings.keys),
        "null_sequence": build_not_null_sql(raw_sequence_cols),
        "bad_sequence": f"NOT ({build_not_null_sql(raw_sequence_cols)}) OR {build_not_null_sql(settings.sequence_by)}",
        "bad_operation": settings.accept_when or "true",
    }
    return tuple(Rule(name, Action.QUARANTINE, sql) for name, sql in predicates.items())


def get_valid_changes(feed: DataFrame, settings: ChangeSettings) -> DataFrame:
    """Return the changes that pass validation, with their timestamps parsed."""
    return quality.get_accepted_rows(
        with_parsed_timestamps(feed, settings), build_validity_rules(settings)
    )


def get_rejected_changes(feed: DataFrame, settings: ChangeSettings) -> DataFrame:
    """Return the changes that fail validation, with all reasons in ``failed_rules``."""
    return quality.get_quarantined_rows(
        with_parsed_timestamps(feed, settings), build_validity_rules(settings)
    )
