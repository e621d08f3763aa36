"""Apply valid CDC changes to produce the rows of a target table.

Each mode reduces the changes to a *state*, then derives the table's rows from it. Combining states
is associative, commutative and idempotent, so the result does not depend on how the feed is
batched, the order in which batches arrive, or how often a batch is replayed.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.functions.columns import column, columns, is_true, composite_sort_key
from layerflow.operators.changes import ChangeSettings
from layerflow.operators.keys import get_latest_per_key
from layerflow.operators.skew import with_next_value


class ApplyMode(ABC):
    """Base class for strategies that apply CDC changes."""

    def __init__(self, settings: ChangeSettings):
        self.settings = settings

    @property
    def state_key(self) -> list[str]:
        """The grouping columns used by :meth:`combine`."""
        return list(self.settings.keys)

    def as_state(self, changes: DataFrame) -> DataFrame:
        """Convert changes to the state schema."""
        return changes

    @abstractmethod
    def combine(self, states: DataFrame) -> DataFrame:
        """Reduce state rows to one per :attr:`state_key`."""

    @abstractmethod
    def table_rows(self, state: DataFrame) -> DataFrame:
        """Return the rows visible to readers of the target table."""

    def remembered(self, state: DataFrame) -> DataFrame:
        """Return the state metadata not included in :meth:`table_rows`, such as tombstones."""
        return state.filter(self.settings.is_delete)

    def restored(self, target_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
        """Rebuild the state from the outputs of :meth:`table_rows` and :meth:`remembered`."""
        return metadata_df.unionByName(target_df.select(*columns(metadata_df.columns)))

    def advanced(self, stored_state: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the updated state for the keys in ``changes``. Unchanged keys may be omitted."""
        return self.combine(
            self.as_state(changes).unionByName(stored_state, allowMissingColumns=True)
        )

    def keys_of(self, state: DataFrame) -> DataFrame:
        """Return the distinct keys in the state."""
        return state.select(*columns(self.settings.keys))

    def apply(self, changes: DataFrame) -> DataFrame:
        """Build the target table from a complete change feed."""
        return self.table_rows(self.combine(self.as_state(changes)))


class LatestMode(ApplyMode):
    """SCD Type 1: keeps the latest change per key, with tombstones to supersede late changes."""

    def combine(self, states: DataFrame) -> DataFrame:
        return get_latest_per_key(states, self.settings.keys, self.settings.sequence_by)

    def table_rows(self, state: DataFrame) -> DataFrame:
        return state.filter(~self.settings.is_delete)

    def advanced(self, stored_state: DataFrame, changes: DataFrame) -> DataFrame:
        # Read only the key and sequence columns, which determine if a stored row is superseded.
        positions = stored_state.select(
            *columns(self.settings.identity), F.lit(True).alias("_stored")
        )
        combined = changes.withColumn("_stored", F.lit(False)).unionByName(
            positions, True
        )
        latest = get_latest_per_key(
            combined, self.settings.keys, [*self.settings.sequence_by, "_stored"]
        )
        return latest.filter("NOT _stored").drop("_stored")


class PartialUpdateMode(ApplyMode):
    """Treats null as unchanged: each column keeps its latest value since the key's last delete.

    The state stores each non-key column as a struct of ``at``, the sequence position of its last
    update, and ``value``. ``_deleted_at`` is the sequence position of the key's last delete.
    """

    def _values(self, df: DataFrame) -> list[str]:
        return [
            name for name in df.columns if name not in (*self.state_key, "_deleted_at")
        ]

    def as_state(self, changes: DataFrame) -> DataFrame:
        position = self.settings.position
        is_delete = self.settings.is_delete

        def pair_with_position(value: Column) -> Column:
            pair = F.struct(position.alias("at"), value.alias("value"))
            return F.when(~is_delete & value.isNotNull(), pair)

        pairs = {
            name: pair_with_position(column(name)) for name in self._values(changes)
        }
        return changes.withColumns(pairs | {"_deleted_at": F.when(is_delete, position)})

    def combine(self, states: DataFrame) -> DataFrame:
        def agg_latest(name: str, sql_type: str) -> Column:
            pair = column(name)
            # max is faster than max_by, but map and variant types are not orderable.
            is_orderable = "map<" not in sql_type and "variant" not in sql_type
            return (F.max(pair) if is_orderable else F.max_by(pair, pair["at"])).alias(
                name
            )

        aggs = [
            agg_latest(name, dtype)
            for name, dtype in states.dtypes
            if name not in self.state_key
        ]
        combined = states.groupBy(*columns(self.state_key)).agg(*aggs)
        return combined.select(*columns(states.columns))

    def table_rows(self, state: DataFrame) -> DataFrame:
        def get_live_value(pair: Column) -> Column:
            return F.when(~is_true(pair["at"] <= F.col("_deleted_at")), pair["value"])

        df = state.withColumns(
            {name: get_live_value(column(name)) for name in self._values(state)}
        )
        # Every change sets the sequence columns, so they are non-null exactly when the key is live.
        return df.filter(column(self.settings.sequence_by[0]).isNotNull()).drop(
            "_deleted_at"
        )

    def remembered(self, state: DataFrame) -> DataFrame:
        return state.withColumns(
            {name: column(name)["at"] for name in self._values(state)}
        )

    def restored(self, target_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
        def rebuild_pair(name: str) -> Column:
            pair = F.struct(
                column(name).alias("at"), F.col("_row")[name].alias("value")
            )
            return F.when(column(name).isNotNull(), pair)

        values = target_df.select(*columns(self.state_key), F.struct("*").alias("_row"))
        joined = metadata_df.join(values, self.state_key, "left")
        state = joined.withColumns(
            {name: rebuild_pair(name) for name in self._values(metadata_df)}
        )
        return state.select(*columns(metadata_df.columns))


class HistoryMode(ApplyMode):
    """SCD Type 2: keeps every version, with ``valid_from``, ``valid_to`` and ``is_current``.

    The first sequence column defines the validity period and the others are tie-breakers.
    ``valid_to`` is exclusive. A delete closes a version without creating a new one.
    """

    @property
    def state_key(self) -> list[str]:
        return self.settings.identity

    def combine(self, states: DataFrame) -> DataFrame:
        return states.dropDuplicates(self.state_key)

    def table_rows(self, state: DataFrame) -> DataFrame:
        return self._with_periods(state, timeline=state)

    def keys_of(self, state: DataFrame) -> DataFrame:
        return super().keys_of(state).distinct()

    def apply(self, changes: DataFrame) -> DataFrame:
        # Duplicates do not affect the timeline, so it can skip the deduplication shuffle.
        return self._with_periods(self.combine(changes), timeline=changes)

    def _with_periods(self, state: DataFrame, timeline: DataFrame) -> DataFrame:
        keys, (time_col, *tie_breakers) = self.settings.keys, self.settings.sequence_by
        # Only the last change per key and timestamp has a non-empty validity period. Compute end
        # times from the key and sequence columns alone, then join the wide rows back. The join
        # key is unique, so the join cannot be skewed.
        boundaries = timeline.select(*columns(self.state_key))
        if tie_breakers:
            aggs = [
                F.max_by(column(n), composite_sort_key(tie_breakers)).alias(n)
                for n in tie_breakers
            ]
            boundaries = boundaries.groupBy(*columns([*keys, time_col])).agg(*aggs)
        else:
            boundaries = boundaries.distinct()
        end_times = with_next_value(boundaries, keys, time_col, "_next").withColumn(
            "_closes", F.lit(True)
        )
        valid_to = F.when(F.col("_closes"), F.col("_next")).otherwise(column(time_col))
        return (
            state.filter(~self.settings.is_delete)
            .join(end_times, self.state_key, "left")
            .withColumn("valid_from", column(time_col))
            .withColumn("valid_to", valid_to)
            .withColumn("is_current", F.col("valid_to").isNull())
            .select(*columns(state.columns), "valid_from", "valid_to", "is_current")
        )


def get_apply_mode(settings: ChangeSettings) -> ApplyMode:
    return {"latest": LatestMode, "partial": PartialUpdateMode, "history": HistoryMode}[
        settings.mode
    ](settings)


def apply_changes(changes: DataFrame, settings: ChangeSettings) -> DataFrame:
    """Build the target table from a complete feed of valid changes."""
    return get_apply_mode(settings).apply(changes)
