"""Persist a stream's schema across runs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from layerflow import schemas
from layerflow.plans.spec import FlowSpec
from layerflow.storage import Journal


def _with_earliest_first_seen(
    current_schema: StructType, inferred_schema: StructType
) -> StructType:
    """Keep each column's earliest ``first_landed_at``, which may come from a late-arriving file."""
    first_seen = {
        field.name: field.metadata.get("first_landed_at") for field in inferred_schema
    }

    def update_first_seen(field: StructField) -> StructField:
        timestamps = [
            t
            for t in (field.metadata.get("first_landed_at"), first_seen.get(field.name))
            if t
        ]
        metadata = field.metadata | (
            {"first_landed_at": min(timestamps)} if timestamps else {}
        )
        return StructField(field.name, field.dataType, metadata=metadata)

    return StructType([update_first_seen(field) for field in current_schema])


@dataclass(frozen=True)
class PinnedSchema:
    """A flow's declared schema or, if there is none, the schema inferred from its initial data.

    It is stored alongside the target so that a restart does not infer different types from new
    files. With schema evolution, new columns are appended; existing columns are never dropped and
    never change type.
    """

    spark: SparkSession
    spec: FlowSpec

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.spec.target.state_path}/schema")

    def current(self) -> StructType:
        """Return the current schema, which is empty if none is declared and no data has arrived."""
        declared_schema = self.spec.source.schema
        if declared_schema and not self.spec.source.evolves:
            return declared_schema
        stored_schema = StructType.fromJson(self._journal.latest() or {"fields": []})
        return schemas.merge_schemas(declared_schema or StructType(), stored_schema)

    def choose(self, infer_schema: Callable[[], StructType]) -> StructType:
        """Return the schema for the next batch, calling ``infer_schema`` only when needed."""
        current_schema = self.current()
        if current_schema and not self.spec.source.evolves:
            return current_schema
        inferred_schema = infer_schema()
        merged_schema = schemas.merge_schemas(
            _with_earliest_first_seen(current_schema, inferred_schema), inferred_schema
        )
        if merged_schema != current_schema:
            self._journal.add(merged_schema.jsonValue())
        return merged_schema
