"""Schema serialization to and from JSON files, and schema evolution for new source columns."""

import json
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from layerflow import storage
from layerflow.errors import ConfigError


def text_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def parse_schema(text: str) -> StructType:
    """Parse a schema from Spark's schema JSON or a DDL string such as ``id int, x date``."""
    if not text.lstrip().startswith("{"):
        return StructType.fromDDL(text)
    try:
        return StructType.fromJson(json.loads(text))
    except (ValueError, KeyError, TypeError) as error:
        raise ConfigError(f"not a schema: {text}") from error


def load_schema(spark: SparkSession, path: str) -> StructType:
    """Load a schema from a file or a Spark output folder."""
    part_files = storage.glob(spark, f"{path}/part-*")
    return parse_schema(storage.read_text(spark, part_files[0] if part_files else path))


def save_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Save a schema as a JSON file that a flow can reference in ``source_schema_path``."""
    storage.write_text(spark, path, json.dumps(schema.jsonValue(), indent=2))


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Return ``existing`` plus any new ``incoming`` columns, matching names case-insensitively."""
    existing_names = {name.lower() for name in existing.names}
    return StructType(
        [
            *existing,
            *(field for field in incoming if field.name.lower() not in existing_names),
        ]
    )


def apply_schema_hints(inferred: StructType, hints: StructType) -> StructType:
    """Return all hinted columns, inferred or not, followed by the remaining inferred columns."""
    return StructType(
        [*hints, *(field for field in inferred if field.name not in hints.names)]
    )


def find_type_changes(existing: StructType, incoming: StructType) -> list[str]:
    """Return the names of columns that appear in both schemas with different types."""
    existing_types = {
        field.name.lower(): field.dataType.simpleString() for field in existing
    }
    common_fields = [
        field for field in incoming if field.name.lower() in existing_types
    ]
    return [
        f.name
        for f in common_fields
        if f.dataType.simpleString() != existing_types[f.name.lower()]
    ]


def has_case_collisions(data_type: DataType) -> bool:
    """Return whether any struct has field names differing only in case, which tables reject."""
    match data_type:
        case ArrayType(elementType=element_type):
            return has_case_collisions(element_type)
        case StructType(names=names, fields=fields):
            has_duplicates = len({name.lower() for name in names}) < len(names)
            return has_duplicates or any(
                has_case_collisions(field.dataType) for field in fields
            )
    return False
