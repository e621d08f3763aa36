"""Strict JSON parsing with ``from_json`` that preserves value types and number formatting.

When reading values as strings, ``from_json`` cannot distinguish ``"12"`` from ``12``, ignores
content after the closing brace and rewrites ``12.50`` as ``12.5``. An ingestion layer must detect
the first two and avoid the third, so a *marker* space is inserted after every quote before parsing:

    {"a":"12","b":12}   becomes   {" a" :" 12" ," b" :12}

The JSON structure is unchanged, but every key and string now starts with a space and no other
value does. The first character of a parsed value therefore identifies its JSON type.

Expressions are built as SQL strings for ``F.expr``. A wide schema then needs one call to Spark per
column, where composing ``Column`` objects would take hundreds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from layerflow.functions.columns import with_pushdown_barrier, sql_string_literal, quote
from layerflow.functions.scalars import ISO_FORMATS, TimeFormats, try_cast_text

_OBJECT_SCHEMA = "map<string,string>"
_ARRAY_SCHEMA = "array<string>"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Matches a Unicode-escaped double quote after any number of escaped backslashes.
_UNICODE_QUOTE_PATTERN = r"(?<!\\)((?:\\\\)*+\\)u0022"
# Captures everything up to the next number outside a string, and that number if it is valid JSON.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)
# Matches part of any number that Spark might reformat.
_REFORMATTED_NUMBER_PATTERN = r"[0-9][.eE][0-9+-]|-0(?![0-9])"
# Matches a number quoted by _quote_numbers; unlike a string, it has no marker.
_QUOTED_NUMBER_PATTERN = r'"([0-9-][^"]*+)"'


def _add_string_markers(text: str) -> str:
    normalized = f"""regexp_replace({text}, {sql_string_literal(_UNICODE_QUOTE_PATTERN)}, '$1"')"""
    return (
        f"""replace(if(contains({text}, 'u0022'), {normalized}, {text}), '"', '" ')"""
    )


def _quote_numbers(marked: str) -> str:
    return f"""regexp_replace({marked}, {sql_string_literal(_NEXT_NUMBER_PATTERN)}, '$1"$2"')"""


def _marked_key_literal(name: str) -> str:
    return sql_string_literal(" " + name.replace('"', '" '))


def _strip_string_markers(text: str) -> str:
    return f"""replace({text}, '" ', '"')"""


def _read(text: str, sql_type: str) -> str:
    return f"from_json({text}, '{sql_type}', {_STRICT_JSON_OPTIONS})"


@dataclass(frozen=True)
class JsonValue:
    """A value or object key in a parsed JSON document.

    Attributes:
        marked: The value as a string with markers; null if it is missing or a JSON null.
        spelled: The same value from a copy of the document whose numbers are quoted to preserve
            their formatting. The copy is only made for rows where a number like ``12.50`` is read
            as a string. Without it, such numbers use Spark's formatting. Equals ``marked`` if the
            document was originally parsed with quoted numbers.
        depth: Lambda nesting depth, used to keep lambda variable names unique.
    """

    marked: str
    spelled: str | None = None
    depth: int = 0

    def _starts_with(self, prefix: str) -> str:
        return f"startswith({self.marked}, '{prefix}')"

    @property
    def is_string(self) -> str:
        return self._starts_with(" ")

    @property
    def is_object(self) -> str:
        return self._starts_with("{")

    @property
    def kind(self) -> str:
        """The JSON type: 'string', 'number', 'boolean', 'object', 'array' or 'null'."""
        return f"""CASE WHEN {self.marked} IS NULL THEN 'null'
                        WHEN {self.is_string} THEN 'string'
                        WHEN {self.is_object} THEN 'object'
                        WHEN {self._starts_with("[")} THEN 'array'
                        WHEN {self.marked} IN ('true', 'false') THEN 'boolean' ELSE 'number' END"""

    @property
    def as_object(self) -> JsonObject:
        members = _read(f"if({self.is_object}, {self.marked}, NULL)", _OBJECT_SCHEMA)
        return JsonObject(
            members, self.spelled and _read(self.spelled, _OBJECT_SCHEMA), self.depth
        )

    @property
    def elements(self) -> str:
        """An array of marked values; null if the value is not an array."""
        return _read(
            f"if({self._starts_with('[')}, {self.marked}, NULL)", _ARRAY_SCHEMA
        )

    @property
    def text(self) -> str:
        """The value as text: strings decoded, numbers and booleans verbatim, containers as JSON."""
        value = non_string = self.marked
        if self.spelled:
            # Spark formats every float with a decimal point or as Infinity, and -0 as 0.
            needs_original = f"{value} = '0' OR contains({value}, '.') OR contains({value}, 'Infinity')"
            if self.spelled == value:
                needs_original = f"""contains({value}, '"')"""
            original = f"regexp_replace({self.spelled}, {sql_string_literal(_QUOTED_NUMBER_PATTERN)}, '$1')"
            non_string = f"if({needs_original}, {original}, {value})"
        return _strip_string_markers(
            f"if({self.is_string}, substr({value}, 2), {non_string})"
        )

    @property
    def texts(self) -> str:
        """The object parsed into a string-to-string map in one pass; empty for non-objects."""
        return _read(
            f"if({self.is_object}, {_strip_string_markers(self.marked)}, '{{}}')",
            _OBJECT_SCHEMA,
        )

    @property
    def json(self) -> str:
        """The value serialized as JSON; null for a JSON null."""
        quoted = f"btrim(to_json(array({JsonValue(self.marked).text})), '[]')"
        return f"if({self.is_string}, {quoted}, {self.text})"

    def map_elements(self, convert: Callable[[JsonValue], str]) -> str:
        """Apply ``convert`` to each item in :attr:`elements` and return the resulting array."""
        item = f"_item{self.depth}"
        index = f"_index{self.depth}"
        original = (
            self.spelled and f"get({_read(self.spelled, _ARRAY_SCHEMA)}, {index})"
        )
        converted = convert(JsonValue(item, original, self.depth + 1))
        return f"transform({self.elements}, ({item}, {index}) -> {converted})"

    def as_type(self, data_type: DataType, formats: TimeFormats = ISO_FORMATS) -> str:
        """Cast to ``data_type``, returning null on a type mismatch. Any value casts to string."""

        def cast_if(condition: str, text: str = self.marked) -> str:
            return (
                f"if({condition}, try_cast({text} AS {data_type.simpleString()}), NULL)"
            )

        is_number = f"{self.kind} = 'number'"
        match data_type:
            case StringType():
                return self.text
            case VariantType():
                return f"try_parse_json({self.json})"
            case IntegralType():
                return cast_if(f"{is_number} AND NOT contains({self.marked}, '.')")
            case DecimalType():
                return cast_if(is_number, self.text)
            case FractionalType():
                # A number that overflows a double is formatted as "Infinity", including the quotes.
                return cast_if(is_number, f"""replace({self.marked}, '"', '')""")
            case BooleanType():
                return cast_if(f"{self.marked} IN ('true', 'false')")
            case StructType():
                return self.as_object.as_struct(data_type, formats)
            case ArrayType(elementType=inner_type):
                return self.map_elements(
                    lambda value: value.as_type(inner_type, formats)
                )
            case MapType(valueType=inner_type):
                return self.as_object.as_map(
                    lambda value: value.as_type(inner_type, formats)
                )
        return try_cast_text(
            f"if({self.is_string}, substr({self.marked}, 2), NULL)", data_type, formats
        )

    def misfits(self, data_type: DataType, formats: TimeFormats = ISO_FORMATS) -> str:
        """Check whether :meth:`as_type` would lose all or part of the value. Never null."""
        match data_type:
            case StringType():
                return "false"
            case StructType():
                matches_type = (
                    f"size({self.as_object.surplus(data_type, formats).members}) = 0"
                )
            case ArrayType(elementType=inner_type):
                mismatch_flags = self.map_elements(
                    lambda value: value.misfits(inner_type, formats)
                )
                matches_type = f"NOT array_contains({mismatch_flags}, true)"
            case MapType(valueType=inner_type):
                mismatch_flags = self.as_object.as_map(
                    lambda value: value.misfits(inner_type, formats)
                )
                matches_type = f"NOT array_contains(map_values({mismatch_flags}), true)"
            case _:
                matches_type = f"{self.as_type(data_type, formats)} IS NOT NULL"
        return f"({self.marked} IS NOT NULL AND ({matches_type}) IS NOT TRUE)"


@dataclass(frozen=True)
class JsonObject:
    """A parsed JSON object, indexed by exact key.

    ``members`` maps marked keys to marked values, and is null if there is no object. See
    :class:`JsonValue` for the other attributes.
    """

    members: str
    spelled: str | None = None
    depth: int = 0

    def __getitem__(self, name: str) -> JsonValue:
        key = _marked_key_literal(name)
        original = self.spelled and f"{self.spelled}[{key}]"
        return JsonValue(f"{self.members}[{key}]", original, self.depth)

    def _member(self) -> tuple[JsonValue, JsonValue]:
        """Return the key and value variables for a SQL lambda over the members."""
        key = f"_name{self.depth}"
        original = self.spelled and f"{self.spelled}[{key}]"
        return JsonValue(key), JsonValue(
            f"_value{self.depth}", original, self.depth + 1
        )

    @property
    def is_absent(self) -> str:
        return f"({self.members} IS NULL)"

    def as_map(self, convert: Callable[[JsonValue], str]) -> str:
        """Return a map from unmarked keys to converted values."""
        key, value = self._member()
        # Unlike transform_values, map_zip_with keeps only the first occurrence of a duplicate key.
        conversion = f"({key.marked}, {value.marked}, _) -> {convert(value)}"
        converted = f"map_zip_with({self.members}, CAST(map() AS {_OBJECT_SCHEMA}), {conversion})"
        return f"transform_keys({converted}, ({key.marked}, _) -> {key.text})"

    def as_struct(self, schema: StructType, formats: TimeFormats = ISO_FORMATS) -> str:
        fields = [
            f"{sql_string_literal(f.name)}, {self[f.name].as_type(f.dataType, formats)}"
            for f in schema
        ]
        return f"if({self.is_absent}, NULL, named_struct({', '.join(fields)}))"

    def surplus(
        self, schema: StructType, formats: TimeFormats = ISO_FORMATS
    ) -> JsonObject:
        """Return non-null members that are not in ``schema`` or do not match their field's type."""
        key, value = self._member()
        field_cases = " ".join(
            f"WHEN {key.marked} = {_marked_key_literal(f.name)} THEN {value.misfits(f.dataType, formats)}"
            for f in schema
        )
        violates_schema = (
            f"CASE WHEN {value.marked} IS NULL THEN false {field_cases} ELSE true END"
        )
        members = f"map_filter({self.members}, ({key.marked}, {value.marked}) -> {violates_schema})"
        return replace(self, members=members)

    @property
    def json(self) -> str:
        """The object serialized as JSON; null if it has no members."""
        key, value = self._member()
        member = f"{key.json} || ':' || coalesce({value.json}, 'null')"
        serialized = f"transform_values({self.members}, ({key.marked}, {value.marked}) -> {member})"
        body = f"array_join(map_values({serialized}), ',')"
        return f"if(size({self.members}) > 0, '{{' || {body} || '}}', NULL)"


def parse_object_list(
    df: DataFrame, text: str, name: str, spelled: bool = False
) -> DataFrame:
    """Parse the comma-separated JSON objects in ``text`` into column ``name``, an array of maps.

    The column is null unless the entire input is valid and contains only objects and nulls. Set
    ``spelled`` to preserve the original number formatting.
    """
    marked = _add_string_markers(text)
    if spelled:
        marked = f"if({text} RLIKE {sql_string_literal(_REFORMATTED_NUMBER_PATTERN)}, {_quote_numbers(marked)}, {marked})"
    # Spark's parser stops after the first value, so append a sentinel: the input was fully parsed
    # if and only if the array ends with it. Its unmarked key cannot collide with an input key.
    parsed_array = _read(
        f"""'[' || {marked} || ',{{"end":""}}]'""", f"array<{_OBJECT_SCHEMA}>"
    )
    is_fully_parsed = "try_element_at(_listed, -1)['end'] = ''"
    objects = f"if({is_fully_parsed}, slice(_listed, 1, size(_listed) - 1), NULL)"
    parsed_df = df.withColumn("_listed", F.expr(parsed_array))
    return with_pushdown_barrier(parsed_df, name, F.expr(objects)).drop("_listed")


def parse_objects(df: DataFrame, text_column: str) -> tuple[DataFrame, JsonObject]:
    """Parse a column of JSON objects once and return the DataFrame and an accessor for them."""
    text = quote(text_column)
    parsed_df = parse_object_list(df, text, "_members")
    object_df = parsed_df.withColumn(
        "_members", F.expr("if(size(_members) = 1, _members[0], NULL)")
    )
    return object_df, JsonObject(
        "_members", _read(_quote_numbers(_add_string_markers(text)), _OBJECT_SCHEMA)
    )
