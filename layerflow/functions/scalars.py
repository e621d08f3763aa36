"""SQL expressions for strict casts from strings to typed values.

A plain cast trims whitespace, reads "y" as true and parses dates leniently. These casts return null
unless the string exactly matches the target type's format, so malformed values can be detected.
They do not depend on the session's ANSI mode.
"""

import re
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from layerflow.functions.columns import sql_string_literal

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_BOOLEAN_PATTERN = r"(?i:true|false)"

# Fixed-width datetime pattern fields, ordered from year to second. Each maps to a regex for its
# digits and the default value used when the pattern omits it.
_TIME_PARTS = {
    "yyyy": ("(?!0000)[0-9]{4}", "1970"),
    "MM": ("[01][0-9]", "1"),
    "dd": ("[0-3][0-9]", "1"),
    "HH": ("[0-2][0-9]", "0"),
    "mm": ("[0-5][0-9]", "0"),
    "ss": ("[0-5][0-9]", "0"),
}


@dataclass(frozen=True)
class TimeFormats:
    """Spark datetime patterns for a source. Timestamps default to ISO 8601."""

    timestamp: str | None = None
    date: str = "yyyy-MM-dd"


ISO_FORMATS = TimeFormats()


def _if_matches(text: str, regex: str, value: str) -> str:
    anchored_regex = sql_string_literal(rf"\A{regex}\z")
    return f"if({text} RLIKE {anchored_regex}, {value}, NULL)"


def parse_timestamp_strict(text: str, pattern: str) -> str:
    """Parse ``text`` as ``timestamp_ntz``, returning null unless it exactly matches ``pattern``.

    Fixed-width numeric patterns, the common case, bypass the session time zone, so timestamps in
    a daylight saving gap are preserved.
    """
    tokens = [match.group() for match in re.finditer(r"([A-Za-z])\1*|.", pattern)]
    if any(
        token not in _TIME_PARTS and re.match(r"[A-Za-z'\[]", token) for token in tokens
    ):
        return f"CAST(try_to_timestamp({text}, {sql_string_literal(pattern)}) AS timestamp_ntz)"
    regex = "".join(
        _TIME_PARTS[t][0] if t in _TIME_PARTS else re.escape(t) for t in tokens
    )
    parts = [
        (
            f"int(substr({text}, {pattern.index(part) + 1}, {len(part)}))"
            if part in tokens
            else default
        )
        for part, (_, default) in _TIME_PARTS.items()
    ]
    return _if_matches(text, regex, f"try_make_timestamp_ntz({', '.join(parts)})")


def try_cast_text(
    text: str, data_type: DataType, formats: TimeFormats = ISO_FORMATS
) -> str:
    """Cast ``text`` to ``data_type``, returning null if it is not valid for that type."""
    cast = f"try_cast({text} AS {data_type.simpleString()})"
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return _if_matches(text, _INTEGER_PATTERN, cast)
        case FractionalType():
            return _if_matches(text, _DECIMAL_PATTERN, cast)
        case BooleanType():
            return _if_matches(text, _BOOLEAN_PATTERN, cast)
        case DateType():
            return f"date({parse_timestamp_strict(text, formats.date)})"
        case TimestampType() | TimestampNTZType() if formats.timestamp:
            return f"CAST({parse_timestamp_strict(text, formats.timestamp)} AS {data_type.simpleString()})"
    return cast
