"""Tests for JSON Lines schema inference and schema drift detection."""

from datetime import datetime
from unittest.mock import patch

from layerflow.sources import json_fields
from tests.support import create_lines_df, rows


def test_widens_types_across_all_lines(spark):
    lines = [
        '{"whole": 1, "real": 1, "huge": 1, "mixed": 1, "flag": true, "void": null, "list": []}',
        '{"whole": null, "real": 2.0, "huge": 9223372036854775808, "mixed": "2", "Flag": {}}',
        "not json",
    ]
    assert rows(json_fields.infer_fields(create_lines_df(spark, {"a": lines}))) == [
        ("Flag", "struct", 1),
        ("flag", "boolean", 1),
        ("huge", "double", 2),
        ("list", "array", 1),
        ("mixed", "string", 2),
        ("real", "double", 2),
        ("void", "string", 0),
        ("whole", "bigint", 1),
    ]


def test_widens_nested_types_like_top_level_types(spark):
    lines = [
        '{"items": [{"n": 1, "tags": []}], "grid": [[1]], "empty": {}, "cased": {"a": 1, "A": 2}}',
        '{"items": [{"n": 2.0, "gift": true}, null], "grid": [[2], []], "either": {"n": 1}}',
        '{"either": [1]}',
    ]
    assert json_fields.infer_nested_schema(
        create_lines_df(spark, {"a": lines})
    ).simpleString() == (
        "struct<cased:string,either:string,empty:string,grid:array<array<bigint>>,"
        "items:array<struct<gift:boolean,n:double,tags:array<string>>>>"
    )


def test_infers_schema_in_one_pass_for_wide_and_deeply_nested_values(spark):
    lines = [f'{{"id": {n}, "attrs": {{"k{n}": 1}}}}' for n in range(21_000)]
    lines.append('{"deep": ' + "[" * 30 + "]" * 30 + "}")
    with patch.object(json_fields, "_types", wraps=json_fields._types) as types_spy:
        schema = json_fields.infer_schema(create_lines_df(spark, {"a": lines}))
    assert schema.simpleString() == "struct<attrs:string,deep:string,id:bigint>"
    assert types_spy.call_count == 1


def test_drift_reports_first_and_last_seen_per_field_type(spark):
    files = {
        "a": ['{"id": "x"}', '{"id": "y", "new": null}'],
        "b": ['{"id": "z"}', '{"id": 1}'],
    }
    first_day = datetime(2024, 1, 1)
    second_day = datetime(2024, 1, 2)
    assert rows(
        json_fields.summarize_field_drift(create_lines_df(spark, files), ["id"])
    ) == [
        ("id", "number", True, 1, 1, second_day, second_day),
        ("id", "string", True, 3, 2, first_day, second_day),
        ("new", "null", False, 1, 1, first_day, first_day),
    ]
