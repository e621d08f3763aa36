"""Tests for decoding JSON Lines. The malformed lines are synthetic test data."""

import json
import random
from datetime import date
from decimal import Decimal

from pyspark.sql.types import StructType

from layerflow.sources import json_records
from tests.support import create_lines_df, rows


def parse_json_lines(spark, lines, schema, rescued_column=None):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    lines_df = create_lines_df(spark, {"a.json": lines})
    decoded_df = json_records.decode_objects(
        lines_df, "line", schema, keep=["line_id"], rescued_column=rescued_column
    )
    return decoded_df.orderBy("line_id").drop("line_id").collect()


def test_string_columns_preserve_raw_json_text(spark):
    raw_values = [
        "12.50",
        "1e3",
        "-0",
        "0",
        "1E400",
        "1" * 40,
        "true",
        '{"x":[1.10,"2"]}',
        "[]",
    ]
    result = parse_json_lines(
        spark, [f'{{"a": {value}}}' for value in raw_values], "a string"
    )
    assert [row.a for row in result] == raw_values


def test_decodes_strings_with_escaped_quotes_and_spaces(spark):
    raw_values = [
        r'"\" a \" "',
        r'"\u0022 b\u0022"',
        r'"\\u0022 c"',
        r'"\\\u0022 d"',
        '" "',
        '""',
    ]
    result = parse_json_lines(
        spark, [f'{{"a":{value}}}' for value in raw_values], "a string"
    )
    assert [row.a for row in result] == [json.loads(value) for value in raw_values]


def test_type_mismatch_does_not_affect_other_fields(spark):
    lines = [
        '{"n": 1, "x": 2, "flag": true, "day": "2024-01-02"}',
        '{"n": "1", "x": 2.5, "flag": "true", "day": 20240102}',
        '{"n": 1.0, "x": "2", "flag": false, "day": "2024-02-30"}',
        '{"n": 9223372036854775808, "x": -1e999, "flag": 1, "N": 5}',
        '{"n": 1e2, "x": [1], "flag": null}',
    ]
    assert parse_json_lines(
        spark, lines, "n long, x double, flag boolean, day date"
    ) == [
        (1, 2.0, True, date(2024, 1, 2), None),
        (None, 2.5, None, None, None),
        (None, None, False, None, None),
        (None, float("-inf"), None, None, None),
        (None, None, None, None, None),
    ]


def test_decimals_preserve_full_precision(spark):
    (row,) = parse_json_lines(
        spark, ['{"total": 12345678901234567890.12}'], "total decimal(30,2)"
    )
    assert row.total == Decimal("12345678901234567890.12")


def test_line_is_corrupt_unless_single_valid_json_object(spark):
    corrupt_lines = [
        '{"a": "cut',
        '{"a": 1} and more',
        '{"a": 1},{"a": 2}',
        '{"a": 1},{"end":""}] tail',
        '{"a": [1',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        "null",
        '"text"',
        "12",
        "",
    ]
    result = parse_json_lines(spark, [*corrupt_lines, ' \t{"a": 1} ', "{}"], "a string")
    assert result == [
        *((None, line) for line in corrupt_lines),
        ("1", None),
        (None, None),
    ]


def test_rescues_entire_nested_value_on_partial_mismatch(spark):
    lines = [
        '{"device": {"os": "x"}, "sizes": [1, null], "scores": {"a b": 1}}',
        '{"device": {"os": 1.50, "build": 2}, "sizes": [1, "2"], "scores": {"a": true}}',
        '{"device": "{}", "sizes": {}, "other": null}',
    ]
    schema = "device struct<os:string>, sizes array<int>, scores map<string,int>"
    valid_row, partial_row, invalid_row = parse_json_lines(spark, lines, schema, "rest")
    assert valid_row == (("x",), [1, None], {"a b": 1}, None, None)
    assert partial_row[:3] == (("1.50",), [1, None], {"a": None})
    assert json.loads(partial_row.rest) == json.loads(lines[1])
    assert invalid_row == (None, None, None, '{"device":"{}","sizes":{}}', None)


def test_empty_and_duplicate_column_names_get_numeric_suffix(spark):
    schema = StructType()
    for name in ("id", "ID", "", "line_id", 'a."b`'):
        schema.add(name, "string")
    (row,) = parse_json_lines(
        spark, [json.dumps({name: i for i, name in enumerate(schema.names)})], schema
    )
    expected = {"id": "0", "ID_2": "1", "_2": "2", "line_id_2": "3", 'a."b`': "4"}
    assert row.asDict() == expected | {"_corrupt_record": None}


STRING_FRAGMENTS = ['"', " ", "\\", "u0022", ":", "1.0", ",", "é", "\n", "{"]


def make_random_json_value(rng: random.Random, depth: int = 0):
    def make_string() -> str:
        return "".join(rng.choices(STRING_FRAGMENTS, k=4))

    factories = [
        make_string,
        rng.random,
        lambda: rng.randint(-9, 9),
        lambda: rng.choice([True, None]),
    ]
    if depth < 2:
        factories.append(
            lambda: [
                make_random_json_value(rng, depth + 1) for _ in range(rng.randrange(3))
            ]
        )
        factories.append(
            lambda: {
                make_string(): make_random_json_value(rng, depth + 1) for _ in range(2)
            }
        )
    return rng.choice(factories)()


def test_records_round_trip_through_columns_and_rescued_data(spark):
    rng = random.Random(7)
    names = ["n", "flag", "extra", 'odd" name']
    records = [
        {name: make_random_json_value(rng) for name in names} for _ in range(300)
    ]
    result = parse_json_lines(
        spark, [json.dumps(r) for r in records], "n long, flag boolean", "rest"
    )
    for record, row in zip(records, result, strict=True):
        restored = {"n": row.n, "flag": row.flag} | json.loads(row.rest or "{}")
        assert repr([restored.get(name) for name in names]) == repr(
            list(record.values())
        )


def test_rescued_values_include_reason_type_and_raw_json(spark):
    lines_df = create_lines_df(
        spark, {"a.json": ['{"n": "4", "rate": 0.10, "tags": ["a"]}', '{"n": 4}']}
    )
    schema = StructType.fromDDL("n long")
    decoded_df = json_records.decode_objects(
        lines_df, "line", schema, keep=["line_id"], rescued_column="r"
    )
    assert rows(
        json_records.explode_rescued_values(decoded_df, "r", ["n"], ["line_id"])
    ) == [
        (1, "n", "wrong_type", "string", "4", '"4"'),
        (1, "rate", "unknown_field", "number", "0.10", "0.10"),
        (1, "tags", "unknown_field", "array", None, '["a"]'),
    ]


def test_corrupt_lines_are_numbered_per_file(spark):
    lines_df = create_lines_df(spark, {"a": ["{}", " \t", "oops", "oops"], "b": ["{"]})
    assert rows(
        json_records.find_corrupt_lines(lines_df), "file_name", "line_no", "line"
    ) == [
        ("a", 3, "oops"),
        ("a", 4, "oops"),
        ("b", 1, "{"),
    ]


def test_filter_on_decoded_records_does_not_reparse_json(spark):
    lines_df = create_lines_df(spark, {"a": ["{}"]}).repartition(2)
    decoded_df = json_records.decode_objects(
        lines_df, "line", StructType.fromDDL("a long, b double")
    )
    plan = (
        decoded_df.filter("_corrupt_record IS NULL AND a > 0")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.toString().count("from_json") == 1
