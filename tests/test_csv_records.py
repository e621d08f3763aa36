"""Tests for parsing CSV lines. All malformed records are synthetic."""

import csv
import io
import json
import random

import pytest
from pyspark.sql.types import StructType

from layerflow import Source, schemas
from layerflow.operators.skew import BROADCAST_LIMIT
from layerflow.sources import csv_records
from layerflow.sources.csv_headers import CsvFilesWithHeaders, save_schemas
from layerflow.sources.csv_records import Dialect
from layerflow.sources.reading import read_source
from tests.support import (
    get_executed_plan,
    land,
    create_lines_df,
    sort_nulls_first,
    rows,
)

ID_NAME_SCHEMA = StructType().add("id", "long").add("name", "string")


def parse_by_position(spark, lines, dialect):
    lines_df = create_lines_df(spark, {"a.csv": lines})
    result_df = csv_records.decode_by_position(
        lines_df, ID_NAME_SCHEMA, dialect, ["line_id"], "rescued"
    )
    return [row[1:] for row in rows(result_df)]


def read_multiline_csv(spark, landing_dir, files):
    options = {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "rescuedDataColumn": "rescued",
    }
    return read_source(
        spark, Source("csv", land(landing_dir, files), options, ID_NAME_SCHEMA)
    )


def test_well_formed_records_preserve_field_text(spark):
    expected = {
        '1,"a, \\"b\\""': (1, 'a, "b"', None),
        '"2", padded ': (2, " padded ", None),
        ',""': (None, None, None),
        '3,5" disk': (3, '5" disk', None),
    }
    assert parse_by_position(spark, expected, Dialect()) == list(expected.values())


def test_malformed_records_are_rescued_and_retain_valid_fields(spark):
    expected = {
        "1": (1, None),
        "2,a,": (2, "a"),
        "x,b": (None, "b"),
        " 3,c": (None, "c"),
    }
    assert parse_by_position(spark, expected, Dialect()) == [
        (*v, line) for line, v in expected.items()
    ]


def test_dialect_sets_separator_null_marker_and_trimming(spark):
    dialect = Dialect("||", quote="", null_marker="\\N", trim_start=True, trim_end=True)
    assert parse_by_position(spark, [' 1 ||\t"a|b" ', "2|| \\N"], dialect) == [
        (1, '"a|b"', None),
        (2, None, None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_files_round_trip(spark, tmp_path, line_end):
    rng = random.Random(3)
    chars = ['"', ",", "\n", "\\", " ", "é"]
    records = [
        (n, "".join(rng.choices(chars, k=rng.randint(1, 6)))) for n in range(200)
    ]
    records.append((200, 'long "value"\n' * 5_000))
    content = io.StringIO()
    csv.writer(content, lineterminator=line_end).writerows(
        [("id", "name"), (), *records]
    )
    result_df = read_multiline_csv(
        spark, tmp_path, {"a.csv": content.getvalue(), "b.csv": "id,name"}
    )
    assert rows(result_df) == [(*record, None) for record in records]
    assert "FileScan csv" in get_executed_plan(result_df)


def test_values_round_trip_with_random_quoting_and_line_endings(spark, tmp_path):
    rng, files, expected = random.Random(4), {}, []

    def encode_field(value):
        is_quoted = rng.random() < 0.3 or set(value) & set('",\n')
        escaped = value.replace('"', '""').replace("\n", rng.choice(["\n", "\r\n"]))
        return f'"{escaped}"' if is_quoted else value

    for name in "abcdefgh":
        files[name] = "a,b,c"
        for _ in range(300):
            values = [
                "".join(rng.choices('",\n\\ \t#x', k=rng.randrange(4)))
                for _ in range(3)
            ]
            files[name] += rng.choice(["\n", "\r\n", "\r\n\r\n"]) + ",".join(
                map(encode_field, values)
            )
            expected.append(tuple(value or None for value in values))
        files[name] += rng.choice(["", "\n", "\r\n", "\r\n\r\n"])
    options = {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "strictParsing": "true",
    }
    source = Source("csv", land(tmp_path, files), options, schemas.text_schema("abc"))
    assert rows(read_source(spark, source)) == sort_nulls_first(expected)


def test_multiline_file_supports_mixed_line_endings(spark, tmp_path):
    content = (
        'id,name\r\n1,a\n2,"b\r\nc"\r\n \t\r\n\r\n3,\r\n,\n4\r\nx,"y,"\r\n5,a,b\r\n6,z'
    )
    assert rows(read_multiline_csv(spark, tmp_path, {"a.csv": "\r\n" + content})) == [
        (None, None, None),
        (None, "y,", 'x,"y,"'),
        (1, "a", None),
        (2, "b\nc", None),
        (3, None, None),
        (4, None, "4"),
        (5, "a", "5,a,b"),
        (6, "z", None),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_maps_fields_using_per_file_headers(spark, setting, broadcast_limit):
    setting(BROADCAST_LIMIT, broadcast_limit)
    files = {
        "a": ["", "id,name", "1,ann", "2"],
        "b": ["NAME,,name,Zip,ID", "bo,x,y,007,3,z"],
    }
    csv_files = CsvFilesWithHeaders.of(create_lines_df(spark, files), Dialect())
    schema = csv_files.infer_schema(types=False)
    assert schema.names == ["id", "name", "zip"]
    expected = [("1", "ann", None), ("2", None, None), ("3", "bo", "007")]
    assert rows(csv_files.records(schema)) == expected


def test_values_not_matching_schema_are_rescued_by_name(spark):
    files = {"a": ["id,name", "1,ann", "x,bo,surplus"], "b": ["zip,id", "007,2", ",3"]}
    csv_files = CsvFilesWithHeaders.of(create_lines_df(spark, files), Dialect())
    records_df = csv_files.records(ID_NAME_SCHEMA, (), "rescued")
    assert [(*row[:2], json.loads(row[2] or "null")) for row in rows(records_df)] == [
        (None, "bo", {"id": "x", "FIELD_3": "surplus"}),
        (1, "ann", None),
        (2, None, {"zip": "007"}),
        (3, None, None),
    ]


def test_single_value_can_widen_inferred_type(spark, tmp_path):
    lines = [
        "n,x,flag,day,mixed,void",
        "007,1,TRUE,2024-02-29,1,",
        "-1,1.5,false,2024-03-01,true,",
    ]
    inferred_df = CsvFilesWithHeaders.of(
        create_lines_df(spark, {"a": lines}), Dialect()
    ).typed_columns(["file_name"])
    types = ["integer", "double", "boolean", "date", "string", "string"]
    expected = zip(lines[0].split(","), types, [2, 2, 2, 2, 2, 0])
    assert rows(
        inferred_df, "column_name", "inferred_type", "value_count"
    ) == sort_nulls_first(expected)

    save_schemas(inferred_df, "file_name", str(tmp_path))
    assert schemas.load_schema(spark, f"{tmp_path}/file_name=a") == StructType.fromDDL(
        "n long, x double, flag boolean, day date, mixed string, void string"
    )
