"""Tests for file sources, line archives and message broker configuration."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerflow import ConfigError, DataError, Source
from layerflow.sources import archive, lines, messages
from layerflow.sources.reading import read_source
from tests.support import create_df, land, create_lines_df, rows

PEOPLE_CSV_FILES = {
    "a.csv": "id,zip\n1,007\n",
    "b.csv": "id,zip\n2,\n",
    "empty.csv": "id,zip\n",
}
HEADER_OPTIONS = {"header": "true"}


def test_csv_columns_are_strings_unless_types_are_declared_or_inferred(spark, tmp_path):
    folder = land(tmp_path, PEOPLE_CSV_FILES)
    declared = Source(
        "csv", folder, HEADER_OPTIONS, StructType.fromDDL("id long, zip string")
    )
    inferred = Source(
        "csv", folder, HEADER_OPTIONS | {"cloudFiles.inferColumnTypes": "true"}
    )
    assert rows(read_source(spark, Source("CSV", folder, HEADER_OPTIONS))) == [
        ("1", "007"),
        ("2", None),
    ]
    assert rows(read_source(spark, declared)) == [(1, "007"), (2, None)]
    assert rows(read_source(spark, inferred)) == [(1, 7), (2, None)]


@pytest.mark.parametrize("strict", ["true", "false"])
def test_json_infers_all_fields_and_keeps_corrupt_records(spark, tmp_path, strict):
    folder = land(tmp_path, {"a.json": '{"b": "x\\ny"}\n\n{"a": 1.5}\n{"a":\n'})
    df = read_source(spark, Source("json", folder, {"strictParsing": strict}))
    assert rows(df, "a", "b", "_corrupt_record") == [
        (None, None, '{"a":'),
        (None, "x\ny", None),
        (1.5, None, None),
    ]


def test_string_schema_hint_preserves_number_formatting(spark, tmp_path):
    ids = ["1.50", "12345678901234567890", "7"]
    folder = land(
        tmp_path, {"a.json": "".join(f'{{"id": {n}, "of": [{n}]}}\n' for n in ids)}
    )
    df = read_source(
        spark, Source("json", folder, {"schemaHints": "id string, unseen date"})
    )
    assert rows(df, "id", "unseen", "of") == [(n, None, f"[{n}]") for n in ids]


def test_parquet_schemas_are_merged_across_files(spark, tmp_path):
    for schema in ("a int, b int", "a int, c int"):
        create_df(spark, [(1, 2)], schema).write.parquet(str(tmp_path), "append")
    df = read_source(spark, Source("parquet", str(tmp_path)))
    assert rows(df, "a", "b", "c") == [(1, None, 2), (1, 2, None)]


@pytest.mark.parametrize(
    ("source_format", "content", "option"),
    [
        ("csv", "id\n1\nzz", "strictParsing"),
        ("csv", "id\n1\n2,zz", "matchHeader"),
        ("json", '{"id": 1, "other": 2}\n{"id": "zz"}', "strictParsing"),
    ],
)
def test_parse_mode_is_honoured(spark, tmp_path, source_format, content, option):
    def read_with_mode(mode):
        options = HEADER_OPTIONS | {option: "true", "mode": mode}
        schema = StructType.fromDDL("id long")
        source = Source(source_format, land(tmp_path, {"a": content}), options, schema)
        return read_source(spark, source)

    assert rows(read_with_mode("dropMalformed"), "id") == [(1,)]
    with pytest.raises(Exception, match="FAILFAST.*zz"):
        rows(read_with_mode("FAILFAST").filter("id = 1"))


def test_unsupported_parser_options_are_rejected():
    with pytest.raises(ConfigError, match="allowComments"):
        Source(
            "cloudFiles",
            "landing",
            {"cloudFiles.format": "json", "allowComments": "true"},
        )


def test_strict_parsing_trims_only_spaces_and_tabs(spark, tmp_path):
    flags = ["strictParsing", "ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace"]
    folder = land(tmp_path, {"a": " \fx\f\t\n\f\n"})
    schema = StructType.fromDDL("a string")
    source = Source("csv", folder, dict.fromkeys(flags, "true"), schema)
    assert rows(read_source(spark, source)) == [("\f",), ("\fx\f",)]


def test_partition_columns_keep_declared_types(spark, tmp_path):
    land(tmp_path / "store=007/day=2024-01-02", {"a.json": '{"id": 1}'})
    source = Source("json", str(tmp_path), {"folderColumns": "store string, day date"})
    assert rows(read_source(spark, source)) == [(1, "007", date(2024, 1, 2))]


def test_origin_columns_record_source_file_name(spark, tmp_path):
    folder = land(tmp_path, {"a b+c.csv": "id\n1\n"})
    source = Source(
        "csv", folder, HEADER_OPTIONS | {"originColumns": "file_name AS origin"}
    )
    assert rows(read_source(spark, source), "origin", "id") == [("a b+c.csv", "1")]


def test_headers_are_matched_across_file_splits(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", 500)
    files = {
        "a.csv": "id,name\n" + "".join(f"{n},a\n" for n in range(200)),
        "b.csv": "name,id\n" + "".join(f"b,{n}\n" for n in range(200)),
    }
    options = {"matchHeader": "true", "inferColumnTypes": "true"}
    source = Source("csv", land(tmp_path, files), options)
    expected = [(n, name) for n in range(200) for name in "ab"]
    assert rows(read_source(spark, source), "id", "name") == expected


def test_empty_folder_requires_declared_schema_and_returns_no_rows(spark, tmp_path):
    source = Source("csv", str(tmp_path), HEADER_OPTIONS, StructType.fromDDL("id long"))
    assert rows(read_source(spark, source), "id") == []
    with pytest.raises(DataError, match="no schema is declared"):
        read_source(spark, Source("csv", str(tmp_path), HEADER_OPTIONS))


@pytest.mark.parametrize(
    ("source_format", "multiline"), [("json", "false"), ("csv", "true")]
)
def test_partition_columns_resolve_before_any_partition_exists(
    spark, tmp_path, source_format, multiline
):
    options = {"strictParsing": "true", "multiLine": multiline}
    options |= {"folderColumns": "store int", "originColumns": "store"}
    source = Source(
        source_format, str(tmp_path), options, StructType.fromDDL("id long")
    )
    assert rows(read_source(spark, source), "store", "id") == []


def test_json_fields_differing_only_in_case_are_preserved(spark, tmp_path):
    one_line_source = Source(
        "json", land(tmp_path / "one", {"a": '{"Email": "a", "email": "b"}'})
    )
    assert rows(read_source(spark, one_line_source), "email", "Email_2") == [("b", "a")]
    two_line_source = Source(
        "json", land(tmp_path / "two", {"a": '{"Email": "a"}\n{"email": "b"}'})
    )
    assert rows(read_source(spark, two_line_source), "email", "Email_2") == [
        (None, "a"),
        ("b", None),
    ]


@pytest.mark.parametrize("source_format", ["xml", "cloudFiles", "kafka"])
def test_batch_read_rejects_unsupported_formats(spark, tmp_path, source_format):
    with pytest.raises(ConfigError):
        read_source(spark, Source(source_format, str(tmp_path)))


@pytest.fixture
def long_file(spark):
    """Return the lines of two files, with line IDs spaced so each file spans multiple blocks."""
    files = {"a/b.csv": ["", "# note", "id", *map(str, range(20))], "007": ["id", "20"]}
    return create_lines_df(spark, files).withColumn(
        "line_id", F.col("line_id") * 20_000
    )


def test_large_file_is_restored_with_header_in_each_part(spark, tmp_path, long_file):
    archive.restore_lines(long_file, str(tmp_path), header=True, comment="#")
    options = HEADER_OPTIONS | {"comment": "#", "folderColumns": "file_name string"}
    source = Source("csv", str(tmp_path), options, StructType.fromDDL("id int"))
    restored_df = read_source(spark, source)
    assert len(list(tmp_path.rglob("part-*"))) > 4
    assert rows(restored_df) == [*((n, "a/b.csv") for n in range(20)), (20, "007")]


def test_lines_are_numbered_across_blocks(long_file):
    line_numbers = [
        number for _, number in rows(lines.numbered(long_file), "line_id", "line_no")
    ]
    assert line_numbers == [*range(1, 24), 1, 2]


def test_builds_kafka_options_from_broker_details():
    # The hostnames are placeholders.
    details = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "a",
        "unset": None,
    }
    assert messages.build_kafka_options(
        Source("kafka", None, {"subscribe": "b"}, None, details)
    ) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "b",
    }
    eventhub = Source(
        "EventHub", details={"eventhub.namespace": "hubs.example", "eventhub.name": "c"}
    )
    assert (
        messages.build_kafka_options(eventhub)["kafka.bootstrap.servers"]
        == "hubs.example:9093"
    )
    assert messages.build_kafka_options(eventhub)["subscribe"] == "c"
    with pytest.raises(ConfigError, match="eventhub.name"):
        messages.build_kafka_options(Source("eventhub"))


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long"
    kafka_df = create_df(spark, [(None, "é".encode(), "a", 3, 7)], schema)
    converted_df = messages.from_kafka(
        kafka_df.withColumn("timestamp", F.timestamp_seconds(F.lit(0)))
    )
    assert converted_df.schema.toNullable() == StructType.fromDDL(
        messages.MESSAGE_SCHEMA
    )
    assert rows(converted_df) == [("a", 3, 7, datetime(1970, 1, 1), None, "é")]
