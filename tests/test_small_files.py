"""Tests for reading and writing many small files. All file names and contents are synthetic."""

import gzip
import json

import pytest

from layerflow import ConfigError, storage
from layerflow.plans import control
from layerflow.sources import archive, small_files
from tests.support import create_df, land, rows

FILE_SCHEMA = "name string, content string"
SPECIAL_FILE_NAMES = [
    "../up",
    "_a",
    ".b",
    "c d+e",
    "50%41",
    "f:g=h",
    "{[*?]}^\\",
    "'\"#\t\n\x7f",
]


def test_large_glob_reads_all_files_in_few_partitions(spark, tmp_path):
    contents = {f"{n}.json": json.dumps({"data_flow_id": n}) for n in range(1_000)}
    folder = storage.qualify(spark, land(tmp_path, contents | {"other.JSON": "{}"}))
    files_df = control.read_control_files(spark, f"{folder}/*.json")
    expected = sorted(
        (f"{folder}/{name}", content) for name, content in contents.items()
    )
    assert rows(files_df, "file_name", "content") == expected
    assert files_df.rdd.getNumPartitions() <= 8
    assert not any(path.endswith(".json") for path in files_df.inputFiles())


@pytest.mark.parametrize(
    ("pattern", "count"),
    [
        ("*.json", 6),
        ("{a,z}.js?n*", 2),
        ("[!a]*/deep/*", 1),
        (r"\[b\] 5%+.json", 1),
        ("{a.json,team.json/one}", 2),
        ("*.csv", 0),
        ("missing/*", 0),
    ],
)
def test_glob_results_match_spark_text_reader(
    spark, tmp_path, monkeypatch, pattern, count
):
    names = [
        "a.json",
        "[b] 5%+.json",
        "_c=1.json",
        "D.JSON",
        "_hidden.json",
        ".hidden.json",
    ]
    land(tmp_path, {name: f"\ufeff{name}\r\n" for name in names} | {"empty.json": ""})
    land(tmp_path / "team.json", {"one": "1", "_SUCCESS": "-", "two._COPYING_": "2"})
    land(tmp_path / "team.json/deep", {"three": "3"})
    land(tmp_path / "team.json/_temporary", {"four": "4"})
    (tmp_path / "latin.json").write_bytes(b"caf\xe9")
    (tmp_path / "z.json.gz").write_bytes(gzip.compress(b"[]"))

    def read_matching_files():
        files_df = small_files.read_matches(
            spark, storage.qualify(spark, f"{tmp_path}/{pattern}")
        )
        return rows(files_df.selectExpr("path", "match", "hex(content)"))

    direct_read_rows = read_matching_files()
    monkeypatch.setattr(small_files, "is_reachable", lambda folder: False)
    assert direct_read_rows == read_matching_files() and len(direct_read_rows) == count


def test_hadoop_only_filesystem_is_not_directly_reachable(tmp_path):
    assert small_files.is_reachable(f"file:{tmp_path}")
    assert not small_files.is_reachable("viewfs://store/conf")


def test_restored_names_and_contents_match_spark_text_writer(
    spark, tmp_path, monkeypatch
):
    archived = [(name, f"é\n{name}") for name in SPECIAL_FILE_NAMES]
    archived += [
        ("twice", "x"),
        ("twice", "x"),
        (None, "y"),
        ("", "y"),
        ("blank", None),
    ]

    def restore_and_read(name: str, pattern: str, **layout) -> dict[str, bytes]:
        folder = tmp_path / name
        archive.restore_contents(
            create_df(spark, archived, FILE_SCHEMA), str(folder), "name", **layout
        )
        return {
            f.relative_to(folder).parts[0]: f.read_bytes() for f in folder.glob(pattern)
        }

    flat = restore_and_read("flat", "*", flat=True)
    nested = restore_and_read("nested", "*/*")
    monkeypatch.setattr(small_files, "is_reachable", lambda folder: False)
    assert (
        flat == nested == restore_and_read("text", "*/part-*")
        and len(flat) == len(SPECIAL_FILE_NAMES) + 3
    )


def test_flat_restore_does_not_overwrite_existing_folder(spark, tmp_path):
    folder = land(tmp_path, {"name=a": "kept"})
    with pytest.raises(ConfigError, match="exists already"):
        archive.restore_contents(
            create_df(spark, [("a", "new")], FILE_SCHEMA), folder, "name", flat=True
        )
    assert (tmp_path / "name=a").read_text() == "kept"
