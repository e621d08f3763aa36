"""End-to-end tests for running a control file through the Python API and the CLI."""

import json
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layerflow import ConfigError, FlowError, run
from layerflow.__main__ import main
from tests.support import list_parquet_files, land, rows

EXPECTED_ROW_COUNTS = [
    ("1", "intg", 2),
    ("1", "raw", 2),
    ("2", "intg", 1),
    ("2", "raw", 1),
]


@dataclass
class LocalDeployment:
    """A test deployment with its own directory and database, a CSV flow and a JSON flow."""

    spark: SparkSession
    root: Path
    database: str

    def flow(self, flow_id: str, name: str, source_format: str, **overrides) -> dict:
        entry = {
            "data_flow_id": flow_id,
            "data_flow_group": name,
            "source_format": source_format,
        }
        entry["source_details"] = {"source_path_dev": f"landing/{name}"}
        for layer in ("raw", "intg"):
            entry[f"{layer}_database_dev"] = self.database
            entry[f"{layer}_table"] = f"{layer}_{name}"
            entry[f"{layer}_table_path_dev"] = f"{layer}/{name}"
        return entry | overrides

    def configure(self, *extra_flows: dict, **people_overrides) -> None:
        people_flow = self.flow(
            "1", "people", "csv", raw_reader_options={"header": "true"}
        )
        flows = [
            self.flow("2", "sales", "JSON"),
            people_flow | people_overrides,
            *extra_flows,
        ]
        metadata = {"control_database": self.database}
        for layer in ("raw", "intg"):
            metadata[f"control_flow_table_{layer}"] = f"{layer}_specs"
            metadata[f"control_flow_table_path_{layer}"] = f"specs/{layer}"
        land(
            self.root,
            {"flows.json": json.dumps(flows), "metadata.json": json.dumps(metadata)},
        )

    def run(self, env: str = "dev", **options) -> list[tuple]:
        options["root"] = str(self.root)
        summary_df = run(self.spark, "flows.json", "metadata.json", env, **options)
        return rows(summary_df, "data_flow_id", "layer", "row_count")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")


@pytest.fixture
def site(spark, tmp_path, table):
    land(tmp_path / "landing/people", {"a.csv": "id,zip\n1,007\n2,\n"})
    land(
        tmp_path / "landing/sales", {"a.json": '{"id": "x", "address": "two\\nlines"}'}
    )
    deployment = LocalDeployment(spark, tmp_path, table("any").database)
    deployment.configure()
    return deployment


def test_run_loads_both_layers_and_is_idempotent(site):
    for concurrency in (1, 4):
        assert site.run(flows_at_once=concurrency) == EXPECTED_ROW_COUNTS
        assert rows(site.table("intg_people")) == [("1", "007"), ("2", None)]
        assert rows(site.table("intg_sales")) == [("two\nlines", "x")]


def test_runs_only_selected_group_but_saves_all_specs(site):
    assert site.run(group="people") == EXPECTED_ROW_COUNTS[:2]
    assert not (site.root / "raw/sales").exists()
    assert rows(site.table("raw_specs"), "sourceFormat") == [("JSON",), ("csv",)]


def test_layers_can_run_separately(site):
    assert site.run(group="people", layer="raw") == [("1", "raw", 2)]
    assert not (site.root / "intg").exists()
    assert site.run(group="people", layer="intg", reload=False) == [("1", "intg", 2)]


def test_saved_specs_persist_after_invalid_control_file_and_dropped_database(site):
    site.run(group="nothing")
    spec_files = list_parquet_files(site.root / "specs")
    site.configure(raw_table_path_dev="raw/sales/inside")
    with pytest.raises(ConfigError, match="overlap"):
        site.run()
    site.spark.sql(f"DROP DATABASE {site.database} CASCADE")
    assert site.run("prod", reload=False) == EXPECTED_ROW_COUNTS
    assert list_parquet_files(site.root / "specs") == spec_files


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        (
            {"data_flow_id": 2, "source_format": "xml"},
            "duplicate_id.*unsupported_format",
        ),
        ({"raw_table_path_dev": "landing/people"}, "overwrites_source"),
        ({"intg_cdc_apply_changes": {"keys": ["id"]}}, "no_sequence in intg"),
        ({"raw_table": "raw_specs"}, "two targets are named"),
        ({"raw_table_path_dev": "landing"}, "overlap"),
        ({"intg_table_path_dev": "landing/people"}, "overlap"),
        ({"raw_data_quality_expectations_json_dev": "absent.json"}, "absent.json"),
    ],
)
def test_rejects_invalid_control_file_before_writing(site, fault, message):
    site.configure(**fault)
    with pytest.raises(ConfigError, match=message):
        site.run()
    assert (
        not list_parquet_files(site.root)
        and (site.root / "landing/people/a.csv").exists()
    )


def test_files_matching_glob_form_one_control_table(site):
    people_flow = site.flow("1", "people", "csv")
    sales_flow = site.flow("2", "sales", "json")
    files = {
        "a.json": json.dumps(people_flow),
        "b.json": json.dumps([sales_flow]),
        "c.json": "[]",
        "d": "?",
    }
    land(site.root / "conf", files)
    run_flows = partial(
        run, site.spark, "conf/*.json", "metadata.json", "dev", root=str(site.root)
    )
    assert rows(run_flows(layer="raw"), "data_flow_id", "row_count") == [
        ("1", 3),
        ("2", 1),
    ]
    land(
        site.root / "conf",
        {"c.json": json.dumps(site.flow("1", "other", "csv")), "e.json": "?"},
    )
    with pytest.raises(
        ConfigError, match="c.json, entry 1: duplicate_id.*e.json: unreadable"
    ):
        run_flows()


def test_run_without_saved_specs_requires_reload(site):
    with pytest.raises(ConfigError, match="reload"):
        site.run(reload=False)


def test_failed_flow_aborts_run_and_rerun_completes(site):
    site.configure(site.flow("15", "late", "csv"))
    with pytest.raises(FlowError, match="flow 15 failed in layer raw"):
        site.run()
    assert site.table("raw_people").count() == 2
    assert not (site.root / "raw/sales").exists() and not (site.root / "intg").exists()
    land(site.root / "landing/late", {"a.csv": "x\n"})
    assert site.run() == sorted(
        [*EXPECTED_ROW_COUNTS, ("15", "intg", 1), ("15", "raw", 1)]
    )


def test_flow_waits_for_upstream_dependency(site):
    source_details = {"source_path_dev": "raw/people"}
    site.configure(site.flow("3", "copy", "parquet", source_details=source_details))
    assert site.run(flows_at_once=4) == [
        *EXPECTED_ROW_COUNTS,
        ("3", "intg", 2),
        ("3", "raw", 2),
    ]


def test_appends_each_new_batch_once_when_overwrite_is_disabled(site):
    assert site.run(group="people", overwrite=False) == EXPECTED_ROW_COUNTS[:2]
    assert (
        site.run(group="people", overwrite=False, reload=False)
        == EXPECTED_ROW_COUNTS[:2]
    )
    land(site.root / "landing/people", {"a.csv": "id,zip\n3,9\n"})
    site.run(group="people", overwrite=False, reload=False)
    assert rows(site.table("intg_people"), "id") == [("1",), ("2",), ("3",)]


def test_control_file_configures_schema_rules_cdc_and_layout(site):
    land(site.root / "landing/people", {"b.csv": "id,zip\n1,008\n"})
    rules = {"quarantine": {"has_zip": "zip IS NOT NULL"}}
    land(
        site.root,
        {"schema.ddl": "id long, zip string", "rules.json": json.dumps(rules)},
    )
    site.configure(
        source_details={
            "source_path_dev": "landing/people",
            "source_schema_path": "schema.ddl",
        },
        raw_data_quality_expectations_json_dev="rules.json",
        raw_database_quarantine_dev=site.database,
        raw_quarantine_table="held",
        raw_quarantine_table_path_dev="held",
        raw_derived_columns={"area": "left(zip, 2)"},
        raw_partition_columns="area, zip",
        raw_unique_columns="id, zip",
        intg_writer_options={"compression": "zstd"},
        intg_cdc_apply_changes={"keys": ["id"], "sequence_by": ["zip"]},
    )
    site.run(group="people")
    assert rows(site.table("held"), "id", "failed_rules") == [(2, "has_zip")]
    assert rows(site.table("intg_people"), "id", "zip", "area") == [(1, "008", "00")]
    assert list_parquet_files(site.root / "raw/people/area=00/zip=007")
    assert all(
        ".zstd." in file.name for file in list_parquet_files(site.root / "intg/people")
    )


def test_supports_custom_schema_loader(site):
    site.configure(
        source_details={"source_path_dev": "landing/people", "source_schema_path": "v2"}
    )
    site.run(
        group="people",
        schema_loader=lambda _, path: StructType().add(path[-2:], "integer"),
    )
    assert rows(site.table("intg_people"), "v2") == [(1,), (2,)]


def test_cli_reports_tables_and_errors(site, capsys):
    args = f"--root {site.root} --control_metadata_path metadata.json --overwrite Yes".split()
    assert main([*args, "--control_file_path", "flows.json", "--preview", "y"]) == 0
    stdout = capsys.readouterr().out
    assert stdout.startswith(f"flow 1, raw: {site.database}.raw_people has 2 rows")
    assert "|007 |" in stdout
    assert main([*args, "--control_file_path", "flows.json", "--env", "prod"]) == 1
    assert "missing_source_path" in capsys.readouterr().err
