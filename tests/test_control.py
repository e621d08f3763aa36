"""Tests for validating control files and building specs from their entries."""

import json

from layerflow.plans import control, spec_tables, validation
from tests.support import create_df, sort_nulls_first, rows


def entry(name: str, **overrides) -> dict:
    fields = {
        "data_flow_id": name,
        "source_format": "csv",
        "source_details": {
            "source_table": name.upper(),
            "source_path_dev": f"landing/{name}",
        },
    }
    for layer in control.LAYERS:
        fields[f"{layer}_database_dev"], fields[f"{layer}_table"] = layer, name
        fields[f"{layer}_table_path_dev"] = f"{layer}/{name}"
    return fields | overrides


def files(spark, *contents, name="flows.JSON"):
    texts = [
        text if isinstance(text, str) else json.dumps(text, indent=1)
        for text in contents
    ]
    records = [(file_id, name, text) for file_id, text in enumerate(texts)]
    return create_df(spark, records, "file_id long, file_name string, content string")


def create_control_entries(spark, *entries):
    return control.parse_entries(files(spark, list(entries)))


def test_file_validation_reports_first_error_per_file(spark):
    valid_json = json.dumps(entry("a"))
    unreadable = ["", "[]", "null", f"[{valid_json}", f"[{valid_json}] x"]
    unreadable += [
        f"[{valid_json}, {non_object}]" for non_object in ("1", "null", '""')
    ]
    unreadable += [
        f"{valid_json},{valid_json}",
        f"[[{valid_json}]]",
        f"[{valid_json}],[{valid_json}]",
    ]
    cases = [
        (f"\n {valid_json}\r\n", 1, "accepted"),
        ([entry("a", source_format="Parquet"), entry("A")], 2, "accepted"),
        (
            [entry("300"), entry("b", data_flow_id=300, source_format=None)],
            2,
            "duplicate_id",
        ),
        ([{}, {"data_flow_id": None}], 2, "duplicate_id"),
        ([entry("a", source_format="xml"), {}], 2, "missing_format"),
        ([entry("a", source_format=" csv")], 1, "unsupported_format"),
        *((content, 0, "unreadable") for content in unreadable),
    ]
    result_df = validation.validate_files(
        control.parse_files(files(spark, *(case[0] for case in cases)))
    )
    expected = [(file_id, *case[1:]) for file_id, case in enumerate(cases)]
    assert rows(result_df, "file_id", "entry_count", "verdict") == expected

    bad_extension_df = validation.validate_files(
        control.parse_files(files(spark, valid_json, name="flows.txt"))
    )
    assert rows(bad_extension_df, "entry_count", "verdict") == [(1, "bad_extension")]


def test_reports_all_violations_for_every_entry(spark):
    entries_df = create_control_entries(
        spark,
        entry("sound"),
        entry("twin", source_format="xml", raw_table=""),
        entry("twin", raw_table_path_dev="landing/twin"),
        entry(
            "a",
            data_flow_id="",
            source_format=None,
            source_details="{}",
            intg_table=None,
        ),
    )
    expected = {
        2: ["duplicate_id", "missing_raw_target", "unsupported_format"],
        3: ["duplicate_id", "overwrites_source"],
        4: [
            "missing_format",
            "missing_id",
            "missing_intg_target",
            "missing_source_path",
        ],
    }
    actual = rows(
        validation.find_violations(entries_df, "dev"), "entry_no", "violation"
    )
    assert actual == [
        (entry_no, name) for entry_no, names in expected.items() for name in names
    ]
    assert rows(validation.find_duplicate_ids(entries_df)) == [(0, "twin", 2)]


def test_specs_use_fields_of_selected_environment(spark):
    cdc_settings = {"keys": ["id"], "sequence_by": ["at"], "delete_when": 'op = "D" '}
    entries_df = create_control_entries(
        spark, entry("a", data_flow_group=1, intg_cdc_apply_changes=cdc_settings)
    )
    raw_df, intg_df = (
        spec_tables.build_layer_specs(entries_df, layer, "dev")
        for layer in control.LAYERS
    )
    assert dict(raw_df.dtypes) == dict(intg_df.dtypes) == spec_tables.SPEC_FIELDS

    raw_target = {"database": "raw", "table": "a", "path": "raw/a"}
    source = {"path": "landing/a", "source_table": "A"}
    assert raw_df.first() == (
        "a",
        "1",
        "csv",
        source,
        {},
        "parquet",
        raw_target,
        {},
        None,
        [""],
        None,
    )
    intg_spec = intg_df.first()
    assert (intg_spec.sourceFormat, intg_spec.sourceDetails) == ("parquet", raw_target)
    assert json.loads(intg_spec.cdcApplyChanges) == cdc_settings
    assert (
        spec_tables.build_layer_specs(entries_df, "raw", "prod")
        .first()
        .targetDetails["path"]
        is None
    )


def test_reader_options_do_not_leak_between_entries(spark):
    options = [
        {"header": True, "samplingRatio": 1.0, "sep": None},
        {"quote": '"'},
        {},
        None,
    ]
    entries_df = create_control_entries(
        spark, *(entry(str(n), raw_reader_options=o) for n, o in enumerate(options))
    )
    specs = (
        spec_tables.build_layer_specs(entries_df, "raw", "dev")
        .orderBy("dataFlowId")
        .collect()
    )
    expected = [{"header": "true", "samplingRatio": "1.0"}, {"quote": '"'}, {}, {}]
    assert [spec.readerConfigOptions for spec in specs] == expected


def test_duplicate_json_keys_do_not_block_other_files(spark):
    duplicate_keys_json = (
        '{"source_format": "csv", "source_details": {"x": 1, "x": 2}, "y": 1, "y": 2}'
    )
    accepted_df = validation.get_accepted_entries(
        files(spark, duplicate_keys_json, [entry("a")])
    )
    assert len(spec_tables.build_layer_specs(accepted_df, "raw", "dev").collect()) == 2


def test_change_settings_require_arrays_of_column_names(spark):
    cases = [
        ({"keys": ["b", "a"], "sequence_by": ["at"]}, ("b,a", "at", "valid")),
        ({"keys": '["a"]', "sequence_by": ["at"]}, (None, "at", "no_keys")),
        ({"keys": ["a", 1], "sequence_by": []}, (None, None, "no_keys")),
        ({"keys": ["a"], "sequence_by": ["at", None]}, ("a", None, "no_sequence")),
        ({"keys": ["a"], "sequence_by": ["at", "a"]}, ("a", "at,a", "key_in_sequence")),
    ]
    entries = [
        {"raw_cdc_apply_changes": case, "intg_cdc_apply_changes": "{}"}
        for case, _ in cases
    ]
    result_df = validation.validate_change_settings(
        create_control_entries(spark, *entries)
    )
    expected = sort_nulls_first(expected_row for _, expected_row in cases)
    assert rows(result_df, "key_columns", "sequence_columns", "verdict") == expected


def test_finds_target_conflicts_across_files_and_layers(spark):
    conflicting_entry = entry("b", intg_table_path_dev="raw/a/")
    entries_df = control.parse_entries(files(spark, [entry("a")], [conflicting_entry]))
    assert rows(validation.find_target_conflicts(entries_df, "dev")) == [
        (0, 1, "raw", "raw/a", 2),
        (1, 1, "intg", "raw/a", 2),
    ]


def test_broker_details_pass_through_unchanged(spark):
    details = {"kafka.Group.id_dev": 7, "subscribe": None}
    entries_df = create_control_entries(
        spark, entry("a"), entry("b", source_format="Kafka", source_details=details)
    )
    actual = rows(
        spec_tables.get_broker_details(entries_df, "dev"), "detail_name", "detail_value"
    )
    assert actual == [("kafka.Group.id_dev", "7"), ("subscribe", None)]


def test_preserves_numeric_literals_verbatim(spark):
    content = """[{"data_flow_id": 1.1, "source_format": "csv", "data_flow_group": -0},
                  {"data_flow_id": 1.10, "source_format": "csv", "data_flow_group": "v 2.50,",
                   "raw_reader_options": {"ratio": 0.0001}, "raw_cdc_apply_changes": [1e3, 7]}]"""
    accepted_df = validation.get_accepted_entries(files(spark, content))
    specs_df = spec_tables.build_layer_specs(accepted_df, "raw", "dev")
    assert rows(
        specs_df,
        "dataFlowId",
        "dataFlowGroup",
        "readerConfigOptions",
        "cdcApplyChanges",
    ) == [
        ("1.1", "-0", {}, None),
        ("1.10", "v 2.50,", {"ratio": "0.0001"}, "[1e3,7]"),
    ]
    invalid_df = files(spark, '{"a": 1.5, "b": 01}', '{"a": 1.5.0}', "{1.5: 2}")
    assert rows(control.parse_entries(invalid_df)) == []
