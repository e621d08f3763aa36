"""Validate control files before running any of their flows."""

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.errors import ConfigError
from layerflow.functions.columns import (
    any_of,
    first_matching_label,
    is_true,
    is_missing,
    condition_labels,
    fast_lower,
)
from layerflow.functions.json_values import JsonValue
from layerflow.operators.keys import find_duplicate_keys
from layerflow.operators.skew import join_lookup
from layerflow.plans import control
from layerflow.plans.control import ENTRY_KEY, LAYERS
from layerflow.session import run_concurrently
from layerflow.sources.source import ALL_FORMATS, BROKER_FORMATS, FILE_FORMATS
from layerflow.storage import materialize


def validate_files(
    parsed_files: DataFrame, formats: Sequence[str] = FILE_FORMATS
) -> DataFrame:
    """Add each file's ``entry_count`` and ``verdict``: its first failed check, or 'accepted'.

    All entries of a file are in one row, so no shuffle is needed.
    """

    def get_field_values(name: str) -> Column:
        return F.expr(f"transform(entries, entry -> {control.field(name).text})")

    entry_count = F.coalesce(F.array_size("entries"), F.lit(0))
    source_formats = get_field_values("source_format")
    error_conditions = {
        "bad_extension": ~fast_lower(F.col("file_name")).endswith(".json"),
        "unreadable": entry_count == 0,
        "duplicate_id": F.size(F.array_distinct(get_field_values("data_flow_id")))
        < entry_count,
        "missing_format": F.exists(source_formats, lambda name: name.isNull()),
        "unsupported_format": F.exists(
            source_formats, lambda name: ~fast_lower(name).isin(*formats)
        ),
    }
    return parsed_files.withColumns(
        {
            "entry_count": entry_count.cast("bigint"),
            "verdict": first_matching_label(error_conditions, "accepted"),
        }
    )


def get_accepted_entries(
    files: DataFrame, formats: Sequence[str] = FILE_FORMATS
) -> DataFrame:
    """Return the entries of the accepted files. An invalid file is rejected entirely."""
    validated_df = validate_files(control.parse_files(files), formats)
    return control.explode_entries(validated_df.filter("verdict = 'accepted'"))


def find_violations(
    entries: DataFrame, env: str, formats: Sequence[str] = FILE_FORMATS
) -> DataFrame:
    """Return one row per entry and violation that prevents it from running in ``env``."""
    raw, intg = (control.target(layer, env) for layer in LAYERS)
    source_format = fast_lower(control.text("source_format"))
    source_path = control.source_path(env)
    is_broker = is_true(
        source_format.isin([name for name in formats if name in BROKER_FORMATS])
    )
    error_conditions = {
        "missing_id": is_missing(control.text("data_flow_id")),
        "missing_format": is_missing(source_format),
        "unsupported_format": ~source_format.isin("", *formats),
        "missing_source_path": is_missing(source_path) & ~is_broker,
        "missing_raw_target": any_of(map(is_missing, raw.values())),
        "missing_intg_target": any_of(map(is_missing, intg.values())),
        "overwrites_source": (raw["path"] != "")
        & raw["path"].isin(source_path, intg["path"]),
    }
    validated_df = entries.select(
        *ENTRY_KEY,
        control.text("data_flow_id").alias("data_flow_id"),
        F.array(*condition_labels(error_conditions)).alias("faults"),
    )
    # Each window partition is bounded by one file, which was already read as a single value.
    id_count = F.count("*").over(Window.partitionBy("file_id", "data_flow_id"))
    duplicate_id_label = F.when(id_count > 1, "duplicate_id")
    return (
        validated_df.withColumn("faults", F.array_append("faults", duplicate_id_label))
        .select(*ENTRY_KEY, F.explode("faults").alias("violation"))
        .filter("violation IS NOT NULL")
    )


def find_duplicate_ids(entries: DataFrame) -> DataFrame:
    """Return flow ids, including null, that are duplicated within a file."""
    ids = entries.select("file_id", control.text("data_flow_id").alias("data_flow_id"))
    return find_duplicate_keys(ids, ["file_id", "data_flow_id"], count_as="entry_count")


def _explode_layers(
    entries: DataFrame, get_columns: Callable[[str], list[Column]]
) -> DataFrame:
    """Return one row per entry and ``layer``, with the columns from ``get_columns(layer)``."""
    layer_structs = [
        F.struct(F.lit(layer).alias("layer"), *get_columns(layer)) for layer in LAYERS
    ]
    return entries.select(*ENTRY_KEY, F.inline(F.array(*layer_structs)))


def validate_change_settings(entries: DataFrame) -> DataFrame:
    """Return the CDC settings of each entry and layer, with the validation result in ``verdict``."""

    def get_cdc_settings(layer: str) -> list[Column]:
        return [
            F.expr(control.field(f"{layer}_cdc_apply_changes").marked).alias("given")
        ]

    settings = JsonValue("given").as_object

    def parse_column_names(field_name: str) -> Column:
        json_array = settings[field_name]
        all_strings_expr = f"array_distinct({json_array.map_elements(lambda item: item.kind)}) = array('string')"
        return F.expr(
            f"if({all_strings_expr}, {json_array.map_elements(lambda item: item.text)}, NULL)"
        )

    error_conditions = {
        "no_keys": F.col("keys").isNull(),
        "no_sequence": F.col("sequence").isNull(),
        "key_in_sequence": F.arrays_overlap("keys", "sequence"),
    }
    return (
        _explode_layers(entries, get_cdc_settings)
        .filter(f"NOT {settings.is_absent}")
        .withColumns(
            {
                "keys": parse_column_names("keys"),
                "sequence": parse_column_names("sequence_by"),
            }
        )
        .select(
            *ENTRY_KEY,
            "layer",
            F.array_join("keys", ",").alias("key_columns"),
            F.array_join("sequence", ",").alias("sequence_columns"),
            F.expr(settings["delete_when"].text).alias("delete_when"),
            first_matching_label(error_conditions, "valid").alias("verdict"),
        )
    )


def find_target_conflicts(entries: DataFrame, env: str) -> DataFrame:
    """Return each entry and layer that shares its target path with another."""

    def get_target_path(layer: str) -> list[Column]:
        path = control.target(layer, env)["path"]
        return [F.regexp_replace(path, r"/+\z", "").alias("target_path")]

    writers_df = materialize(
        _explode_layers(entries, get_target_path).filter("target_path != ''"), "writers"
    )
    duplicate_paths_df = materialize(
        find_duplicate_keys(writers_df, ["target_path"], "writer_count"), "shared"
    )
    conflicts_df = join_lookup(writers_df, duplicate_paths_df, ["target_path"])
    return conflicts_df.select(*writers_df.columns, "writer_count")


def get_lineage_edges(entries: DataFrame, env: str) -> DataFrame:
    """Return the ``source`` and ``target`` paths of each entry and layer."""
    target_paths = {layer: control.target(layer, env)["path"] for layer in LAYERS}
    source_paths = {"raw": control.source_path(env), "intg": target_paths["raw"]}
    return _explode_layers(
        entries,
        lambda layer: [
            source_paths[layer].alias("source"),
            target_paths[layer].alias("target"),
        ],
    )


def validate_across_files(
    parsed_files: DataFrame, formats: Sequence[str] = FILE_FORMATS
) -> DataFrame:
    """Validate all files as a single control table and report the results per file.

    Returns each ``file_name`` with ``is_readable``, ``entry_count``, and the number of entries
    with a duplicate id (``repeated_count``) or an unsupported format (``unsupported_count``).
    """
    projection = (
        "transform(entries, entry -> struct({} AS id, {} AS format)) AS outlines"
    )
    projection = projection.format(
        *(control.field(name).text for name in ("data_flow_id", "source_format"))
    )
    files = materialize(parsed_files.selectExpr("file_name", projection), "outlines")
    duplicate_ids_df = find_duplicate_keys(
        files.select(F.inline("outlines")), ["id"], "uses"
    )
    entries = files.selectExpr(
        "file_name",
        "outlines IS NOT NULL AS is_readable",
        "explode_outer(outlines) AS entry",
    ).selectExpr("*", "entry IS NOT NULL AS is_entry", "entry.*")
    is_entry = F.col("is_entry")
    is_supported = is_true(fast_lower(F.col("format")).isin(*formats))
    return (
        join_lookup(entries, duplicate_ids_df, ["id"], "left")
        .groupBy("file_name")
        .agg(
            F.every("is_readable").alias("is_readable"),
            F.count_if(is_entry).alias("entry_count"),
            F.count_if(is_entry & F.col("uses").isNotNull()).alias("repeated_count"),
            F.count_if(is_entry & ~is_supported).alias("unsupported_count"),
        )
    )


def require_runnable(
    files: DataFrame, env: str, formats: Sequence[str] = ALL_FORMATS
) -> None:
    """Raise a single error listing all violations if any flow in the control files cannot run."""
    parsed_files = control.parse_files(files)
    # Give all entries the same file_id so that duplicate ids are also detected across files.
    entries = control.explode_entries(parsed_files).selectExpr(
        "0 AS file_id", "file_id || ', entry ' || entry_no AS entry_no", "entry"
    )

    def check_files() -> list[str]:
        entry_counts = parsed_files.select(
            "file_name", F.array_size("entries")
        ).collect()
        file_errors = [
            f"{name}: unreadable" for name, count in entry_counts if count is None
        ]
        file_errors += [
            f"{name}: bad_extension"
            for name, _ in entry_counts
            if name[-5:].lower() != ".json"
        ]
        return file_errors or (
            [] if any(count for _, count in entry_counts) else ["it has no entries"]
        )

    def check_entries() -> list[str]:
        violations = find_violations(entries, env, formats).collect()
        return [f"{row.entry_no}: {row.violation}" for row in violations]

    def check_change_settings() -> list[str]:
        violations = (
            validate_change_settings(entries).filter("verdict != 'valid'").collect()
        )
        return [f"{row.entry_no}: {row.verdict} in {row.layer}" for row in violations]

    results = run_concurrently(
        files.sparkSession, [check_files, check_entries, check_change_settings]
    )
    if errors := sorted(chain(*results)):
        raise ConfigError(f"the control file cannot run in {env}: {'; '.join(errors)}")
