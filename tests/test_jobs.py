"""Each job returns what an independent SQL statement over the same tables says it should."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from layerflow.jobs import (
    catalog_upkeep,
    catalog_upkeep_sql,
    change_feeds,
    change_feeds_sql,
    control_files,
    control_files_sql,
    csv_loads,
    csv_loads_sql,
    file_streams,
    file_streams_sql,
    json_loads,
    json_loads_sql,
    message_loads,
    message_loads_sql,
    quality_checks,
    quality_checks_sql,
    runs,
    runs_sql,
    source_audits,
    source_audits_sql,
    table_loads,
    table_loads_sql,
    table_upkeep,
    table_upkeep_sql,
)
from tests import awkward_rows
from tests.support import assert_matches_sql, get_data_dir, duck, rows

EXPECTED_SQL_BY_JOB = {
    runs.run_all_flows: runs_sql.DEV_TABLE_ROW_COUNTS,
    runs.run_saved_specs: runs_sql.PROD_TABLE_ROW_COUNTS,
    runs.run_flow_group: runs_sql.CRM_TABLE_ROW_COUNTS,
    runs.run_database_mirror: runs_sql.MIRRORED_COLUMNS,
    runs.run_mixed_flows: runs_sql.ROW_COUNTS_AFTER_EACH_RUN,
    runs.control_glob_specs: runs_sql.GLOB_VALIDATION_RESULTS,
    table_upkeep.cdc_forget_deletes: table_upkeep_sql.STATE_AFTER_TOMBSTONE_PURGE,
    table_upkeep.withdraw_deliveries: table_upkeep_sql.ROLLBACK_EFFECTS,
    control_files.load_raw_specs: control_files_sql.RAW_SPECS,
    control_files.load_intg_specs: control_files_sql.INTG_SPECS,
    control_files.control_file_gate: control_files_sql.FILE_VALIDATION_RESULTS,
    control_files.control_duplicate_ids: control_files_sql.DUPLICATE_IDS,
    control_files.control_violations: control_files_sql.PROD_VIOLATIONS,
    control_files.control_cdc_settings: control_files_sql.CDC_SETTINGS,
    control_files.control_quarantine_targets: control_files_sql.QUARANTINE_TARGETS,
    control_files.control_message_sources: control_files_sql.BROKER_DETAILS,
    control_files.control_target_conflicts: control_files_sql.TARGET_CONFLICTS,
    control_files.lineage_downstream: control_files_sql.DOWNSTREAM_FOLDERS,
    csv_loads.customers_csv_to_intg: csv_loads_sql.CUSTOMERS_AS_TEXT,
    csv_loads.csv_declared_schema: csv_loads_sql.WELL_FORMED_CUSTOMERS,
    csv_loads.csv_reader_options: csv_loads_sql.LEGACY_CUSTOMERS,
    csv_loads.csv_multiline_records: csv_loads_sql.MULTILINE_RECORDS,
    csv_loads.csv_infer_types: csv_loads_sql.PARTNER_COLUMN_TYPES,
    csv_loads.csv_header_drift: csv_loads_sql.PARTNER_CUSTOMERS,
    csv_loads.csv_file_gate: csv_loads_sql.CUSTOMER_FILE_VALIDATION_RESULTS,
    csv_loads.customers_csv_upsert: csv_loads_sql.LATEST_CUSTOMERS,
    json_loads.sales_json_to_intg: json_loads_sql.SALES_AS_TEXT,
    json_loads.json_declared_schema: json_loads_sql.TYPED_SALES,
    json_loads.json_infer_schema: json_loads_sql.FIELD_TYPES,
    json_loads.json_rescued_data: json_loads_sql.RESCUED_VALUES,
    json_loads.json_promote_rescued: json_loads_sql.PROMOTED_VALUES,
    json_loads.json_corrupt_lines: json_loads_sql.CORRUPT_LINES,
    json_loads.json_schema_drift: json_loads_sql.SCHEMA_DRIFT,
    json_loads.sales_json_to_current: json_loads_sql.CONTACTS_FROM_LINES,
    table_loads.invoices_parquet_to_intg: table_loads_sql.ALL_INVOICES,
    table_loads.full_refresh_extracts: table_loads_sql.LATEST_EXPORT_ROWS,
    table_loads.write_partitioned: table_loads_sql.PARTITION_TOTALS,
    table_loads.layer_checksums: table_loads_sql.LAYER_RECONCILIATION,
    table_loads.partition_backfill: table_loads_sql.DAYS_AFTER_BACKFILL,
    table_loads.append_deliveries: table_loads_sql.BATCH_SIZES,
    table_loads.table_preview: table_loads_sql.FIRST_EXPORTED_ROWS,
    catalog_upkeep.catalog_register_external: catalog_upkeep_sql.EXPECTED_REGISTRATIONS,
    catalog_upkeep.catalog_drop_and_rebuild: catalog_upkeep_sql.REBUILT_TABLE_SIZES,
    change_feeds.cdc_current_state: change_feeds_sql.CURRENT_CONTACTS,
    change_feeds.cdc_incremental_merge: change_feeds_sql.CONTACT_STATE,
    change_feeds.cdc_partial_updates: change_feeds_sql.PATCHED_CONTACTS,
    change_feeds.cdc_history: change_feeds_sql.CONTACT_VERSIONS,
    change_feeds.cdc_composite_key_upsert: change_feeds_sql.CURRENT_INVOICES,
    change_feeds.cdc_initial_load_then_changes: change_feeds_sql.CUSTOMERS_AFTER_MESSAGES,
    change_feeds.cdc_changes_from_extracts: change_feeds_sql.EXPORT_DIFFS,
    change_feeds.cdc_feed_rejects: change_feeds_sql.REJECTED_CHANGES,
    change_feeds.cdc_sequence_conflicts: change_feeds_sql.TIED_CHANGES,
    change_feeds.cdc_merge_counts: change_feeds_sql.DAILY_CHANGE_COUNTS,
    quality_checks.quality_rule_metrics: quality_checks_sql.RULE_COUNTS,
    quality_checks.quality_clean_rows: quality_checks_sql.CLEAN_CUSTOMERS,
    quality_checks.quality_quarantine: quality_checks_sql.QUARANTINED_CHANGES,
    quality_checks.quality_quarantine_replay: quality_checks_sql.REPLAY_OUTCOMES,
    quality_checks.quality_fail_gate: quality_checks_sql.BATCH_VALIDATION_RESULTS,
    quality_checks.layer_reconciliation: quality_checks_sql.ROW_OUTCOMES,
    source_audits.extract_duplicate_keys: source_audits_sql.DUPLICATE_CUSTOMERS,
    source_audits.invoice_orphan_customers: source_audits_sql.ORPHAN_CUSTOMERS,
    source_audits.message_offset_audit: source_audits_sql.OFFSET_GAPS,
    message_loads.message_decode: message_loads_sql.DECODED_CUSTOMER_MESSAGES,
    message_loads.stream_messages_to_raw: message_loads_sql.DECODED_SALES_MESSAGES,
    message_loads.stream_topic_fanout: message_loads_sql.ROUTED_MESSAGES,
    file_streams.stream_json_files_to_intg: file_streams_sql.SALES_FILE_ROW_COUNTS,
    file_streams.stream_csv_rescued: file_streams_sql.CUSTOMERS_WITH_RESCUED_LINES,
    file_streams.stream_schema_evolution: file_streams_sql.PARTNER_COLUMNS,
    file_streams.stream_cdc_apply: change_feeds_sql.CURRENT_CONTACTS,
    file_streams.stream_quality_split: file_streams_sql.INVOICE_DESTINATIONS,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """The smallest set of tables, with awkward rows added to it."""
    return awkward_rows.copy_with_edge_cases(
        get_data_dir("sf0.001"), tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="module")
def results(spark, folder, request):
    """Starts the selected jobs a few at a time, as each spends most of its time on one core."""
    calls = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected = [call["job"] for call in calls if "job" in call]

    def result(job):
        return job(spark, folder).toArrow()

    # Runs of the deployed control table share their table names, so they have to take turns.
    in_turn = ThreadPoolExecutor(1)
    together = ThreadPoolExecutor(3)
    yield {
        job: (in_turn if job.__module__ == runs.__name__ else together).submit(
            result, job
        )
        for job in selected
    }
    for pool in (in_turn, together):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_its_sql(results, folder, job):
    assert_matches_sql(results[job].result(), folder, EXPECTED_SQL_BY_JOB[job])


def test_the_report_of_a_run_describes_every_table(spark, capsys):
    report = runs.run_describe_tables(spark, get_data_dir("sf0.001"))
    assert (
        capsys.readouterr().out.count("# Detailed Table Information") == report.count()
    )
    described = report.drop("column_types").toArrow()
    assert_matches_sql(described, get_data_dir("sf0.001"), runs_sql.DESCRIBED_TABLES)


def test_no_stage_of_a_compaction_loses_or_doubles_a_row(spark, folder):
    stages = table_upkeep.compact_deliveries(spark, folder)
    days = stages.drop("file_count", "largest_file_rows").toArrow()
    assert_matches_sql(days, folder, table_upkeep_sql.DAILY_COUNTS_BY_STAGE)
    files = dict(rows(stages, "stage", "file_count"))
    assert (
        files["compacted"] == 1 < files["resumed"] < files["loaded"] == files["stopped"]
    )


def test_the_file_report_agrees_with_the_files_footers(spark):
    report = table_loads.write_with_options(spark, get_data_dir("sf0.01"))
    footers = [
        pq.read_metadata(path.removeprefix("file://")) for path in report.inputFiles()
    ]
    sizes = [footer.num_rows for footer in footers]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"GZIP"}
    assert sum(sizes) == len(duck(get_data_dir("sf0.01")).table("lineitem"))
    assert max(sizes) <= table_loads.ROWS_PER_FILE
    assert rows(report) == [(sum(sizes), "gzip", 0, len(sizes), max(sizes))]


def test_the_profile_is_near_the_exact_one(spark, folder):
    exact = sorted(duck(folder).sql(source_audits_sql.EXACT_COLUMN_PROFILE).fetchall())
    expected = [
        (*figures, pytest.approx(count, rel=0.05, abs=2)) for *figures, count in exact
    ]
    assert rows(source_audits.profile_columns_approx(spark, folder)) == expected


def test_hot_keys_agree_with_exact_counts(spark):
    folder = get_data_dir("sf0.1")
    counts = Counter(
        dict(duck(folder).sql(source_audits_sql.ROWS_PER_CONTACT).fetchall())
    )
    leeway = counts.total() / 1_000
    found = rows(source_audits.feed_hot_keys(spark, folder))
    assert {key for key, count in counts.items() if count >= 2 * leeway} <= {
        f[0] for f in found
    }
    for key, estimate, total in found:
        assert (
            counts[key] >= leeway >= abs(estimate - counts[key])
            and total == counts.total()
        )


def test_lag_quantiles_stand_near_their_ranks(spark, folder):
    lags_of = dict(duck(folder).sql(source_audits_sql.SORTED_LAGS).fetchall())
    for row in source_audits.landing_lag_quantiles(spark, folder).collect():
        lags = lags_of.pop(row.operation)
        assert (row.row_count, row.max_lag) == (len(lags), lags[-1])
        for name, level in source_audits.LAG_QUANTILES.items():
            ranks = [
                rank
                for rank, lag in enumerate(lags, start=1)
                if lag == row[f"{name}_lag"]
            ]
            assert (
                min(abs(rank - level * len(lags)) for rank in ranks)
                <= len(lags) / 1_000 + 1
            )
    assert not lags_of


def test_the_inferred_flow_keeps_every_value_in_a_column_or_rescued(spark, folder):
    written = file_streams_sql.VALUES_PER_PARTNER_RECORD
    table = file_streams.stream_inferred_csv_flow(spark, folder)
    loaded = Counter(
        (
            partner,
            name,
            sum(v is not None for v in values) + len(json.loads(rescued or "{}")),
        )
        for partner, name, *values, rescued in table.collect()
    )
    assert loaded == Counter(duck(folder).sql(written).fetchall())
