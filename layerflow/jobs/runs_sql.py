"""DuckDB reference queries for the expected results of end-to-end control file runs."""

from layerflow.jobs.feeds_sql import SALES_LINES
from layerflow.jobs.runs import MIRRORED_TABLES


def _table_row_counts_sql(env: str, condition: str = "true") -> str:
    return f"""
WITH flows AS (
    SELECT *, lower(source_details.source_table) AS source FROM control_flows WHERE {condition}
), lines AS (
    SELECT 'customer_csv' AS source, file_name, line FROM customer_csv
    UNION ALL SELECT 'legacy_csv', file_name, line FROM legacy_csv
    UNION ALL SELECT 'sales_json', file_name, line FROM sales_json
), sizes AS (
    SELECT data_flow_id,
           count(*) - count(DISTINCT file_name) FILTER (raw_reader_options.header = 'true') AS size
    FROM flows JOIN lines USING (source)
    WHERE trim(line, ' ' || chr(9)) <> ''
      AND starts_with(line, raw_reader_options.comment) IS NOT TRUE
    GROUP BY ALL
    UNION ALL SELECT data_flow_id, (SELECT count(*) FROM invoice_exports)
              FROM flows WHERE source = 'invoice_exports'
    UNION ALL SELECT data_flow_id, (SELECT count(*) FROM customer_extracts)
              FROM flows WHERE source = 'customer_extracts'
)
SELECT data_flow_id, unnest(['raw', 'intg']) AS layer,
       unnest([raw_database_{env}, intg_database_{env}]) AS target_database,
       unnest([raw_table, intg_table]) AS target_table,
       unnest([raw_table_path_{env}, intg_table_path_{env}]) AS target_path,
       coalesce(size, 0) AS row_count
FROM flows LEFT JOIN sizes USING (data_flow_id)
"""


def _column_stats_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count, null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\\0' FROM {table})
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""


DEV_TABLE_ROW_COUNTS = _table_row_counts_sql("dev")

PROD_TABLE_ROW_COUNTS = _table_row_counts_sql("prod")

CRM_TABLE_ROW_COUNTS = _table_row_counts_sql("dev", "data_flow_group = 'crm'")

MIRRORED_COLUMNS = f"""
SELECT *, row_count AS source_row_count, null_count AS source_null_count, true AS type_kept
FROM ({" UNION ALL ".join(map(_column_stats_sql, MIRRORED_TABLES))})
"""

# Omits the column types, whose format is unspecified.
DESCRIBED_TABLES = f"""
WITH names AS (
    SELECT 'customer_csv' AS source, unnest(string_split(arg_min(line, line_id), ',')) AS name
    FROM customer_csv WHERE trim(line, ' ' || chr(9)) <> ''
    UNION SELECT 'sales_json', unnest(json_keys(doc)) FROM ({SALES_LINES})
    UNION SELECT 'invoice_exports', column_name FROM (DESCRIBE invoice_exports)
    UNION SELECT 'customer_extracts', column_name FROM (DESCRIBE customer_extracts)
), listed AS (
    SELECT source, string_agg(name, ',' ORDER BY name) AS names
    FROM names WHERE NOT starts_with(name, '_') GROUP BY source
)
SELECT data_flow_id, unnest(['raw', 'intg']) AS layer,
       unnest([f.source_format, 'parquet']) AS source_format,
       unnest([source_details.source_path_dev, raw_table_path_dev]) AS source_path,
       unnest([raw_database_dev, intg_database_dev]) AS target_database,
       unnest([raw_table, intg_table]) AS target_table,
       unnest([raw_table_path_dev, intg_table_path_dev]) AS location,
       'EXTERNAL' AS table_type, 'parquet' AS provider,
       coalesce(unnest([raw_partition_columns, intg_partition_columns]), '') AS partition_columns,
       coalesce(names, '') AS column_names
FROM control_flows f LEFT JOIN listed ON source = lower(source_details.source_table)
"""

GLOB_VALIDATION_RESULTS = """
WITH files AS (
    SELECT 'core' AS folder, data_flow_id || '.json' AS file_name, to_json(f)::VARCHAR AS content
    FROM control_flows f
    UNION ALL SELECT 'teams', file_id || '_' || file_name, content FROM control_files
), listed AS (
    SELECT folder, file_name, try_cast(content AS JSON) AS doc,
           CASE WHEN regexp_full_match(content, '[ \\t\\r\\n]*') THEN []
                WHEN json_type(doc) = 'OBJECT' THEN [doc]
                WHEN json_type(doc) = 'ARRAY' THEN doc -> '$[*]' END AS items,
           [i FOR i IN items IF json_type(i) IS DISTINCT FROM 'OBJECT'] IS NOT DISTINCT FROM []
               AS is_readable
    FROM files WHERE ends_with(file_name, '.json')
), entries AS (
    SELECT folder, file_name, lower(e ->> 'source_format') AS format,
           count(*) OVER (PARTITION BY folder, e ->> 'data_flow_id') > 1 AS is_repeated
    FROM (SELECT folder, file_name, unnest(items) AS e FROM listed WHERE is_readable)
), counted AS (
    SELECT folder, file_name, is_readable, count(is_repeated) AS entry_count,
           count(*) FILTER (is_repeated) AS repeated_count,
           count(*) FILTER (NOT is_repeated AND format IN ('csv', 'json', 'parquet')) AS sound
    FROM listed LEFT JOIN entries USING (folder, file_name)
    GROUP BY ALL
), judged AS (
    SELECT * EXCLUDE (sound),
           bool_and(is_readable AND sound = entry_count) OVER (PARTITION BY folder) AS accepted
    FROM counted
)
SELECT *, if(folder = max(folder) FILTER (accepted) OVER (), entry_count, 0) AS spec_count
FROM judged
"""

# Reads the view defined by ``quality_checks_sql.build_validation_view_sql``.
ROW_COUNTS_AFTER_EACH_RUN = """
WITH runs(run_no, until) AS (
    VALUES (1, DATE '2024-03-01'), (2, DATE 'infinity'), (3, DATE 'infinity')
), contacts AS (
    FROM judged_sales_changes JOIN runs ON landed_at < until WHERE prod_drop = []
), invoices AS (
    SELECT run_no, status IS DISTINCT FROM 'VOID' AND 1 = row_number()
           OVER (PARTITION BY run_no, store_code, invoice_no ORDER BY revision DESC) AS is_current
    FROM invoice_exports JOIN runs ON export_date < until
), account_files AS (
    SELECT count(*) FILTER (trim(line, ' ' || chr(9)) <> '') - 1 AS size, min(landed_at) AS landed
    FROM customer_csv GROUP BY file_name
), parts(run_no, data_flow_id, layer, size) AS (
    SELECT run_no, 'contacts', unnest(['raw', 'intg']), (prod_quarantine = [])::INT FROM contacts
    UNION ALL SELECT run_no, 'contacts', 'quarantine', (prod_quarantine <> [])::INT FROM contacts
    UNION ALL SELECT run_no, 'invoices', 'raw', 1 FROM invoices
    UNION ALL SELECT run_no, 'invoices', 'intg', is_current::INT FROM invoices
    UNION ALL SELECT run_no, 'accounts', unnest(['raw', 'intg']), greatest(size, 0)
              FROM account_files JOIN runs ON landed < until
)
SELECT run_no, data_flow_id, layer, sum(size)::BIGINT AS row_count FROM parts GROUP BY ALL
"""
