"""DuckDB SQL for the expected results of the control file jobs."""

_ENTRIES_CTE = """
listed AS (
    SELECT file_id,
           CASE json_type(doc) WHEN 'OBJECT' THEN [doc] WHEN 'ARRAY' THEN doc -> '$[*]' END AS items
    FROM (SELECT file_id, try_cast(content AS JSON) AS doc FROM control_files)
), entries AS (
    SELECT *, e ->> 'data_flow_id' AS data_flow_id, e ->> 'source_format' AS source_format
    FROM (SELECT file_id, generate_subscripts(items, 1)::INT AS entry_no, unnest(items) AS e
          FROM listed
          WHERE list_bool_and([json_type(item) IS NOT DISTINCT FROM 'OBJECT' FOR item IN items]))
)
"""

_VALIDATION_CTE = """
verdicts AS (
    SELECT file_id, count(entry_no) AS entry_count,
           CASE WHEN NOT ends_with(lower(file_name), '.json') THEN 'bad_extension'
                WHEN count(entry_no) = 0 THEN 'unreadable'
                WHEN count(DISTINCT [data_flow_id]) < count(*) THEN 'duplicate_id'
                WHEN bool_or(source_format IS NULL) THEN 'missing_format'
                WHEN bool_or(lower(source_format) NOT IN ('csv', 'json', 'parquet'))
                    THEN 'unsupported_format'
                ELSE 'accepted' END AS verdict
    FROM control_files LEFT JOIN entries USING (file_id)
    GROUP BY file_id, file_name
)
"""

FILE_VALIDATION_RESULTS = f"WITH {_ENTRIES_CTE}, {_VALIDATION_CTE} FROM verdicts"

RAW_SPECS = f"""
WITH {_ENTRIES_CTE}, {_VALIDATION_CTE}, options AS (
    SELECT file_id, entry_no,
           string_agg(o.key || '=' || (o.value ->> '$'), '&' ORDER BY o.key) AS reader_options
    FROM entries, json_each(e, '$.raw_reader_options') o
    GROUP BY ALL
)
SELECT file_id, entry_no, data_flow_id, e ->> 'data_flow_group' AS data_flow_group, source_format,
       e ->> '$.source_details.source_database' AS source_database,
       e ->> '$.source_details.source_table' AS source_table,
       e ->> '$.source_details.source_path_dev' AS source_path,
       coalesce(reader_options, '') AS reader_options,
       'parquet' AS target_format,
       e ->> 'raw_database_dev' AS target_database,
       e ->> 'raw_table' AS target_table,
       e ->> 'raw_table_path_dev' AS target_path,
       coalesce(e ->> 'raw_partition_columns', '') AS partition_columns,
       nullif((e -> 'raw_cdc_apply_changes')::VARCHAR, 'null') AS cdc_apply_changes
FROM entries JOIN verdicts USING (file_id) LEFT JOIN options USING (file_id, entry_no)
WHERE verdict = 'accepted'
"""

INTG_SPECS = f"""
WITH {_ENTRIES_CTE}, {_VALIDATION_CTE}
SELECT file_id, entry_no, data_flow_id, e ->> 'data_flow_group' AS data_flow_group,
       'parquet' AS source_format,
       e ->> 'raw_database_prod' AS source_database,
       e ->> 'raw_table' AS source_table,
       e ->> 'raw_table_path_prod' AS source_path,
       'parquet' AS target_format,
       e ->> 'intg_database_prod' AS target_database,
       e ->> 'intg_table' AS target_table,
       e ->> 'intg_table_path_prod' AS target_path,
       e ->> 'intg_partition_columns' AS partition_columns,
       nullif((e -> 'intg_cdc_apply_changes')::VARCHAR, 'null') AS cdc_apply_changes
FROM entries JOIN verdicts USING (file_id)
WHERE verdict = 'accepted'
"""

DUPLICATE_IDS = f"""
WITH {_ENTRIES_CTE}
SELECT file_id, data_flow_id, count(*) AS entry_count FROM entries GROUP BY ALL HAVING count(*) > 1
"""

PROD_VIOLATIONS = f"""
WITH {_ENTRIES_CTE}, resolved AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, data_flow_id) AS namesakes,
           nullif(e ->> '$.source_details.source_path_prod', '') AS source_path,
           nullif(e ->> 'raw_table_path_prod', '') AS raw_path,
           nullif(e ->> 'intg_table_path_prod', '') AS intg_path,
           nullif(e ->> 'raw_database_prod', '') || nullif(e ->> 'raw_table', '') AS raw_name,
           nullif(e ->> 'intg_database_prod', '') || nullif(e ->> 'intg_table', '') AS intg_name
    FROM entries
)
FROM (
    SELECT file_id, entry_no, unnest([
        CASE WHEN coalesce(data_flow_id, '') = '' THEN 'missing_id' END,
        CASE WHEN namesakes > 1 THEN 'duplicate_id' END,
        CASE WHEN coalesce(source_format, '') = '' THEN 'missing_format'
             WHEN lower(source_format) NOT IN ('csv', 'json', 'parquet')
                 THEN 'unsupported_format' END,
        CASE WHEN source_path IS NULL THEN 'missing_source_path' END,
        CASE WHEN raw_name || raw_path IS NULL THEN 'missing_raw_target' END,
        CASE WHEN intg_name || intg_path IS NULL THEN 'missing_intg_target' END,
        CASE WHEN raw_path IN (source_path, intg_path) THEN 'overwrites_source' END
    ]) AS violation
    FROM resolved
)
WHERE violation IS NOT NULL
"""

CDC_SETTINGS = f"""
WITH {_ENTRIES_CTE}, given AS (
    SELECT file_id, entry_no, unnest(['raw', 'intg']) AS layer,
           unnest([e -> 'raw_cdc_apply_changes', e -> 'intg_cdc_apply_changes']) AS s
    FROM entries
), named AS (
    SELECT *,
           CASE WHEN list_distinct(json_type(s, '$.keys[*]')) = ['VARCHAR']
                THEN s ->> '$.keys[*]' END AS key_names,
           CASE WHEN list_distinct(json_type(s, '$.sequence_by[*]')) = ['VARCHAR']
                THEN s ->> '$.sequence_by[*]' END AS sequence_names
    FROM given
    WHERE json_type(s) = 'OBJECT'
)
SELECT file_id, entry_no, layer, array_to_string(key_names, ',') AS key_columns,
       array_to_string(sequence_names, ',') AS sequence_columns, s ->> 'delete_when' AS delete_when,
       CASE WHEN key_names IS NULL THEN 'no_keys'
            WHEN sequence_names IS NULL THEN 'no_sequence'
            WHEN list_has_any(key_names, sequence_names) THEN 'key_in_sequence'
            ELSE 'valid' END AS verdict
FROM named
"""

QUARANTINE_TARGETS = f"""
WITH {_ENTRIES_CTE}
SELECT file_id, entry_no, data_flow_id,
       e ->> 'raw_data_quality_expectations_json_prod' AS rules_path,
       e ->> 'raw_database_quarantine_prod' AS quarantine_database,
       e ->> 'raw_quarantine_table' AS quarantine_table,
       e ->> 'raw_quarantine_table_path_prod' AS quarantine_path,
       coalesce(e ->> 'raw_quarantine_table_partitions', '') AS partition_columns
FROM entries
WHERE rules_path <> '' AND quarantine_table <> ''
"""

BROKER_DETAILS = f"""
WITH {_ENTRIES_CTE}
SELECT file_id, entry_no, data_flow_id, source_format,
       detail.key AS detail_name, detail.value ->> '$' AS detail_value
FROM entries, json_each(e, '$.source_details') detail
WHERE lower(source_format) IN ('kafka', 'eventhub') AND json_type(e, '$.source_details') = 'OBJECT'
"""

TARGET_CONFLICTS = f"""
WITH {_ENTRIES_CTE}, writers AS (
    SELECT file_id, entry_no, unnest(['raw', 'intg']) AS layer,
           rtrim(unnest([e ->> 'raw_table_path_prod', e ->> 'intg_table_path_prod']), '/')
               AS target_path
    FROM entries
)
SELECT *, count(*) OVER (PARTITION BY target_path) AS writer_count
FROM writers
WHERE target_path <> ''
QUALIFY writer_count > 1
"""

DOWNSTREAM_FOLDERS = f"""
WITH RECURSIVE {_ENTRIES_CTE}, links AS (
    SELECT DISTINCT *
    FROM (SELECT unnest([e ->> '$.source_details.source_path_prod', e ->> 'raw_table_path_prod'])
                     AS from_path,
                 unnest([e ->> 'raw_table_path_prod', e ->> 'intg_table_path_prod']) AS to_path
          FROM entries)
    WHERE from_path <> '' AND to_path <> '' AND from_path <> to_path
), walks AS (
    SELECT from_path AS origin_path, [to_path] AS trail
    FROM links WHERE from_path NOT IN (SELECT to_path FROM links)
    UNION ALL
    SELECT origin_path, list_append(trail, to_path)
    FROM walks JOIN links ON from_path = trail[-1]
    WHERE NOT list_contains(trail, to_path)
)
SELECT origin_path, trail[-1] AS downstream_path, min(len(trail))::INT AS hops
FROM walks
GROUP BY ALL
"""
