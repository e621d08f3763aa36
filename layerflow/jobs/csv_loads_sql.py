"""DuckDB SQL for the expected results of the CSV jobs."""

from layerflow.jobs.csv_loads import PARTNER_FIELDS
from layerflow.jobs.feeds_sql import CUSTOMER_RECORDS, PARTNER_CELLS_CTE, parse_bigint

CUSTOMERS_AS_TEXT = f"""
SELECT id_text AS cus_id, cus_first_name, cus_last_name, cus_zip FROM ({CUSTOMER_RECORDS})
"""

WELL_FORMED_CUSTOMERS = f"""
SELECT file_name, cus_id, cus_first_name, cus_last_name, cus_zip
FROM ({CUSTOMER_RECORDS})
WHERE NOT malformed
"""

LATEST_CUSTOMERS = f"""
SELECT cus_id, cus_first_name, cus_last_name, cus_zip, file_name
FROM ({CUSTOMER_RECORDS})
WHERE NOT malformed AND cus_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cus_id ORDER BY landed_at DESC, line_id DESC) = 1
"""

CUSTOMER_FILE_VALIDATION_RESULTS = f"""
SELECT file_name, count(line_id) AS record_count, count(*) FILTER (malformed) AS malformed_count,
       min(line_id) FILTER (malformed) AS first_bad_line_id, malformed_count = 0 AS accepted,
       if(accepted, record_count, 0) AS loaded_count
FROM (SELECT DISTINCT file_name FROM customer_csv) LEFT JOIN ({CUSTOMER_RECORDS}) USING (file_name)
GROUP BY file_name
"""

LEGACY_CUSTOMERS = r"""
SELECT file_name, f[1] AS cus_id, f[2] AS cus_first_name, f[3] AS cus_last_name, f[4] AS cus_zip
FROM (
    SELECT file_name,
           [nullif(nullif(trim(c, ' ' || chr(9)), ''), '\N') FOR c IN string_split(line, '|')] AS f
    FROM legacy_csv
    WHERE trim(line, ' ' || chr(9)) <> '' AND NOT starts_with(line, '#')
)
"""

MULTILINE_RECORDS = r"""
WITH records AS (
    SELECT file_id,
           unnest(regexp_extract_all(replace(content, chr(13) || chr(10), chr(10)),
                                     '(?:"[^"]*"|[^"\n])+')[2:]) AS record
    FROM sales_csv
), fields AS (
    SELECT file_id, [nullif(if(c LIKE '"%', replace(c[2:-2], '""', '"'), c), '')
                     FOR c IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)] AS f
    FROM records
)
SELECT file_id, f[1] AS id, f[2] AS firstname, f[3] AS lastname, f[4] AS email, f[5] AS address,
       f[6] AS operation, f[7] AS operation_date
FROM fields
"""

PARTNER_COLUMN_TYPES = rf"""
WITH {PARTNER_CELLS_CTE}
SELECT folder, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count({parse_bigint("cell")}) THEN 'integer'
           WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
               THEN 'double'
           WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
           WHEN count(*) FILTER (strftime(try_strptime(cell, '%Y-%m-%d'), '%Y-%m-%d') = cell)
               THEN 'date'
           ELSE 'string' END AS inferred_type,
       count(cell) AS value_count
FROM cells
GROUP BY folder, column_name
"""

_PIVOT_COLUMNS = ", ".join(
    f"max(cell) FILTER (column_name = '{n}') AS {n}" for n in PARTNER_FIELDS
)

PARTNER_CUSTOMERS = f"""
WITH {PARTNER_CELLS_CTE}
SELECT folder, file_name, {_PIVOT_COLUMNS}
FROM partner_records LEFT JOIN cells USING (folder, file_name, line_id)
GROUP BY folder, file_name, line_id
"""
