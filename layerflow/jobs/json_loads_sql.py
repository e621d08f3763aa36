"""DuckDB SQL for the expected results of the JSON jobs."""

from layerflow.jobs.feeds import CONTACT_FIELDS
from layerflow.jobs.feeds_sql import (
    IS_VALID_CHANGE,
    SALES_LINES,
    json_integer,
    json_string_columns,
    parse_source_timestamp,
    parse_bigint,
)

_CONTACT_STRING_COLUMNS = json_string_columns("doc", CONTACT_FIELDS)

_JSON_FIELDS = f"""
SELECT line_id, file_name, landed_at, line, m.key AS field_name, m.value AS member,
       CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN m.type = 'VARCHAR' THEN 'string'
            ELSE lower(m.type) END AS value_kind,
       m.type IN ('BIGINT', 'UBIGINT') AND try_cast(m.value AS BIGINT) IS NOT NULL AS is_integer
FROM ({SALES_LINES}), json_each(doc) m
"""

SALES_AS_TEXT = f"""
SELECT {_CONTACT_STRING_COLUMNS}, CASE WHEN doc IS NULL THEN line END AS corrupt_record FROM ({SALES_LINES})
"""

TYPED_SALES = f"""
SELECT file_name, {json_string_columns("doc", ["id", "operation"])},
       {parse_source_timestamp("(doc ->> 'operation_date')")} AS operation_date,
       CASE WHEN json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> 'amount' AS DOUBLE) END AS amount,
       {json_integer("doc", "points")} AS points,
       CASE WHEN json_type(doc, '$.opt_in') = 'BOOLEAN'
            THEN (doc ->> 'opt_in') = 'true' END AS opt_in,
       doc ->> '$.device.os' AS device_os
FROM ({SALES_LINES})
WHERE doc IS NOT NULL
"""

FIELD_TYPES = f"""
SELECT field_name,
       CASE count(*) FILTER (value_kind <> 'null')
           WHEN 0 THEN 'string'
           WHEN count(*) FILTER (is_integer) THEN 'bigint'
           WHEN count(*) FILTER (value_kind = 'number') THEN 'double'
           WHEN count(*) FILTER (value_kind = 'boolean') THEN 'boolean'
           WHEN count(*) FILTER (value_kind = 'object') THEN 'struct'
           WHEN count(*) FILTER (value_kind = 'array') THEN 'array'
           ELSE 'string' END AS inferred_type,
       count(*) FILTER (value_kind <> 'null') AS value_count
FROM ({_JSON_FIELDS})
GROUP BY field_name
"""

# DuckDB normalizes JSON numbers, so extract the original literals from the raw line.
RESCUED_VALUES = rf"""
SELECT line_id, field_name,
       if(field_name IN ('amount', 'points'), 'wrong_type', 'unknown_field') AS reason, value_kind,
       CASE WHEN value_kind = 'number'
                THEN regexp_extract(
                    line, '"' || regexp_escape(field_name) || '"\s*:\s*([^,}}\s]+)', 1)
            WHEN value_kind IN ('string', 'boolean') THEN member ->> '$' END AS scalar_value,
       member::VARCHAR AS value_json
FROM ({_JSON_FIELDS})
WHERE value_kind <> 'null'
  AND field_name NOT IN {CONTACT_FIELDS}
  AND NOT (field_name = 'amount' AND value_kind = 'number')
  AND NOT (field_name = 'points' AND is_integer)
"""

PROMOTED_VALUES = f"""
WITH placed AS (
    SELECT line_id,
           if(field_name = 'discount' AND value_kind = 'number',
              try_cast(scalar_value AS DOUBLE), NULL) AS discount,
           if(field_name = 'till' AND value_kind = 'number', {parse_bigint("scalar_value")}, NULL)
               AS till,
           if(field_name = 'opt_in' AND value_kind = 'boolean', scalar_value = 'true', NULL)
               AS opt_in,
           discount IS NULL AND till IS NULL AND opt_in IS NULL AS stays
    FROM ({RESCUED_VALUES})
)
SELECT line_id, max(discount) AS discount, max(till) AS till, max(opt_in) AS opt_in,
       coalesce(bool_or(stays), false) AS still_rescued
FROM ({SALES_LINES}) LEFT JOIN placed USING (line_id)
WHERE doc IS NOT NULL
GROUP BY line_id
"""

CORRUPT_LINES = f"""
SELECT line_id, file_name, line_no, line
FROM (SELECT line_id, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
      FROM sales_json)
JOIN ({SALES_LINES}) USING (line_id)
WHERE doc IS NULL
"""

SCHEMA_DRIFT = f"""
SELECT field_name, value_kind, field_name IN {CONTACT_FIELDS} AS is_declared,
       count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM ({_JSON_FIELDS})
GROUP BY field_name, value_kind
"""

CONTACTS_FROM_LINES = f"""
SELECT id, changed_at, firstname, lastname, email, address, file_name
FROM (SELECT *, {parse_source_timestamp("operation_date")} AS changed_at
      FROM (SELECT line_id, file_name, {_CONTACT_STRING_COLUMNS} FROM ({SALES_LINES})))
WHERE {IS_VALID_CHANGE}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, line_id DESC) = 1
    AND operation <> 'DELETE'
"""
