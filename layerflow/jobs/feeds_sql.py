"""DuckDB SQL fragments shared by the expected-result queries."""


def parse_source_timestamp(expr: str) -> str:
    """Build SQL that strictly parses an MM-dd-yyyy HH:mm:ss timestamp (null if invalid)."""
    parsed = f"try_strptime({expr}, '%m-%d-%Y %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%m-%d-%Y %H:%M:%S') = {expr} THEN {parsed} END"
    )


def parse_bigint(expr: str) -> str:
    """Build SQL that parses optionally signed ASCII digits as BIGINT (null if invalid)."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def json_object(expr: str) -> str:
    """Build SQL that parses a string as a JSON object (null for any other input)."""
    parsed = f"try_cast({expr} AS JSON)"
    return f"CASE WHEN json_type({parsed}) = 'OBJECT' THEN {parsed} END"


def json_integer(json_expr: str, field_name: str) -> str:
    """Build SQL that extracts a JSON field as BIGINT.

    The result is null unless the value is a number with no fraction or exponent that fits in
    a signed 64-bit integer.
    """
    is_integer = f"json_type({json_expr}, '$.{field_name}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast({json_expr} ->> '{field_name}' AS BIGINT) END"


def json_string_columns(json_expr: str, field_names: list[str]) -> str:
    return ", ".join(f"({json_expr} ->> '{name}') AS {name}" for name in field_names)


IS_VALID_CHANGE = """
id IS NOT NULL AND operation IN ('INSERT', 'UPDATE', 'DELETE') AND changed_at IS NOT NULL
"""

TIMESTAMPED_CHANGES = f"SELECT *, {parse_source_timestamp('operation_date')} AS changed_at FROM sales_changes"

VALID_CHANGES = (
    f"SELECT DISTINCT * FROM ({TIMESTAMPED_CHANGES}) WHERE {IS_VALID_CHANGE}"
)

LATEST_CHANGES = f"""
FROM ({VALID_CHANGES})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
"""

SALES_LINES = f"""
SELECT *, {json_object("line")} AS doc FROM sales_json WHERE trim(line, ' ' || chr(9)) <> ''
"""

FIRST_EXPORT = """
FROM customer_extracts WHERE extract_date = (SELECT min(extract_date) FROM customer_extracts)
"""

LAST_EXPORT = """
FROM customer_extracts WHERE extract_date = (SELECT max(extract_date) FROM customer_extracts)
"""

CUSTOMER_RECORDS = rf"""
WITH written AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1) AS cells
    FROM customer_csv
    WHERE trim(line, ' ' || chr(9)) <> ''
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) > 1
), unquoted AS (
    SELECT *, [nullif(if(c LIKE '"%"', replace(c[2:-2], '\"', '"'), c), '') FOR c IN cells] AS f
    FROM written
)
SELECT line_id, file_name, landed_at, line, f[1] AS id_text, {parse_bigint("f[1]")} AS cus_id,
       f[2] AS cus_first_name, f[3] AS cus_last_name, f[4] AS cus_zip,
       len(f) <> 4 OR (id_text IS NOT NULL AND cus_id IS NULL) AS malformed
FROM unquoted
"""

# CTEs that parse the partner files into records, header names and per-column cell values.
PARTNER_CELLS_CTE = """
partner_lines AS (
    SELECT *, string_split(line, ',') AS fields,
           row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id) = 1 AS is_header
    FROM partner_csv
    WHERE trim(line, ' ' || chr(9)) <> ''
), partner_records AS (
    FROM partner_lines WHERE NOT is_header
), header_names AS (
    SELECT folder, file_name, landed_at, lower(name) AS column_name, min(place) AS place
    FROM (SELECT *, unnest(fields) AS name, generate_subscripts(fields, 1) AS place
          FROM partner_lines WHERE is_header)
    WHERE name <> ''
    GROUP BY ALL
), cells AS (
    SELECT folder, file_name, line_id, h.landed_at AS header_landed_at, column_name,
           nullif(fields[place], '') AS cell
    FROM header_names h LEFT JOIN partner_records USING (folder, file_name)
)
"""
