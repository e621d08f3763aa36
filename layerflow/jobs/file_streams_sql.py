"""DuckDB SQL for the expected results of the file streaming jobs."""

from layerflow.jobs.feeds_sql import CUSTOMER_RECORDS, PARTNER_CELLS_CTE, SALES_LINES

SALES_FILE_ROW_COUNTS = f"""
SELECT file_name, count(*) AS row_count, count(*) - count(doc) AS corrupt_count,
       count(DISTINCT doc ->> 'id') AS id_count
FROM ({SALES_LINES})
GROUP BY file_name
"""

CUSTOMERS_WITH_RESCUED_LINES = f"""
SELECT file_name, cus_id, cus_first_name, cus_last_name, cus_zip,
       CASE WHEN malformed THEN line END AS _rescued_data
FROM ({CUSTOMER_RECORDS})
"""

PARTNER_COLUMNS = f"""
WITH {PARTNER_CELLS_CTE}
SELECT column_name, min(header_landed_at) AS first_landed_at, count(cell) AS value_count,
       (SELECT count(*) FROM partner_records) - count(cell) AS null_count
FROM cells
GROUP BY column_name
"""

# Depends on the view defined by ``quality_checks_sql.build_validation_view_sql``.
INVOICE_DESTINATIONS = """
SELECT export_date, if(prod_quarantine = [], 'raw', 'quarantine') AS destination,
       count(*) AS row_count, count(*) FILTER (prod_warn <> []) AS warned_count,
       sum(total)::DECIMAL(24, 2) AS total_sum
FROM judged_invoice_exports
WHERE prod_drop = []
GROUP BY ALL
"""

# Expected number of values per loaded record, counting both column values and rescued data.
VALUES_PER_PARTNER_RECORD = f"""
WITH {PARTNER_CELLS_CTE}
SELECT folder, file_name, len([field FOR field IN fields IF field <> '']) FROM partner_records
"""
