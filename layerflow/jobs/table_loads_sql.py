"""DuckDB reference queries for the expected results of the Parquet table load jobs."""

from layerflow.jobs.feeds_sql import LAST_EXPORT

ALL_INVOICES = "SELECT * FROM invoice_exports"

LATEST_EXPORT_ROWS = f"SELECT * {LAST_EXPORT}"

PARTITION_TOTALS = """
SELECT nullif(currency, '') AS currency, nullif(status, '') AS status, count(*) AS row_count,
       sum(total)::DECIMAL(24, 2) AS total_sum
FROM invoice_exports
GROUP BY 1, 2
"""

DAYS_AFTER_BACKFILL = """
SELECT invoice_date, count(*) AS row_count, sum(total)::DECIMAL(24, 2) AS total_sum,
       max(export_date) AS last_export_date
FROM invoice_exports
WHERE export_date < DATE '2024-03-01' OR invoice_date BETWEEN '2024-02-22' AND '2024-03-07'
GROUP BY invoice_date
"""

BATCH_SIZES = """
SELECT extract_date, count(*) AS row_count, count(DISTINCT cus_id) AS customer_count,
       (sum(count(*)) OVER (ORDER BY extract_date))::BIGINT AS table_rows
FROM customer_extracts
GROUP BY extract_date
"""

FIRST_EXPORTED_ROWS = "SELECT * FROM customer_extracts ORDER BY row_id LIMIT 20"

LAYER_RECONCILIATION = """
SELECT export_date, count(*) AS source_rows, count(*) AS raw_rows, count(*) AS intg_rows,
       true AS identical
FROM invoice_exports
GROUP BY export_date
"""
