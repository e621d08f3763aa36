"""DuckDB reference queries for the results that source audits should match or approximate."""

from layerflow.jobs.feeds_sql import IS_VALID_CHANGE, TIMESTAMPED_CHANGES

DUPLICATE_CUSTOMERS = """
SELECT extract_date, cus_id, count(*) AS row_count,
       count(DISTINCT [cus_first_name, cus_last_name, cus_zip]) AS variant_count,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM customer_extracts
GROUP BY extract_date, cus_id
HAVING count(*) > 1
"""

OFFSET_GAPS = """
WITH offsets AS (
    SELECT topic, partition_no, offset_no, count(*) AS copies,
           offset_no - 1 - lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no)
               AS gap
    FROM topic_messages
    GROUP BY topic, partition_no, offset_no
)
SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) AS message_count, sum(copies - 1)::BIGINT AS redelivered_count,
       coalesce(sum(gap), 0)::BIGINT AS missing_count, count(*) FILTER (gap > 0) AS gap_count,
       coalesce(max(gap), 0) AS longest_gap
FROM offsets
GROUP BY topic, partition_no
"""

EXACT_COLUMN_PROFILE = """
SELECT column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count, max(length(text))::INT AS max_length,
       count(DISTINCT text) AS distinct_count
FROM sales_changes UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (id, firstname, lastname, email, address, operation, operation_date))
GROUP BY column_name
"""

SORTED_LAGS = f"""
SELECT operation,
       list_sort(list(date_diff('second', changed_at, date_trunc('second', landed_at)))) AS lags
FROM ({TIMESTAMPED_CHANGES})
WHERE {IS_VALID_CHANGE}
GROUP BY operation
"""

ROWS_PER_CONTACT = (
    "SELECT id, count(*) FROM sales_changes WHERE id IS NOT NULL GROUP BY id"
)

ORPHAN_CUSTOMERS = """
SELECT cus_id, count(*) AS row_count,
       min(export_date) AS first_export_date, max(export_date) AS last_export_date
FROM invoice_exports
WHERE cus_id IS NOT NULL AND cus_id NOT IN (SELECT cus_id FROM customer_extracts)
GROUP BY cus_id
"""
