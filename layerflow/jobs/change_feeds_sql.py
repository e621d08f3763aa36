"""Expected results of the CDC jobs, in DuckDB SQL."""

from layerflow.jobs.feeds_sql import (
    FIRST_EXPORT,
    LATEST_CHANGES,
    TIMESTAMPED_CHANGES,
    VALID_CHANGES,
)
from layerflow.jobs.message_loads_sql import DECODED_CUSTOMER_MESSAGES

CURRENT_CONTACTS = f"""
SELECT id, change_id, changed_at, firstname, lastname, email, address
FROM ({LATEST_CHANGES})
WHERE operation <> 'DELETE'
"""

CONTACT_STATE = f"""
SELECT id, change_id, changed_at, operation = 'DELETE' AS is_deleted,
       if(is_deleted, NULL, firstname) AS firstname, if(is_deleted, NULL, lastname) AS lastname,
       if(is_deleted, NULL, email) AS email, if(is_deleted, NULL, address) AS address
FROM ({LATEST_CHANGES})
"""

PATCHED_CONTACTS = f"""
WITH since_delete AS (
    SELECT *, row_number() OVER newest_first AS age
    FROM ({VALID_CHANGES})
    WINDOW newest_first AS (PARTITION BY id ORDER BY changed_at DESC, change_id DESC)
    QUALIFY NOT bool_or(operation = 'DELETE') OVER newest_first
)
SELECT id, arg_min(change_id, age) AS change_id, arg_min(changed_at, age) AS changed_at,
       arg_min(firstname, age) AS firstname, arg_min(lastname, age) AS lastname,
       arg_min(email, age) AS email, arg_min(address, age) AS address
FROM since_delete
GROUP BY id
"""

CONTACT_VERSIONS = f"""
SELECT change_id, id, firstname, lastname, email, address, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS valid_to,
       valid_to IS NULL AS is_current
FROM ({VALID_CHANGES})
QUALIFY operation <> 'DELETE'
"""

CURRENT_INVOICES = """
SELECT store_code, invoice_no, revision, cus_id, status, invoice_date, updated_at, currency, total
FROM invoice_exports
QUALIFY row_number() OVER (PARTITION BY store_code, invoice_no ORDER BY revision DESC) = 1
    AND status IS DISTINCT FROM 'VOID'
"""

CUSTOMERS_AFTER_MESSAGES = f"""
WITH last_messages AS (
    FROM ({DECODED_CUSTOMER_MESSAGES})
    WHERE cus_id IS NOT NULL AND operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (
        PARTITION BY cus_id ORDER BY enqueued_at DESC, partition_no DESC, offset_no DESC) = 1
)
SELECT cus_id, cus_first_name, cus_last_name, cus_zip, 'message' AS origin
FROM last_messages
WHERE operation <> 'DELETE'
UNION ALL
SELECT cus_id, cus_first_name, cus_last_name, cus_zip, 'extract'
FROM ({FIRST_EXPORT}) ANTI JOIN last_messages USING (cus_id)
QUALIFY row_number() OVER (PARTITION BY cus_id ORDER BY row_id DESC) = 1
"""

EXPORT_DIFFS = """
WITH customers AS (
    SELECT dense_rank() OVER (ORDER BY extract_date) AS export_no, extract_date, cus_id,
           arg_max([cus_first_name, cus_last_name, cus_zip], row_id) AS content
    FROM customer_extracts
    GROUP BY extract_date, cus_id
), differences AS (
    SELECT export_no, cus_id, coalesce(content, earlier) AS shown,
           CASE WHEN earlier IS NULL THEN 'INSERT' WHEN content IS NULL THEN 'DELETE'
                ELSE 'UPDATE' END AS operation
    FROM customers
    FULL JOIN (SELECT export_no + 1 AS export_no, cus_id, content AS earlier FROM customers)
        USING (export_no, cus_id)
    WHERE content IS DISTINCT FROM earlier
)
SELECT extract_date, cus_id, operation,
       shown[1] AS cus_first_name, shown[2] AS cus_last_name, shown[3] AS cus_zip
FROM differences JOIN (SELECT DISTINCT export_no, extract_date FROM customers) USING (export_no)
"""

REJECTED_CHANGES = f"""
SELECT change_id, id, operation, operation_date,
       concat_ws(',',
           CASE WHEN id IS NULL THEN 'null_key' END,
           CASE WHEN operation_date IS NULL THEN 'null_sequence'
                WHEN changed_at IS NULL THEN 'bad_sequence' END,
           if(operation IN ('INSERT', 'UPDATE', 'DELETE'), NULL, 'bad_operation')) AS reasons,
       count(*) AS copies
FROM ({TIMESTAMPED_CHANGES})
WHERE reasons <> ''
GROUP BY ALL
"""

TIED_CHANGES = f"""
SELECT id, changed_at, count(*) AS change_count,
       count(DISTINCT [operation, firstname, lastname, email, address]) AS variant_count,
       max(change_id) AS winning_change_id
FROM ({VALID_CHANGES})
GROUP BY id, changed_at
HAVING count(*) > 1
"""

DAILY_CHANGE_COUNTS = f"""
WITH ranked AS (
    SELECT id, landed_at::DATE AS landed_on, operation <> 'DELETE' AS live,
           row_number() OVER (PARTITION BY id ORDER BY changed_at, change_id) AS place
    FROM ({VALID_CHANGES})
), compared AS (
    SELECT *, place < max(place) OVER earlier AS stale, place = max(place) OVER so_far AS wins,
           coalesce(arg_max(live, place) OVER earlier, false) AS was_live
    FROM ranked
    WINDOW so_far AS (PARTITION BY id ORDER BY landed_on),
           earlier AS (PARTITION BY id ORDER BY landed_on
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT *, (sum(inserted_count - deleted_count) OVER (ORDER BY landed_on))::BIGINT AS live_count
FROM (SELECT landed_on, count(*) AS change_count, count(*) FILTER (stale) AS stale_count,
             count(*) FILTER (wins AND live AND NOT was_live) AS inserted_count,
             count(*) FILTER (wins AND live AND was_live) AS updated_count,
             count(*) FILTER (wins AND NOT live AND was_live) AS deleted_count
      FROM compared
      GROUP BY landed_on)
"""
