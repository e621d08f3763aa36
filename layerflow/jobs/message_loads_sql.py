"""DuckDB SQL for the expected results of the message jobs."""

from layerflow.jobs.feeds import CONTACT_FIELDS, CUSTOMER_VALUES
from layerflow.jobs.feeds_sql import json_integer, json_object, json_string_columns

_MESSAGES = f"""
SELECT *, {json_object("msg_value")} AS doc FROM (SELECT DISTINCT * FROM topic_messages)
"""

DECODED_CUSTOMER_MESSAGES = f"""
SELECT partition_no, offset_no, enqueued_at, msg_key,
       CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN doc IS NULL THEN 'corrupt'
            ELSE 'decoded' END AS payload_state,
       {json_integer("doc", "cus_id")} AS cus_id,
       {json_string_columns("doc", [*CUSTOMER_VALUES, "operation"])}
FROM ({_MESSAGES})
WHERE topic = 'crm.customers'
"""

DECODED_SALES_MESSAGES = f"""
SELECT partition_no, offset_no, enqueued_at, msg_key, {json_string_columns("doc", CONTACT_FIELDS)}
FROM ({_MESSAGES})
WHERE topic = 'shop.sales' AND doc IS NOT NULL
"""

ROUTED_MESSAGES = """
SELECT CASE topic WHEN 'crm.customers' THEN 'raw_customers' WHEN 'shop.sales' THEN 'raw_sales'
                  ELSE 'unrouted' END AS destination,
       topic, partition_no, count(*) AS message_count,
       count(*) FILTER (msg_value IS NULL) AS tombstone_count,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset
FROM (SELECT DISTINCT * FROM topic_messages)
GROUP BY ALL
"""
