"""DuckDB reference queries for the expected results of the data quality jobs.

SQL cannot evaluate predicates that are stored as data, so these queries read one view per
source, generated from the rule table by :func:`build_validation_view_sql`.
"""

from collections.abc import Sequence
from itertools import product

from layerflow.jobs.feeds_sql import IS_VALID_CHANGE, parse_source_timestamp
from layerflow.operators.quality import Action


def build_validation_view_sql(
    table: str, rules: Sequence[tuple[str, str, str, str]]
) -> str:
    """Build the DDL for view ``judged_<table>`` from ``(env, action, name, predicate)`` rules.

    The view adds ``<env>_<action>`` columns with the sorted names of the rules each row fails.
    """
    failure_columns = []
    for env, action in product(("dev", "prod"), Action):
        checks = [
            f"if({p}, NULL, '{name}')"
            for e, a, name, p in rules
            if (e, a) == (env, action)
        ]
        failure_columns.append(
            f"list_sort(list_distinct([{', '.join(checks)}]::VARCHAR[])) AS {env}_{action}"
        )
    return f"CREATE VIEW judged_{table} AS SELECT *, {', '.join(failure_columns)} FROM {table}"


_ALL_PROD_FAILURES = "prod_warn || prod_drop || prod_quarantine || prod_fail"

RULE_COUNTS = f"""
WITH judged AS (
    SELECT 'sales_changes' AS source_table, {_ALL_PROD_FAILURES} AS failed FROM judged_sales_changes
    UNION ALL SELECT 'invoice_exports', {_ALL_PROD_FAILURES} FROM judged_invoice_exports
    UNION ALL SELECT 'customer_extracts', {_ALL_PROD_FAILURES} FROM judged_customer_extracts
)
SELECT rule_id, source_table, rule_name, rule_action,
       count(*) FILTER (NOT list_contains(failed, rule_name)) AS passed_count,
       count(*) FILTER (list_contains(failed, rule_name)) AS failed_count
FROM quality_rules LEFT JOIN judged USING (source_table)
WHERE env = 'prod'
GROUP BY ALL
"""

CLEAN_CUSTOMERS = """
SELECT row_id, extract_date, cus_id, cus_first_name, cus_last_name, cus_zip,
       coalesce(array_to_string(prod_warn, ','), '') AS warnings
FROM judged_customer_extracts
WHERE prod_drop = [] AND prod_quarantine = []
"""

QUARANTINED_CHANGES = """
SELECT change_id, id, firstname, lastname, email, address, operation, operation_date, landed_at,
       landed_at::DATE AS landed_on, array_to_string(prod_quarantine, ',') AS failed_rules
FROM judged_sales_changes
WHERE prod_drop = [] AND prod_quarantine <> []
"""

REPLAY_OUTCOMES = """
SELECT change_id, id,
       CASE WHEN dev_drop <> [] THEN 'dropped' WHEN dev_quarantine <> [] THEN 'held'
            ELSE 'released' END AS outcome,
       coalesce(array_to_string(list_sort(dev_drop || dev_quarantine), ','), '') AS failed_rules
FROM judged_sales_changes
WHERE prod_drop = [] AND prod_quarantine <> []
"""

BATCH_VALIDATION_RESULTS = """
SELECT export_date, count(*) AS row_count, count(*) FILTER (prod_fail <> []) AS failing_count,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list(prod_fail)))), ','), '')
           AS failed_rules,
       failing_count = 0 AS accepted, if(accepted, row_count, 0) AS loaded_count
FROM judged_invoice_exports
GROUP BY export_date
"""

ROW_OUTCOMES = f"""
WITH staged AS (
    SELECT *, CASE WHEN prod_drop <> [] THEN 'dropped' WHEN prod_quarantine <> [] THEN 'quarantined'
                   WHEN ({IS_VALID_CHANGE}) IS NOT TRUE THEN 'unusable' END AS setback
    FROM (SELECT *, {parse_source_timestamp("operation_date")} AS changed_at FROM judged_sales_changes)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY change_id) AS copy_no,
           rank() OVER (PARTITION BY setback, id ORDER BY changed_at DESC, change_id DESC) AS age
    FROM staged
)
SELECT landed_at::DATE AS landed_on,
       coalesce(setback, CASE WHEN copy_no > 1 THEN 'repeat' WHEN age > 1 THEN 'superseded'
                              WHEN operation = 'DELETE' THEN 'deleted'
                              ELSE 'current' END) AS outcome,
       count(*) AS row_count
FROM ranked
GROUP BY ALL
"""
