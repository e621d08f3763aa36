"""Expected results of the catalog jobs, in DuckDB SQL."""

from layerflow.jobs.feeds_sql import FIRST_EXPORT, LAST_EXPORT

EXPECTED_REGISTRATIONS = f"""
SELECT step_no, action, folder, 'EXTERNAL' AS table_type, 'parquet' AS provider,
       if(folder = 'old', (SELECT count(*) {FIRST_EXPORT}), (SELECT count(*) {LAST_EXPORT}))
           AS row_count
FROM (VALUES (1, 'register', 'old'), (2, 'register_again', 'old'), (3, 'reset', 'new'))
     AS steps(step_no, action, folder)
"""

REBUILT_TABLE_SIZES = """
SELECT table_name, false AS listed_after_drop, size AS rows_in_folder, size AS rows_after_rebuild
FROM (SELECT 'customer' AS table_name, count(*) AS size FROM customer
      UNION ALL SELECT 'orders', count(*) FROM orders
      UNION ALL SELECT 'lineitem', count(*) FROM lineitem)
"""
