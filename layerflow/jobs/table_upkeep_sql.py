"""DuckDB reference queries for the expected results of the table maintenance jobs."""

from layerflow.jobs.feeds_sql import VALID_CHANGES

# Omits the two file statistics columns, which are only checked against bounds.
DAILY_COUNTS_BY_STAGE = """
SELECT stage, landed_at::DATE AS landed_on, count(*) AS row_count,
       count(DISTINCT change_id) AS change_count, count(DISTINCT id) AS id_count
FROM sales_changes, (VALUES ('loaded'), ('stopped'), ('compacted'), ('resumed')) stages(stage)
WHERE landed_at < '2024-03-01' OR stage = 'resumed'
GROUP BY ALL
"""

_IS_LATEST = (
    "row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1"
)

STATE_AFTER_TOMBSTONE_PURGE = f"""
WITH usable AS ({VALID_CHANGES}), lags AS (
    SELECT date_trunc('second', landed_at) AS landed, date_diff('second', changed_at, landed) AS lag
    FROM usable WHERE landed_at < '2024-03-01'
), ranked AS (
    SELECT *, 100 * count(*) OVER (ORDER BY lag) >= 99 * count(*) OVER () AS suffices FROM lags
), timed AS (
    SELECT *, coalesce(changed_at < cutoff, false) AS is_old
    FROM usable, (SELECT max(landed) - to_seconds(min(lag) FILTER (suffices)) AS cutoff FROM ranked)
), reduced AS (
    FROM timed WHERE landed_at < '2024-03-01'
    QUALIFY {_IS_LATEST} AND NOT (operation = 'DELETE' AND is_old)
), later AS (
    SELECT *, is_old AND id NOT IN (SELECT id FROM reduced) AS is_too_late
    FROM timed WHERE landed_at >= '2024-03-01'
)
SELECT change_id, id, changed_at, if(operation = 'DELETE', 'deleted', 'live') AS outcome, cutoff
FROM (FROM reduced UNION ALL BY NAME FROM later WHERE NOT is_too_late)
QUALIFY {_IS_LATEST}
UNION ALL SELECT change_id, id, changed_at, 'too_late', cutoff FROM later WHERE is_too_late
"""

_IS_CURRENT = """row_number() OVER (PARTITION BY store_code, invoice_no ORDER BY revision DESC) = 1
    AND status IS DISTINCT FROM 'VOID'"""

ROLLBACK_EFFECTS = f"""
WITH was AS (
    FROM invoice_exports QUALIFY {_IS_CURRENT}
), now AS (
    FROM invoice_exports
    WHERE export_date NOT IN ('2024-02-12', '2024-03-02', '2024-03-19')
    QUALIFY {_IS_CURRENT}
)
SELECT store_code, invoice_no, was.revision AS revision_before, now.revision AS revision_after,
       now.status, now.total,
       CASE WHEN now.revision IS NULL THEN 'removed' WHEN was.revision IS NULL THEN 'restored'
            WHEN was.revision <> now.revision THEN 'reverted' ELSE 'unchanged' END AS effect
FROM was FULL JOIN now USING (store_code, invoice_no)
"""
