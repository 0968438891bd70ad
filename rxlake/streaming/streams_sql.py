"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

A stream that has processed every landed file must equal the batch result
over the whole table.
"""

from rxlake.operators.catalogue_sql import ITEM_DOCUMENTS_CURRENT_SQL
from rxlake.operators.curate_sql import CURATE_PRESCRIPTIONS_SQL, CURATE_VISITS_SQL, CURATED_CTES

STREAM_CURATE_VISITS_SQL = CURATE_VISITS_SQL
STREAM_CURATE_PRESCRIPTIONS_SQL = CURATE_PRESCRIPTIONS_SQL
STREAM_ITEM_DOCUMENTS_UPSERT_SQL = ITEM_DOCUMENTS_CURRENT_SQL

STREAM_MONTHLY_VOLUME_BY_SPECIALTY_SQL = CURATED_CTES + """
SELECT pr.specialty, p.year, p.month, count(*) AS rx_rows, sum(p.volume) AS volume
FROM prescriptions p
JOIN (SELECT DISTINCT physician_id, specialty FROM registry) pr ON p.physician_id = pr.physician_id
WHERE p.year IS NOT NULL AND p.month IS NOT NULL
GROUP BY ALL
"""

STREAM_DAILY_TASK_STATUS_SQL = """
SELECT dag_id, task_id, CAST(run_at AS DATE) AS day,
       count(*) FILTER (WHERE state = 'success') AS n_allowed,
       count(*) FILTER (WHERE state IN ('failed', 'skipped', 'upstream_failed', 'shutdown')) AS n_blocking,
       CASE WHEN count(*) FILTER (WHERE state IN ('failed', 'skipped', 'upstream_failed', 'shutdown')) > 0
            THEN 'blocked'
            WHEN count(*) FILTER (WHERE state = 'success') >= 1 THEN 'ready'
            ELSE 'waiting' END AS status
FROM task_runs GROUP BY ALL
"""
