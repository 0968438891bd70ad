"""Reference SQL (DuckDB dialect) for the run-log queries."""

_BLOCKING = "('failed', 'skipped', 'upstream_failed', 'shutdown')"


def _status(table: str, keys: str) -> str:
    join = " AND ".join(f"k.{c.strip()} = c.{c.strip()}" for c in keys.split(","))
    kcols = ", ".join(f"k.{c.strip()}" for c in keys.split(","))
    return f"""
WITH k AS (SELECT DISTINCT {keys} FROM {table}),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT {keys}, CAST(run_at AS DATE) AS day,
             count(*) FILTER (WHERE state = 'success') AS a,
             count(*) FILTER (WHERE state IN {_BLOCKING}) AS b
      FROM {table} GROUP BY ALL)
SELECT {kcols}, d.day, coalesce(c.a, 0) AS n_allowed, coalesce(c.b, 0) AS n_blocking,
       CASE WHEN coalesce(c.b, 0) > 0 THEN 'blocked' WHEN coalesce(c.a, 0) >= 1 THEN 'ready'
            ELSE 'waiting' END AS status
FROM k CROSS JOIN days d LEFT JOIN c ON {join} AND c.day = d.day
"""


DAILY_TASK_STATUS_SQL = _status("task_runs", "dag_id, task_id")
DAILY_DAG_STATUS_SQL = _status("dag_runs", "dag_id")

RUN_DURATION_STATS_SQL = """
WITH d AS (SELECT dag_id, task_id, started_at, ended_at,
                  (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS s FROM task_runs)
SELECT dag_id, task_id, count(*) AS runs,
       count(*) FILTER (WHERE started_at IS NOT NULL AND ended_at IS NOT NULL) AS finished,
       avg(s) AS avg_seconds, min(s) AS min_seconds, max(s) AS max_seconds
FROM d GROUP BY ALL
"""

RUN_CONCURRENCY_SQL = """
WITH runs AS (SELECT DISTINCT * FROM dag_runs WHERE ended_at > started_at),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS TIMESTAMP) AS d),
parts AS (SELECT dag_id, d, greatest(started_at, d) AS a, least(ended_at, d + INTERVAL 1 DAY) AS b
          FROM runs JOIN days ON started_at < d + INTERVAL 1 DAY AND ended_at > d),
edges AS (SELECT dag_id, d, a AS t FROM parts UNION SELECT dag_id, d, b FROM parts),
gaps AS (SELECT dag_id, d, t, lead(t) OVER (PARTITION BY dag_id, d ORDER BY t) AS u FROM edges),
active AS (SELECT g.dag_id, g.d, g.t, g.u, count(*) AS n FROM gaps g
           JOIN parts p ON p.dag_id IS NOT DISTINCT FROM g.dag_id AND p.d = g.d AND p.a <= g.t AND p.b >= g.u
           WHERE g.u IS NOT NULL GROUP BY ALL)
SELECT dag_id, CAST(d AS DATE) AS day, max(n) AS peak_runs,
       coalesce(sum(epoch_us(u) - epoch_us(t)) FILTER (WHERE n > 1), 0) / 1e6 AS over_limit_seconds
FROM active GROUP BY dag_id, d
"""
