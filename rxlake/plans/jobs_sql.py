"""Reference SQL (DuckDB dialect) for the orchestration jobs' reports."""

from rxlake.operators import catalogue_sql, curate_sql, growth_sql, scoring_sql


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


REFRESH_CURATED_ZONE_SQL = f"""
SELECT 'registry' AS table_name, (SELECT count(*) FROM physician_registry) AS rows_in,
       {_count(curate_sql.CURATE_REGISTRY_SQL)} AS rows_out
UNION ALL
SELECT 'visits', (SELECT count(*) FROM field_visits), {_count(curate_sql.CURATE_VISITS_SQL)}
UNION ALL
SELECT 'prescriptions', (SELECT count(*) FROM rx_records), {_count(curate_sql.CURATE_PRESCRIPTIONS_SQL)}
"""

CATALOG_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {_count(sql)} AS row_count" for name, sql in [
        ("ingest_items", catalogue_sql.INGEST_ITEMS_SQL),
        ("ingest_item_types", catalogue_sql.INGEST_ITEM_TYPES_SQL),
        ("item_forms", catalogue_sql.ITEM_FORMS_SQL),
        ("item_moves", catalogue_sql.ITEM_MOVES_SQL),
        ("weight_class_counts", catalogue_sql.WEIGHT_CLASS_COUNTS_SQL),
        ("moves_per_item", catalogue_sql.MOVES_PER_ITEM_SQL),
        ("moves_per_type", catalogue_sql.MOVES_PER_TYPE_SQL),
        ("type_profile", catalogue_sql.TYPE_PROFILE_SQL),
    ])

_GATE = """
(SELECT CASE WHEN coalesce(max(CASE WHEN b > 0 THEN 1 ELSE 0 END), 0) = 1 THEN 'blocked'
             WHEN coalesce(sum(CASE WHEN b = 0 AND a >= 1 THEN 1 ELSE 0 END), 0) = 3 THEN 'ready'
             ELSE 'waiting' END
 FROM (SELECT task_id, count(*) FILTER (WHERE state = 'success') AS a,
              count(*) FILTER (WHERE state IN ('failed', 'skipped', 'upstream_failed', 'shutdown')) AS b
       FROM task_runs
       WHERE dag_id = 'curation_daily'
         AND task_id IN ('curate_registry', 'curate_visits', 'curate_prescriptions')
         AND CAST(run_at AS DATE) = DATE '2023-08-24'
       GROUP BY task_id))"""

GATED_REPORT_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, {_GATE} AS gate, "
    f"CASE WHEN {_GATE} = 'ready' THEN {_count(sql)} END AS row_count" for name, sql in [
        ("yoy_by_specialty", growth_sql.YOY_BY_SPECIALTY_SQL),
        ("yoy_by_state", growth_sql.YOY_BY_STATE_SQL),
        ("physician_score", scoring_sql.PHYSICIAN_SCORE_SQL),
    ])
