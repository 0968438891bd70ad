"""Reference SQL (DuckDB dialect) for the activity marts, written directly from their definitions."""

from rxlake.operators.curate_sql import CURATED_CTES, lenient_date_sql, strict_date_sql

_FACTS = """
facts AS (
  SELECT physician_id, year, month, sum(nv) AS visits, sum(nvi) AS visits_with_id,
         sum(nrx) AS rx_rows, sum(vol) AS volume
  FROM (
    SELECT physician_id, year, month, 1 AS nv, CASE WHEN visit_id IS NOT NULL THEN 1 ELSE 0 END AS nvi,
           0 AS nrx, 0.0 AS vol FROM visits
    UNION ALL
    SELECT physician_id, year, month, 0, 0, 1, volume FROM prescriptions)
  WHERE physician_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  GROUP BY ALL)"""

PHYSICIAN_MONTHLY_SUMMARY_SQL = CURATED_CTES + "," + _FACTS + """
SELECT physician_id, year, month, CAST(visits AS BIGINT) AS visits,
       CAST(visits_with_id AS BIGINT) AS visits_with_id, CAST(rx_rows AS BIGINT) AS rx_rows,
       CAST(volume AS DOUBLE) AS volume
FROM facts
"""

MONTHLY_ACTIVITY_SQL = CURATED_CTES + "," + _FACTS + """
SELECT pr.specialty, f.year, f.month, CAST(count(DISTINCT f.physician_id) AS BIGINT) AS physicians,
       CAST(sum(f.visits_with_id) AS BIGINT) AS visits, CAST(sum(f.rx_rows) AS BIGINT) AS rx_rows,
       CAST(sum(f.volume) AS DOUBLE) AS volume
FROM (SELECT DISTINCT physician_id, specialty FROM registry WHERE physician_id IS NOT NULL) pr
JOIN facts f ON pr.physician_id = f.physician_id
GROUP BY ALL
"""

LAST_ACTIVITY_PER_PHYSICIAN_SQL = CURATED_CTES + """
SELECT k.physician_id,
       (SELECT max(visit_date) FROM visits v WHERE v.physician_id = k.physician_id) AS last_visit_date,
       (SELECT max(rx_date) FROM prescriptions p WHERE p.physician_id = k.physician_id) AS last_rx_date,
       (SELECT count(*) FROM visits v WHERE v.physician_id = k.physician_id) AS visits,
       (SELECT count(*) FROM prescriptions p WHERE p.physician_id = k.physician_id) AS rx_rows
FROM (SELECT DISTINCT physician_id FROM registry WHERE physician_id IS NOT NULL) k
"""

PRESCRIPTION_SHARE_BY_CLASS_SQL = CURATED_CTES + """
SELECT year, month, product_class, sum(volume) AS volume,
       sum(volume) / sum(sum(volume)) OVER (PARTITION BY year, month) * 100 AS share
FROM prescriptions WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY year, month, product_class
"""

SPECIALTY_CLASS_MIX_SQL = CURATED_CTES + """
SELECT pr.specialty, p.product_class, sum(p.volume) AS volume,
       sum(p.volume) / sum(sum(p.volume)) OVER (PARTITION BY pr.specialty) * 100 AS share
FROM (SELECT DISTINCT physician_id, specialty FROM registry) pr
JOIN prescriptions p ON pr.physician_id = p.physician_id AND p.year = 2023
GROUP BY pr.specialty, p.product_class
"""

VISIT_COVERAGE_BY_SPECIALTY_SQL = CURATED_CTES + """
SELECT pr.specialty, count(*) AS registered,
       count(*) FILTER (WHERE pr.physician_id IN (SELECT physician_id FROM visits WHERE year = 2023)) AS visited,
       CAST(count(*) FILTER (WHERE pr.physician_id IN (SELECT physician_id FROM visits WHERE year = 2023)) AS DOUBLE)
         / count(*) AS coverage
FROM (SELECT DISTINCT physician_id, specialty FROM registry WHERE physician_id IS NOT NULL) pr
GROUP BY ALL
"""

PHYSICIAN_ROLLING_VOLUME_SQL = CURATED_CTES + """,
m AS (SELECT physician_id, year, month, sum(volume) AS volume FROM prescriptions
      WHERE physician_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL)
SELECT a.physician_id, a.year, a.month, a.volume,
       (SELECT sum(b.volume) FROM m b WHERE b.physician_id = a.physician_id
          AND b.year * 12 + b.month BETWEEN a.year * 12 + a.month - 11 AND a.year * 12 + a.month) AS rolling_12m
FROM m a
"""

VISIT_EFFECTIVENESS_BY_TENANT_SQL = f"""
SELECT tenant, CAST(year({lenient_date_sql("visited_at")}) AS INT) AS year,
       CAST(month({lenient_date_sql("visited_at")}) AS INT) AS month,
       count(*) AS attempted, count(*) FILTER (WHERE effective = 'S') AS effective,
       CAST(count(*) FILTER (WHERE effective = 'S') AS DOUBLE) / count(*) AS rate
FROM field_visits GROUP BY ALL
"""

VISIT_ARRIVAL_LAG_SQL = CURATED_CTES + f""",
l AS (SELECT tenant, date_diff('day', visit_date, {strict_date_sql("recorded_on")}) AS lag FROM visits)
SELECT tenant, count(*) AS visits, count(*) FILTER (WHERE lag > 30) AS late,
       CAST(max(lag) AS INT) AS max_lag_days
FROM l GROUP BY ALL
"""

VISIT_RESEND_CONFLICTS_SQL = """
SELECT visit_id, count(*) AS row_count, count(DISTINCT effective) AS flags,
       coalesce(bool_or(effective = 'S'), false) AS any_effective, max(recorded_on) AS last_recorded_on
FROM field_visits WHERE visit_id IS NOT NULL
GROUP BY visit_id HAVING count(*) >= 2
"""

ORPHAN_PRESCRIPTIONS_SQL = CURATED_CTES + """
SELECT physician_id, count(*) AS rx_rows, sum(volume) AS volume, min(rx_date) AS first_rx_date,
       max(rx_date) AS last_rx_date
FROM prescriptions p
WHERE physician_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM registry r WHERE r.physician_id = p.physician_id)
GROUP BY physician_id
"""

_NORM = "regexp_replace(upper(regexp_replace({k}, '\\s+', '', 'g')), '^0+', '')"


def _key_match(source: str, table: str) -> str:
    norm_p = _NORM.format(k="f.physician_id")
    norm_r = _NORM.format(k="r.physician_id")
    return f"""
SELECT '{source}' AS source, count(*) AS row_count,
       count(*) FILTER (WHERE f.physician_id IN (SELECT physician_id FROM registry)) AS exact,
       count(*) FILTER (WHERE {norm_p} IN (SELECT {norm_r} FROM registry r WHERE r.physician_id IS NOT NULL)) AS normalised
FROM {table} f"""


KEY_MATCH_REPORT_SQL = CURATED_CTES + _key_match("visits", "visits") + " UNION ALL " + _key_match(
    "prescriptions", "prescriptions")

VISIT_CADENCE_SQL = CURATED_CTES + """,
d AS (SELECT physician_id, visit_date, count(*) AS n FROM visits
      WHERE physician_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY ALL),
g AS (SELECT *, date_diff('day', lag(visit_date) OVER (PARTITION BY physician_id ORDER BY visit_date),
                          visit_date) AS gap FROM d)
SELECT physician_id, CAST(sum(n) AS BIGINT) AS visits, count(*) AS visit_days,
       min(visit_date) AS first_visit, max(visit_date) AS last_visit,
       CAST(median(gap) AS DOUBLE) AS median_gap_days
FROM g GROUP BY physician_id
"""

CLASS_SHARE_BY_STATE_SQL = CURATED_CTES + """
SELECT pr.state, p.year, p.month, p.product_class, sum(p.volume) AS volume,
       sum(p.volume) / sum(sum(p.volume)) OVER (PARTITION BY pr.state, p.year, p.month) * 100 AS share
FROM (SELECT DISTINCT physician_id, state FROM registry WHERE physician_id IS NOT NULL) pr
JOIN prescriptions p ON pr.physician_id = p.physician_id
WHERE p.year IS NOT NULL AND p.month IS NOT NULL
GROUP BY pr.state, p.year, p.month, p.product_class
"""

VISIT_TYPE_IMPACT_SQL = CURATED_CTES + """,
v AS (SELECT physician_id, visit_date, visit_type, count(*) AS n FROM visits
      WHERE physician_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY ALL),
f AS (SELECT v.*, (SELECT coalesce(sum(p.volume), 0.0) FROM prescriptions p
                   WHERE p.physician_id = v.physician_id AND p.rx_date > v.visit_date
                     AND p.rx_date <= v.visit_date + INTERVAL 30 DAY) AS followup
      FROM v)
SELECT visit_type, CAST(sum(n) AS BIGINT) AS visits, count(DISTINCT physician_id) AS physicians,
       CAST(sum(n * followup) AS DOUBLE) AS followup_volume,
       CAST(sum(n * followup) AS DOUBLE) / sum(n) AS volume_per_visit
FROM f GROUP BY visit_type
"""
