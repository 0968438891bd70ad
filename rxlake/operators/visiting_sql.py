"""Reference SQL (DuckDB dialect) for visit histories, written directly from their definitions."""

from rxlake.operators.curate_sql import CURATED_CTES, lenient_date_sql

PHYSICIAN_AT_VISIT_SQL = CURATED_CTES + f""",
numbered AS (SELECT row_number() OVER () AS n, * FROM visits),
records AS (SELECT *, {lenient_date_sql("substr(registered_on, 1, 10)")} AS day FROM registry)
SELECT v.physician_id, v.visit_id, v.visit_date, v.tenant, r.prof_id AS record_prof_id,
       r.day AS registered_on, r.specialty, r.state, r.category
FROM numbered v LEFT JOIN records r ON r.physician_id = v.physician_id AND r.day <= v.visit_date
QUALIFY row_number() OVER (PARTITION BY v.n ORDER BY r.day DESC NULLS LAST, r.prof_id,
                           r.specialty NULLS FIRST, r.state NULLS FIRST, r.category NULLS FIRST) = 1
"""

VISIT_CAMPAIGNS_SQL = CURATED_CTES + """,
seen AS (SELECT * FROM visits WHERE physician_id IS NOT NULL AND visit_date IS NOT NULL),
starts AS (SELECT DISTINCT physician_id, visit_date AS first_day FROM seen s
           WHERE NOT EXISTS (SELECT 1 FROM seen b WHERE b.physician_id = s.physician_id
                             AND b.visit_date < s.visit_date AND b.visit_date >= s.visit_date - 30)),
placed AS (SELECT s.*, (SELECT max(first_day) FROM starts t
                        WHERE t.physician_id = s.physician_id AND t.first_day <= s.visit_date) AS first_day
           FROM seen s)
SELECT physician_id, first_day, max(visit_date) AS last_day, count(DISTINCT visit_date) AS visit_days,
       count(*) AS visits, count(DISTINCT tenant) AS tenants
FROM placed GROUP BY physician_id, first_day
"""

VISIT_RETENTION_SQL = CURATED_CTES + """,
days AS (SELECT DISTINCT tenant, physician_id, visit_date FROM visits
         WHERE tenant IS NOT NULL AND physician_id IS NOT NULL AND visit_date <= DATE '2023-08-24'),
spans AS (SELECT tenant, visit_date,
                 (SELECT min(visit_date) FROM days l WHERE l.tenant = d.tenant
                  AND l.physician_id = d.physician_id AND l.visit_date > d.visit_date) AS next_day
          FROM days d),
lengths AS (SELECT tenant, next_day IS NOT NULL AS finished,
                   coalesce(next_day, DATE '2023-08-24') - visit_date AS t FROM spans),
risks AS (SELECT l.tenant, l.t, count(*) FILTER (WHERE l.finished) AS returned,
                 (SELECT count(*) FROM lengths a WHERE a.tenant = l.tenant AND a.t >= l.t) AS at_risk
          FROM lengths l GROUP BY l.tenant, l.t)
SELECT r.tenant, CAST(h.days AS INT) AS days,
       (SELECT count(*) FROM lengths a WHERE a.tenant = r.tenant) AS intervals,
       1 - coalesce(product(1 - returned / at_risk) FILTER (WHERE t <= h.days), 1) AS seen_again
FROM risks r, (SELECT unnest([30, 60, 90, 180, 365]) AS days) h
GROUP BY r.tenant, h.days
"""
