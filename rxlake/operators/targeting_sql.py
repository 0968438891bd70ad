"""Reference SQL (DuckDB dialect) for the targeting queries."""

from rxlake.operators.curate_sql import CURATED_CTES
from rxlake.operators.registry_sql import PHYSICIAN_GOLDEN_RECORD_SQL

_UNVISITED = """
unvisited AS (
  SELECT k.physician_id,
         count(p.physician_id) AS rx_rows_12m, coalesce(sum(p.volume), 0.0) AS volume_12m
  FROM (SELECT DISTINCT physician_id FROM registry WHERE physician_id IS NOT NULL) k
  LEFT JOIN prescriptions p ON p.physician_id = k.physician_id
       AND p.rx_date BETWEEN DATE '2022-08-25' AND DATE '2023-08-24'
  WHERE k.physician_id NOT IN (SELECT physician_id FROM visits WHERE physician_id IS NOT NULL)
  GROUP BY k.physician_id)"""

_GOLDEN = PHYSICIAN_GOLDEN_RECORD_SQL.replace(CURATED_CTES, "")

UNVISITED_PHYSICIANS_SQL = CURATED_CTES + "," + _UNVISITED + """
SELECT physician_id, CAST(rx_rows_12m AS BIGINT) AS rx_rows_12m, CAST(volume_12m AS DOUBLE) AS volume_12m
FROM unvisited
"""

VISIT_RECOMMENDATIONS_SQL = CURATED_CTES + "," + _UNVISITED + f""",
golden AS ({_GOLDEN})
SELECT state, CAST(rank AS INT) AS rank, physician_id, volume_12m FROM (
  SELECT g.state, u.physician_id, u.volume_12m,
         row_number() OVER (PARTITION BY g.state ORDER BY u.volume_12m DESC, u.physician_id) AS rank
  FROM unvisited u JOIN golden g ON u.physician_id = g.physician_id
  WHERE u.volume_12m > 0)
WHERE rank <= 20
"""

PRESCRIBER_DECILES_SQL = CURATED_CTES + f""",
golden AS ({_GOLDEN}),
v AS (SELECT physician_id, sum(volume) AS volume_2023 FROM prescriptions
      WHERE year = 2023 AND physician_id IS NOT NULL GROUP BY 1),
m AS (SELECT g.physician_id, g.specialty, v.volume_2023,
             row_number() OVER (PARTITION BY g.specialty ORDER BY v.volume_2023 DESC, g.physician_id) AS r,
             count(*) OVER (PARTITION BY g.specialty) AS n
      FROM golden g JOIN v ON g.physician_id = v.physician_id WHERE v.volume_2023 > 0)
SELECT physician_id, specialty, volume_2023, CAST(ceil(10.0 * r / n) AS INT) AS decile FROM m
"""

SIMILAR_PHYSICIANS_SQL = CURATED_CTES + "," + _UNVISITED + f""",
golden AS ({_GOLDEN}),
prof AS (SELECT physician_id, product_class, sum(volume) AS v FROM prescriptions
         WHERE rx_date BETWEEN DATE '2022-08-25' AND DATE '2023-08-24'
           AND physician_id IS NOT NULL AND product_class IS NOT NULL GROUP BY ALL HAVING sum(volume) <> 0),
norms AS (SELECT physician_id, sqrt(sum(v * v)) AS nrm FROM prof GROUP BY 1),
src AS (SELECT DISTINCT g.physician_id, g.state FROM golden g
        JOIN visits vi ON vi.physician_id = g.physician_id
        JOIN norms n ON n.physician_id = g.physician_id WHERE g.state IS NOT NULL),
cand AS (SELECT g.physician_id, g.state FROM golden g
         JOIN unvisited u ON u.physician_id = g.physician_id
         JOIN norms n ON n.physician_id = g.physician_id WHERE g.state IS NOT NULL),
sims AS (
  SELECT s.physician_id, c.physician_id AS candidate_id,
         sum(a.v * b.v) / (max(na.nrm) * max(nb.nrm)) AS similarity
  FROM src s JOIN cand c ON s.state = c.state
  JOIN prof a ON a.physician_id = s.physician_id
  JOIN prof b ON b.physician_id = c.physician_id AND a.product_class = b.product_class
  JOIN norms na ON na.physician_id = s.physician_id
  JOIN norms nb ON nb.physician_id = c.physician_id
  GROUP BY ALL)
SELECT physician_id, CAST(rank AS INT) AS rank, candidate_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY physician_id
                               ORDER BY round(similarity, 9) DESC, candidate_id) AS rank
  FROM sims WHERE similarity > 0)
WHERE rank <= 5
"""

PANEL_RENEWAL_SQL = CURATED_CTES + f""",
golden AS ({_GOLDEN}),
people AS (SELECT physician_id, state, coalesce((SELECT sum(volume) FROM prescriptions p
                    WHERE p.physician_id = g.physician_id
                      AND rx_date BETWEEN DATE '2022-08-25' AND DATE '2023-08-24'), 0.0) AS volume_12m
           FROM golden g WHERE state IS NOT NULL),
members AS (SELECT DISTINCT tenant, physician_id FROM registry WHERE physician_id IS NOT NULL),
panels AS (SELECT tenant, state, count(*) AS places FROM members JOIN people USING (physician_id) GROUP BY ALL),
pool AS (SELECT n.tenant, n.state, n.places, p.physician_id, p.volume_12m, m.tenant IS NOT NULL AS present
         FROM panels n JOIN people p ON p.state = n.state
         LEFT JOIN members m ON m.tenant = n.tenant AND m.physician_id = p.physician_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tenant, state
                     ORDER BY round(volume_12m, 6) DESC, present DESC, physician_id) <= places AS chosen FROM pool)
SELECT tenant, state, physician_id,
       CASE WHEN chosen AND present THEN 'keep' WHEN chosen THEN 'add' ELSE 'drop' END AS action, volume_12m
FROM ranked WHERE chosen OR present
"""
