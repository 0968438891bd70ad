"""Reference SQL (DuckDB dialect) for changes in prescribing, written from their definitions."""

from rxlake.operators.curate_sql import CURATED_CTES, lenient_date_sql
from rxlake.operators.registry_sql import PHYSICIAN_GOLDEN_RECORD_SQL

_GOLDEN = PHYSICIAN_GOLDEN_RECORD_SQL.replace(CURATED_CTES, "")


def _top_class(first: str, last: str) -> str:
    volumes = (f"SELECT product_class, sum(volume) AS v FROM prescriptions p WHERE p.physician_id = g.physician_id "
               f"AND product_class IS NOT NULL AND rx_date BETWEEN DATE '{first}' AND DATE '{last}' GROUP BY 1")
    return (f"(SELECT min(product_class) FROM ({volumes}) a "
            f"WHERE a.v >= (SELECT max(v) FROM ({volumes}) b) * (1 - 1e-9))")


PANEL_CHANGES_SQL = CURATED_CTES + f""",
golden AS ({_GOLDEN}),
w AS (SELECT physician_id,
             coalesce(sum(volume) FILTER (rx_date BETWEEN DATE '2021-08-25' AND DATE '2022-08-24'), 0.0) AS vp,
             coalesce(sum(volume) FILTER (rx_date BETWEEN DATE '2022-08-25' AND DATE '2023-08-24'), 0.0) AS vc,
             count(*) FILTER (rx_date BETWEEN DATE '2021-08-25' AND DATE '2022-08-24') AS np,
             count(*) FILTER (rx_date BETWEEN DATE '2022-08-25' AND DATE '2023-08-24') AS nc,
             count(*) FILTER (rx_date < DATE '2021-08-25') AS ne
      FROM prescriptions GROUP BY 1)
SELECT g.physician_id, g.state, g.specialty,
       CASE WHEN nc = 0 THEN 'lost' WHEN np > 0 THEN 'kept' WHEN ne > 0 THEN 'returned' ELSE 'new' END AS status,
       vp AS volume_prior, vc AS volume_current,
       {_top_class("2021-08-25", "2022-08-24")} AS top_class_prior,
       {_top_class("2022-08-25", "2023-08-24")} AS top_class_current
FROM golden g JOIN w ON w.physician_id = g.physician_id
WHERE np + nc > 0
"""

VISIT_UPLIFT_SQL = CURATED_CTES + f""",
golden AS ({_GOLDEN}),
span AS (SELECT min(year * 12 + month) AS lo, max(year * 12 + month) AS hi FROM prescriptions),
f AS (SELECT v.physician_id, g.specialty, g.state, min(v.year * 12 + v.month) AS f
      FROM visits v JOIN golden g ON g.physician_id = v.physician_id
      GROUP BY ALL HAVING f - 6 >= (SELECT lo FROM span) AND f + 6 <= (SELECT hi FROM span)),
peers AS (SELECT physician_id, specialty, state FROM golden
          WHERE physician_id NOT IN (SELECT physician_id FROM visits WHERE physician_id IS NOT NULL)),
pairs AS (SELECT f.physician_id, f.specialty, f.f, q.physician_id AS peer
          FROM f JOIN peers q ON q.specialty = f.specialty AND q.state = f.state),
points AS (SELECT physician_id AS who, f FROM f UNION SELECT peer, f FROM pairs),
change AS (SELECT who, f, coalesce(sum(CASE WHEN year * 12 + month BETWEEN f + 1 AND f + 6 THEN volume
                                            WHEN year * 12 + month BETWEEN f - 6 AND f - 1 THEN -volume END), 0.0) AS c
           FROM points LEFT JOIN prescriptions p ON p.physician_id = who GROUP BY ALL),
each AS (SELECT pairs.physician_id, pairs.specialty, any_value(own.c) AS own, avg(other.c) AS peer
         FROM pairs JOIN change own ON own.who = pairs.physician_id AND own.f = pairs.f
                    JOIN change other ON other.who = pairs.peer AND other.f = pairs.f
         GROUP BY ALL)
SELECT specialty, count(*) AS physicians, avg(own) AS mean_change, avg(peer) AS mean_peer_change,
       avg(own) - avg(peer) AS uplift
FROM each GROUP BY specialty
"""

RX_RESTATEMENT_SQL = f"""
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS known_month FROM rx_deliveries),
known AS (
  SELECT m.known_month, d.volume, CAST(date_trunc('month', {lenient_date_sql("d.prescribed_at")}) AS DATE) AS rx_month
  FROM months m JOIN rx_deliveries d ON d.landed_at < m.known_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.known_month, d.line_id
                             ORDER BY d.landed_at DESC, d.volume DESC NULLS LAST, d.prescribed_at DESC NULLS LAST) = 1),
sums AS (SELECT rx_month, known_month, count(*) AS lines, sum(volume) AS volume
         FROM known WHERE volume > 0 AND rx_month IS NOT NULL GROUP BY ALL)
SELECT rx_month, known_month, lines, volume,
       volume / (SELECT volume FROM sums l WHERE l.rx_month = s.rx_month
                 AND l.known_month = (SELECT max(known_month) FROM months)) AS share_of_latest
FROM sums s
"""

CLASS_AFFINITY_SQL = CURATED_CTES + """,
held AS (SELECT DISTINCT physician_id, product_class AS c FROM prescriptions
         WHERE physician_id IS NOT NULL AND product_class IS NOT NULL
           AND rx_date BETWEEN DATE '2022-08-25' AND DATE '2023-08-24'),
total AS (SELECT count(DISTINCT physician_id) AS n FROM held),
single AS (SELECT c, count(*) / any_value(total.n) AS support FROM held, total GROUP BY c),
sets AS (
  SELECT [a.c, b.c] AS classes, count(*) AS physicians
  FROM held a JOIN held b ON a.physician_id = b.physician_id AND a.c < b.c GROUP BY ALL
  UNION ALL
  SELECT [a.c, b.c, d.c], count(*)
  FROM held a JOIN held b ON a.physician_id = b.physician_id AND a.c < b.c
              JOIN held d ON a.physician_id = d.physician_id AND b.c < d.c GROUP BY ALL)
SELECT classes, physicians, physicians / n AS support,
       physicians / n / list_product([(SELECT support FROM single WHERE c = classes[1]),
                                      (SELECT support FROM single WHERE c = classes[2]),
                                      coalesce((SELECT support FROM single WHERE c = classes[3]), 1)]) AS lift
FROM sets, total WHERE 100 * physicians >= 5 * n
"""
