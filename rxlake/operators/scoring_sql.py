"""Reference SQL (DuckDB dialect) for the physician score.

The default score is written as the direct three-way join grouped by all 21
registry columns, and the recency scores are attached by the key self-join,
so it also checks the per-physician pre-aggregation of the Spark transform.
"""

from rxlake.operators.curate_sql import CURATED_CTES, strict_date_sql

_REG = ("physician_id, reg_no, reg_state, name, sex, specialty, specialty_2, workplace, address, "
        "street_no, address_extra, postal_code, district, city, state, prof_id, specialty_desc, "
        "registered_on, category_code, category, tenant")
_REG_S = ", ".join(f"s.{c.strip()}" for c in _REG.split(","))
_AS_OF = "DATE '2023-08-24'"

_DIRECT_BASE = f"""
base AS (
  SELECT {", ".join(f"r.{c.strip()}" for c in _REG.split(","))},
         max(v.visit_date) AS last_visit_date, max(p.rx_date) AS last_rx_date
  FROM registry r
  JOIN visits v ON r.physician_id = v.physician_id AND v.year IS NOT NULL AND v.month IS NOT NULL
  JOIN prescriptions p ON v.physician_id = p.physician_id
  GROUP BY ALL)"""

_ALL_BASE = f"""
lv AS (SELECT physician_id, max(visit_date) AS d FROM visits
       WHERE physician_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY 1),
lr AS (SELECT physician_id, max(rx_date) AS d FROM prescriptions WHERE physician_id IS NOT NULL GROUP BY 1),
base AS (
  SELECT {", ".join(f"r.{c.strip()}" for c in _REG.split(","))}, lv.d AS last_visit_date, lr.d AS last_rx_date
  FROM (SELECT DISTINCT * FROM registry) r
  LEFT JOIN lv ON r.physician_id = lv.physician_id
  LEFT JOIN lr ON r.physician_id = lr.physician_id)"""


def _score_sql(corrected: bool, self_join: bool) -> str:
    fmt_col = "reg_no" if corrected else "physician_id"

    def rec(age: str, m: str, w: int) -> str:
        share = f"(CAST({age} AS DOUBLE) / NULLIF({m}, 0))"
        if corrected:
            return f"coalesce((1.0 - {share}) * {w}, 0.0)"
        return f"{share} * {w}"

    new_today = "CAST(registered_on = '2023-08-24' AS INT)"
    if corrected:
        new_today = f"coalesce({new_today}, 0)"
    rxw, regw, vw = (1, 1, 1) if corrected else (5, 3, 3)
    joined = (f"SELECT {_REG_S}, s.last_visit_date, s.last_rx_date, s.identity_score, s.id_format_score, "
              "s.address_score, o.rx_recency_score, o.registry_recency_score, o.visit_recency_score, "
              "s.new_today_score FROM sc s LEFT JOIN sc o ON s.physician_id = o.physician_id"
              if self_join else "SELECT * FROM sc")
    return CURATED_CTES + "," + (_ALL_BASE if corrected else _DIRECT_BASE) + f""",
aged AS (
  SELECT *, date_diff('day', last_rx_date, {_AS_OF}) AS rx_age,
         date_diff('day', {strict_date_sql("registered_on")}, {_AS_OF}) AS registry_age,
         date_diff('day', last_visit_date, {_AS_OF}) AS visit_age
  FROM base),
mx AS (SELECT max(rx_age) AS m1, max(registry_age) AS m2, max(visit_age) AS m3 FROM aged),
sc AS (
  SELECT {_REG}, last_visit_date, last_rx_date,
         CAST((physician_id IS NOT NULL)::INT + (name IS NOT NULL)::INT + (specialty IS NOT NULL)::INT AS INT) AS identity_score,
         CASE WHEN regexp_full_match({fmt_col}, '[0-9]{{7}}') THEN 1 ELSE 0 END AS id_format_score,
         CAST((address IS NOT NULL)::INT + (street_no IS NOT NULL)::INT + (district IS NOT NULL)::INT
              + (city IS NOT NULL)::INT + (state IS NOT NULL)::INT + (postal_code IS NOT NULL)::INT AS INT) AS address_score,
         {rec("rx_age", "m1", 5)} AS rx_recency_score,
         {rec("registry_age", "m2", 3)} AS registry_recency_score,
         {rec("visit_age", "m3", 3)} AS visit_recency_score,
         {new_today} AS new_today_score
  FROM aged, mx),
q AS ({joined})
SELECT *, CAST(10 * identity_score + 5 * id_format_score + 2 * new_today_score + 5 * address_score
               + {rxw} * rx_recency_score + {regw} * registry_recency_score + {vw} * visit_recency_score AS DOUBLE) AS total_score
FROM q
"""


PHYSICIAN_SCORE_SQL = _score_sql(corrected=False, self_join=True)
PHYSICIAN_SCORE_PER_RECORD_SQL = _score_sql(corrected=False, self_join=False)
PHYSICIAN_SCORE_CORRECTED_SQL = _score_sql(corrected=True, self_join=False)

SCORE_PREVIEW_TOP12_SQL = f"""
WITH scores AS ({PHYSICIAN_SCORE_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_score DESC NULLS LAST, physician_id ASC NULLS LAST,
                                  tenant ASC NULLS LAST) AS INT) AS rank,
       physician_id, tenant, total_score
FROM scores
ORDER BY rank
LIMIT 12
"""
