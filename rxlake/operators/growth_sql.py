"""Reference SQL (DuckDB dialect) for the share reports.

The default reports are written as the direct three-way join, so comparing
them with :func:`rxlake.operators.growth.yoy_share` also checks that
pre-aggregating each fact table gives the same rows.
"""

from rxlake.operators.curate_sql import CURATED_CTES


def _default(dim: str) -> str:
    def year_groups(y: int) -> str:
        return f"""
        SELECT r.{dim} AS dim, p.month AS month, count(DISTINCT r.physician_id) AS physicians,
               count(v.visit_id) AS visits, sum(p.volume) AS volume
        FROM registry r
        JOIN visits v ON r.physician_id = v.physician_id AND v.year IS NOT NULL AND v.month IS NOT NULL
        JOIN prescriptions p ON v.physician_id = p.physician_id
        WHERE p.year = {y}
        GROUP BY r.{dim}, p.month"""

    return CURATED_CTES + f""",
cur AS ({year_groups(2023)}),
prior AS ({year_groups(2022)}),
j AS (
  SELECT c.dim AS dimension, c.month AS month,
         c.physicians AS pc, c.visits AS vc, c.volume AS volc,
         p.physicians AS pp, p.visits AS vp, p.volume AS volp
  FROM cur c FULL JOIN prior p ON c.dim = p.dim AND c.month = p.month),
t AS (
  SELECT *, sum(volc) OVER (PARTITION BY month) AS tc, sum(volp) OVER (PARTITION BY month) AS tp FROM j)
SELECT dimension, CAST(month AS INT) AS month,
       CAST(pc AS BIGINT) AS physicians_cur, CAST(vc AS BIGINT) AS visits_cur, volc AS volume_cur,
       round(volc / pc) AS per_capita_cur, round(volc / NULLIF(tc, 0) * 100) AS share_cur,
       CAST(pp AS BIGINT) AS physicians_prior, CAST(vp AS BIGINT) AS visits_prior, volp AS volume_prior,
       round(volp / pp) AS per_capita_prior, round(volp / NULLIF(tp, 0) * 100) AS share_prior,
       round(volc / NULLIF(tc, 0) * 100) - round(volp / NULLIF(tp, 0) * 100) AS share_growth
FROM t
"""


def _aligned(dim: str, corrected: bool) -> str:
    groups = f"""
groups AS (
  SELECT pr.dim, f.year, f.month, count(*) AS physicians, sum(f.vi) AS visits, sum(f.s) AS volume
  FROM (SELECT DISTINCT physician_id, {dim} AS dim FROM registry WHERE physician_id IS NOT NULL) pr
  JOIN (
    SELECT v.physician_id, v.year, v.month, v.vi, p.s
    FROM (SELECT physician_id, year, month, count(visit_id) AS vi FROM visits
          WHERE physician_id IS NOT NULL AND year IN (2022, 2023) GROUP BY ALL) v
    JOIN (SELECT physician_id, year, month, sum(volume) AS s FROM prescriptions
          WHERE physician_id IS NOT NULL AND year IN (2022, 2023) GROUP BY ALL) p
      ON v.physician_id = p.physician_id AND v.year = p.year AND v.month = p.month) f
    ON pr.physician_id = f.physician_id
  GROUP BY ALL)"""
    if corrected:
        join = """
j AS (
  SELECT coalesce(c.dim, p.dim) AS dimension, coalesce(c.month, p.month) AS month,
         c.physicians AS pc, c.visits AS vc, c.volume AS volc,
         p.physicians AS pp, p.visits AS vp, p.volume AS volp,
         sum(c.volume) OVER (PARTITION BY c.month) AS tc, sum(p.volume) OVER (PARTITION BY p.month) AS tp
  FROM (SELECT * FROM groups WHERE year = 2023) c
  FULL JOIN (SELECT * FROM groups WHERE year = 2022) p
    ON c.dim IS NOT DISTINCT FROM p.dim AND c.month = p.month),
t AS (SELECT * FROM j)"""
        rnd = ""
    else:
        join = """
j AS (
  SELECT c.dim AS dimension, c.month AS month,
         c.physicians AS pc, c.visits AS vc, c.volume AS volc,
         p.physicians AS pp, p.visits AS vp, p.volume AS volp
  FROM (SELECT * FROM groups WHERE year = 2023) c
  FULL JOIN (SELECT * FROM groups WHERE year = 2022) p ON c.dim = p.dim AND c.month = p.month),
t AS (
  SELECT *, sum(volc) OVER (PARTITION BY month) AS tc, sum(volp) OVER (PARTITION BY month) AS tp FROM j)"""
        rnd = "round"
    return CURATED_CTES + "," + groups + "," + join + f"""
SELECT dimension, CAST(month AS INT) AS month,
       CAST(pc AS BIGINT) AS physicians_cur, CAST(vc AS BIGINT) AS visits_cur, volc AS volume_cur,
       {rnd}(volc / pc) AS per_capita_cur, {rnd}(volc / NULLIF(tc, 0) * 100) AS share_cur,
       CAST(pp AS BIGINT) AS physicians_prior, CAST(vp AS BIGINT) AS visits_prior, volp AS volume_prior,
       {rnd}(volp / pp) AS per_capita_prior, {rnd}(volp / NULLIF(tp, 0) * 100) AS share_prior,
       {rnd}(volc / NULLIF(tc, 0) * 100) - {rnd}(volp / NULLIF(tp, 0) * 100) AS share_growth
FROM t
"""


YOY_BY_SPECIALTY_SQL = _default("specialty")
YOY_BY_STATE_SQL = _default("state")
YOY_BY_SPECIALTY_ALIGNED_SQL = _aligned("specialty", corrected=False)
YOY_BY_STATE_ALIGNED_SQL = _aligned("state", corrected=False)
YOY_BY_SPECIALTY_CORRECTED_SQL = _aligned("specialty", corrected=True)
YOY_BY_STATE_CORRECTED_SQL = _aligned("state", corrected=True)
