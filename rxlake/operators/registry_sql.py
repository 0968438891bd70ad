"""Reference SQL (DuckDB dialect) for the registry quality queries."""

from rxlake.operators.curate_sql import CURATED_CTES, lenient_date_sql, strict_date_sql

_COLS = ("physician_id, reg_no, reg_state, name, sex, specialty, specialty_2, workplace, address, "
         "street_no, address_extra, postal_code, district, city, state, prof_id, specialty_desc, "
         "registered_on, category_code, category, tenant")

# Remaining ties between different records go to the greatest record, column by column.
_TIE_BREAK = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in _COLS.split(","))

PHYSICIAN_GOLDEN_RECORD_SQL = CURATED_CTES + f"""
SELECT {_COLS}, records FROM (
  SELECT *, count(*) OVER (PARTITION BY physician_id) AS records,
         row_number() OVER (PARTITION BY physician_id
                            ORDER BY {strict_date_sql("registered_on")} DESC NULLS LAST, prof_id ASC,
                                     {_TIE_BREAK}) AS rn
  FROM registry WHERE physician_id IS NOT NULL)
WHERE rn = 1
"""

REGISTRY_DUPLICATES_SQL = CURATED_CTES + """
SELECT physician_id, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM registry r2 WHERE r2.physician_id = r.physician_id)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM registry r2 WHERE r2.physician_id = r.physician_id)) AS exact_repeats,
       count(DISTINCT tenant) AS tenants, count(DISTINCT specialty) AS specialties
FROM registry r WHERE physician_id IS NOT NULL
GROUP BY physician_id HAVING count(*) >= 2
"""

REGISTRY_COMPLETENESS_BY_TENANT_SQL = " UNION ALL ".join(
    f"SELECT tenant, '{c}' AS column_name, count(*) AS row_count, count({c}) AS present, "
    f"CAST(count({c}) AS DOUBLE) / count(*) AS fraction FROM physician_registry GROUP BY tenant"
    for c in ["name", "specialty", "street", "street_no", "district", "city", "state", "postal_code",
              "registered_on"])

TENANT_OVERLAP_SQL = CURATED_CTES + """,
t AS (SELECT DISTINCT tenant, physician_id FROM registry WHERE tenant IS NOT NULL AND physician_id IS NOT NULL)
SELECT a.tenant AS tenant_a, b.tenant AS tenant_b, count(*) AS shared
FROM t a JOIN t b ON a.physician_id = b.physician_id AND a.tenant < b.tenant
GROUP BY ALL
"""


def _conflict(field: str) -> str:
    rows = "FROM held {0} WHERE {0}.tenant = p.{1} AND {0}.physician_id = p.physician_id AND {0}.{2} IS NOT NULL"
    a, b = rows.format("x", "tenant_a", field), rows.format("y", "tenant_b", field)
    return (f"count(*) FILTER (EXISTS (SELECT 1 {a}) AND EXISTS (SELECT 1 {b}) "
            f"AND NOT EXISTS (SELECT x.{field} {a} INTERSECT SELECT y.{field} {b})) AS {field}_conflicts")


TENANT_CONFLICTS_SQL = CURATED_CTES + f""",
held AS (SELECT DISTINCT physician_id, tenant, specialty, state, category,
                {lenient_date_sql("substr(registered_on, 1, 10)")} AS registered
         FROM registry WHERE physician_id IS NOT NULL AND tenant IS NOT NULL),
p AS (SELECT DISTINCT a.physician_id, a.tenant AS tenant_a, b.tenant AS tenant_b
      FROM held a JOIN held b ON a.physician_id = b.physician_id AND a.tenant < b.tenant)
SELECT tenant_a, tenant_b, count(*) AS shared, {", ".join(map(_conflict, ("specialty", "state", "category", "registered")))}
FROM p GROUP BY ALL
"""

PHYSICIAN_CROSSWALK_SQL = CURATED_CTES + r""",
keys AS (SELECT physician_id, sum(a) AS registry_rows, sum(b) AS visit_rows, sum(c) AS rx_rows,
                regexp_replace(upper(regexp_replace(physician_id, '\s+', '', 'g')), '^0+', '') AS spelling
         FROM (SELECT physician_id, 1 AS a, 0 AS b, 0 AS c FROM registry
               UNION ALL SELECT physician_id, 0, 1, 0 FROM visits
               UNION ALL SELECT physician_id, 0, 0, 1 FROM prescriptions)
         WHERE physician_id IS NOT NULL GROUP BY physician_id)
SELECT physician_id,
       (SELECT o.physician_id FROM keys o WHERE o.spelling = k.spelling AND o.registry_rows > 0
        ORDER BY o.registry_rows DESC, o.physician_id LIMIT 1) AS canonical_id,
       CAST(registry_rows AS BIGINT) AS registry_rows, CAST(visit_rows AS BIGINT) AS visit_rows,
       CAST(rx_rows AS BIGINT) AS rx_rows
FROM keys k
"""
