"""Reference SQL (DuckDB dialect) for the curated tables, used to test curation.

The raw tables are views named as the source delivers them. ``CURATED_CTES``
is a ``WITH`` list defining ``registry``, ``visits`` and ``prescriptions``
exactly as the curation transforms do, for other reference queries to build on.
"""


def lenient_date_sql(x: str) -> str:
    """DuckDB text for a standard SQL text-to-date cast: yyyy[-M[-d[( |T)...]]], else NULL."""
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '(?s)[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T].*)?)?)?') "
        f"THEN try_cast(printf('%s-%02d-%02d', regexp_extract({t}, '^([0-9]{{4}})', 1), "
        f"coalesce(try_cast(nullif(regexp_extract({t}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), '') AS INT), 1), "
        f"coalesce(try_cast(nullif(regexp_extract({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), '') AS INT), 1)"
        f") AS DATE) END)"
    )


def strict_date_sql(x: str) -> str:
    """DuckDB text for an exact yyyy-MM-dd parse, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({x} AS DATE) END)"


CURATED_REGISTRY_SELECT = """
SELECT reg_no || reg_state AS physician_id, reg_no, reg_state, name, sex, specialty, specialty_2,
       workplace, coalesce(street_type, ' ') || ' ' || street AS address, street_no, address_extra,
       postal_code, district, city, state, prof_id, specialty_desc, registered_on, category_code,
       category, tenant
FROM physician_registry
"""

CURATED_VISITS_SELECT = f"""
SELECT reg_no || reg_state AS physician_id, reg_no, reg_state,
       {lenient_date_sql("substr(visited_at, 1, 10)")} AS visit_date,
       visit_id, prof_id, recorded_on, visit_type, tenant,
       CAST(year({lenient_date_sql("visited_at")}) AS INT) AS year,
       CAST(month({lenient_date_sql("visited_at")}) AS INT) AS month
FROM field_visits
WHERE effective = 'S'
"""

CURATED_PRESCRIPTIONS_SELECT = f"""
SELECT {lenient_date_sql("substr(prescribed_at, 1, 10)")} AS rx_date, physician_id, product_class,
       volume,
       CAST(year({lenient_date_sql("prescribed_at")}) AS INT) AS year,
       CAST(month({lenient_date_sql("prescribed_at")}) AS INT) AS month
FROM rx_records
WHERE volume > 0
"""

CURATED_CTES = f"""
WITH registry AS ({CURATED_REGISTRY_SELECT}),
visits AS ({CURATED_VISITS_SELECT}),
prescriptions AS ({CURATED_PRESCRIPTIONS_SELECT})
"""

CURATE_REGISTRY_SQL = CURATED_REGISTRY_SELECT
CURATE_VISITS_SQL = CURATED_VISITS_SELECT
CURATE_PRESCRIPTIONS_SQL = CURATED_PRESCRIPTIONS_SELECT

QUARANTINE_VISITS_SQL = f"""
SELECT * FROM (
  SELECT reg_no, reg_state, visited_at, effective, visit_id, prof_id, recorded_on, visit_type, tenant,
         CASE WHEN effective IS NULL OR effective <> 'S' THEN 'not_effective'
              WHEN reg_no || reg_state IS NULL THEN 'no_key'
              WHEN {lenient_date_sql("substr(visited_at, 1, 10)")} IS NULL THEN 'bad_date'
              WHEN {lenient_date_sql("visited_at")} IS NULL THEN 'no_period' END AS reason
  FROM field_visits) q
WHERE reason IS NOT NULL
"""

QUARANTINE_PRESCRIPTIONS_SQL = f"""
SELECT * FROM (
  SELECT prescribed_at, physician_id, product_class, volume,
         CASE WHEN volume IS NULL OR volume <= 0 THEN 'non_positive_volume'
              WHEN physician_id IS NULL THEN 'no_key'
              WHEN {lenient_date_sql("substr(prescribed_at, 1, 10)")} IS NULL THEN 'bad_date'
              WHEN {lenient_date_sql("prescribed_at")} IS NULL THEN 'no_period' END AS reason
  FROM rx_records) q
WHERE reason IS NOT NULL
"""
