"""Reference SQL (DuckDB dialect) for the catalogue queries."""


def parse_records_sql(x: str) -> str:
    """DuckDB text parsing JSON into a list of {name, url}: arrays as they are, a lone object
    as a one-element list, anything else (NULL, empty, malformed, scalars) NULL."""
    rec = '{"name":"VARCHAR","url":"VARCHAR"}'
    return (f"(CASE WHEN {x} IS NULL OR NOT json_valid({x}) THEN NULL "
            f"WHEN json_type({x}::JSON) = 'ARRAY' THEN json_transform({x}, '[{rec}]') "
            f"WHEN json_type({x}::JSON) = 'OBJECT' THEN [json_transform({x}, '{rec}')] END)")


_ITEMS = f"""items AS (
  SELECT item_id, item_name, experience, height, weight, item_type, {parse_records_sql("forms")} AS forms
  FROM item_catalog)"""
_TYPES = f"""types AS (SELECT type_name, {parse_records_sql("moves")} AS moves FROM item_type_moves)"""
_FORMS = """forms AS (
  SELECT item_id, item_name, experience, height, weight, f.name AS form_name, f.url AS form_url, item_type
  FROM (SELECT *, unnest(forms) AS f FROM items WHERE len(forms) > 0)
  UNION ALL
  SELECT item_id, item_name, experience, height, weight, NULL, NULL, item_type
  FROM items WHERE forms IS NULL OR len(forms) = 0)"""
_MOVES = """moves AS (
  SELECT item_id, item_name, item_type, m.name AS move
  FROM (SELECT i.item_id, i.item_name, i.item_type, unnest(t.moves) AS m
        FROM items i JOIN types t ON i.item_type = t.type_name WHERE len(t.moves) > 0)
  UNION ALL
  SELECT i.item_id, i.item_name, i.item_type, NULL
  FROM items i JOIN types t ON i.item_type = t.type_name WHERE t.moves IS NULL OR len(t.moves) = 0)"""

_WITH = f"WITH {_ITEMS}, {_TYPES}, {_FORMS}, {_MOVES}\n"

INGEST_ITEMS_SQL = _WITH + "SELECT * FROM items"
INGEST_ITEM_TYPES_SQL = _WITH + "SELECT * FROM types"
LAND_ITEMS_TEXT_SQL = "SELECT * FROM item_catalog"
LAND_ITEM_DOCUMENTS_SQL = "SELECT * FROM item_documents"
ITEM_FORMS_SQL = _WITH + "SELECT * FROM forms"
ITEM_MOVES_SQL = _WITH + "SELECT * FROM moves"


def _weight_classes(rows: str) -> str:
    return _WITH + f"""SELECT CASE WHEN weight < 1000 THEN 'leve' ELSE 'pesado' END AS weight_class,
       count(item_name) AS n FROM {rows} GROUP BY 1"""


def _profile(rows: str) -> str:
    return _WITH + f"""SELECT item_type, CAST(trunc(avg(weight)) AS INT) AS avg_weight, min(weight) AS min_weight,
       max(weight) AS max_weight, CAST(trunc(avg(height)) AS INT) AS avg_height, min(height) AS min_height,
       max(height) AS max_height, count(item_id) AS n_items
FROM {rows} GROUP BY item_type"""


WEIGHT_CLASS_COUNTS_SQL = _weight_classes("forms")
WEIGHT_CLASS_COUNTS_PER_ITEM_SQL = _weight_classes("items")
TYPE_PROFILE_SQL = _profile("forms")
TYPE_PROFILE_PER_ITEM_SQL = _profile("items")
MOVES_PER_ITEM_SQL = _WITH + "SELECT item_name, count(DISTINCT move) AS n_moves FROM moves GROUP BY item_name"
MOVES_PER_TYPE_SQL = _WITH + "SELECT item_type, count(DISTINCT move) AS n_moves FROM moves GROUP BY item_type"

_CURRENT = """current_docs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC NULLS LAST, doc_id DESC) AS rn
    FROM item_documents WHERE item_id IS NOT NULL)
  WHERE rn = 1)"""

ITEM_DOCUMENTS_CURRENT_SQL = f"WITH {_CURRENT} SELECT * FROM current_docs"

DOCUMENT_FORMS_SQL = """
SELECT doc_id, item_id, name, CAST(position AS INT) AS position, f.name AS form_name, f.url AS form_url
FROM (SELECT doc_id, item_id, name, unnest(range(1, len(forms) + 1)) AS position, unnest(forms) AS f
      FROM item_documents WHERE len(forms) > 0)
UNION ALL
SELECT doc_id, item_id, name, NULL, NULL, NULL FROM item_documents WHERE forms IS NULL OR len(forms) = 0
"""

DOCUMENT_TYPE_COUNTS_SQL = f"""WITH {_CURRENT},
t AS (SELECT DISTINCT doc_id, item_id, stats, unnest(types) AS type_name FROM current_docs)
SELECT type_name, count(DISTINCT item_id) AS items, avg(stats.hp) AS avg_hp
FROM t WHERE type_name IS NOT NULL GROUP BY type_name
"""

CATALOG_RECONCILIATION_SQL = f"""WITH {_CURRENT}
SELECT coalesce(c.item_id, d.item_id) AS item_id, c.item_id IS NOT NULL AS in_catalog,
       d.item_id IS NOT NULL AS in_documents, c.item_name = d.name AS name_match,
       c.height = d.height AS height_match, c.weight = d.weight AS weight_match
FROM item_catalog c FULL JOIN current_docs d ON c.item_id = d.item_id
"""
