"""The creature catalogue: landing, flattening and per-type reports.

Items come from a relational store with their forms as JSON text; types come
with their moves as JSON text; a document store holds revisions of the same
items with nested lists and records. The reports count rows after the forms
are expanded (one row per item and form) unless given the unexpanded items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions.columns import parse_records, weight_class

ITEM_COLUMNS = ["item_id", "item_name", "experience", "height", "weight", "item_type"]


def land_items(raw_items: DataFrame) -> DataFrame:
    """Items with the forms JSON text parsed into a list of {name, url} records."""
    return raw_items.select(*ITEM_COLUMNS, parse_records("forms").alias("forms"))


def land_item_types(raw_types: DataFrame) -> DataFrame:
    """Types with the moves JSON text parsed into a list of {name, url} records."""
    return raw_types.select("type_name", parse_records("moves").alias("moves"))


def item_forms(items: DataFrame) -> DataFrame:
    """One row per item and form; an item without forms keeps one row with NULL form fields."""
    return (items.select(*ITEM_COLUMNS, F.explode_outer("forms").alias("form"))
            .select("item_id", "item_name", "experience", "height", "weight",
                    F.col("form.name").alias("form_name"), F.col("form.url").alias("form_url"),
                    "item_type"))


def item_moves(items: DataFrame, item_types: DataFrame) -> DataFrame:
    """One row per item and move of its type; items of unknown types are dropped.

    The type table is a small dimension; the optimizer broadcasts it when its
    measured size allows, so items are not shuffled by type.
    """
    return (items.join(item_types, items["item_type"] == item_types["type_name"])
            .select("item_id", "item_name", "item_type", F.explode_outer("moves").alias("m"))
            .select("item_id", "item_name", "item_type", F.col("m.name").alias("move")))


def weight_class_counts(rows: DataFrame, threshold: int = 1000) -> DataFrame:
    """Rows with a name per weight class ('leve' below the threshold, else 'pesado')."""
    return (rows.groupBy(weight_class("weight", threshold).alias("weight_class"))
            .agg(F.count("item_name").alias("n")))


def moves_per_item(moves: DataFrame) -> DataFrame:
    """Distinct non-NULL moves per item name (items sharing a name are pooled)."""
    return moves.groupBy("item_name").agg(F.count_distinct("move").alias("n_moves"))


def moves_per_type(moves: DataFrame) -> DataFrame:
    """Distinct non-NULL moves per item type."""
    return moves.groupBy("item_type").agg(F.count_distinct("move").alias("n_moves"))


def type_profile(rows: DataFrame) -> DataFrame:
    """Per item type: truncated mean, minimum and maximum of weight and height, and a count."""
    return (rows.groupBy("item_type")
            .agg(F.avg("weight").cast("int").alias("avg_weight"),
                 F.min("weight").alias("min_weight"), F.max("weight").alias("max_weight"),
                 F.avg("height").cast("int").alias("avg_height"),
                 F.min("height").alias("min_height"), F.max("height").alias("max_height"),
                 F.count("item_id").alias("n_items"))
            .orderBy(F.col("n_items").desc(), F.col("item_type").asc_nulls_last()))


def current_documents(documents: DataFrame) -> DataFrame:
    """One document per item id: the latest ``updated_at`` wins, ties to the greatest ``doc_id``.

    A max over (updated_at, doc_id, document) is combined map-side, so merging
    batches in any order gives the same table.
    """
    cols = documents.columns
    latest = F.max(F.struct("updated_at", "doc_id", F.struct(*cols).alias("doc")))
    return (documents.where(F.col("item_id").isNotNull())
            .groupBy("item_id").agg(latest.alias("best"))
            .select(*[F.col(f"best.doc.{c}").alias(c) for c in cols]))


def document_forms(documents: DataFrame) -> DataFrame:
    """One row per document and form with its 1-based position; documents without forms kept."""
    return (documents.select("doc_id", "item_id", "name",
                             F.posexplode_outer("forms").alias("pos", "form"))
            .select("doc_id", "item_id", "name", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("form.name").alias("form_name"), F.col("form.url").alias("form_url")))


def document_type_counts(current: DataFrame) -> DataFrame:
    """Per type in the current documents: distinct items and mean hit points."""
    return (current.select("item_id", "stats", F.explode(F.array_distinct("types")).alias("type_name"))
            .where(F.col("type_name").isNotNull())
            .groupBy("type_name")
            .agg(F.count_distinct("item_id").alias("items"), F.avg("stats.hp").alias("avg_hp")))


def catalog_reconciliation(items: DataFrame, current: DataFrame) -> DataFrame:
    """Item by item: present on each side, and whether name, height and weight agree."""
    c = items.select("item_id", "item_name", F.col("height").alias("c_height"),
                     F.col("weight").alias("c_weight"), F.lit(1).alias("in_c"))
    d = current.select("item_id", "name", F.col("height").alias("d_height"),
                       F.col("weight").alias("d_weight"), F.lit(1).alias("in_d"))
    return c.join(d, "item_id", "full").select(
        "item_id",
        F.col("in_c").isNotNull().alias("in_catalog"),
        F.col("in_d").isNotNull().alias("in_documents"),
        (F.col("item_name") == F.col("name")).alias("name_match"),
        (F.col("c_height") == F.col("d_height")).alias("height_match"),
        (F.col("c_weight") == F.col("d_weight")).alias("weight_match"),
    )
