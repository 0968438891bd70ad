"""Daily curation of the raw registry, visits and prescriptions.

The three transforms are narrow (filter and project only), so they run as one
scan stage each, with their filters pushed into the Parquet reader. The
quarantine transforms keep the rows curation drops, each with one reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions.columns import full_address, lenient_date, physician_key

REGISTRY_COLUMNS = [
    "physician_id", "reg_no", "reg_state", "name", "sex", "specialty", "specialty_2",
    "workplace", "address", "street_no", "address_extra", "postal_code", "district",
    "city", "state", "prof_id", "specialty_desc", "registered_on", "category_code",
    "category", "tenant",
]
VISIT_COLUMNS = [
    "physician_id", "reg_no", "reg_state", "visit_date", "visit_id", "prof_id",
    "recorded_on", "visit_type", "tenant", "year", "month",
]
PRESCRIPTION_COLUMNS = ["rx_date", "physician_id", "product_class", "volume", "year", "month"]
RAW_VISIT_COLUMNS = [
    "reg_no", "reg_state", "visited_at", "effective", "visit_id", "prof_id",
    "recorded_on", "visit_type", "tenant",
]
RAW_PRESCRIPTION_COLUMNS = ["prescribed_at", "physician_id", "product_class", "volume"]

# The visit flag that marks a visit as having happened; compared exactly.
EFFECTIVE_FLAG = "S"


def curate_registry(raw: DataFrame, trim_address: bool = False) -> DataFrame:
    """Add the physician key and full address and keep the 21 registry columns.

    Nothing is filtered or de-duplicated: repeated rows stay repeated.
    """
    return raw.select(
        physician_key("reg_no", "reg_state").alias("physician_id"),
        "reg_no", "reg_state", "name", "sex", "specialty", "specialty_2", "workplace",
        full_address("street_type", "street", trim=trim_address).alias("address"),
        "street_no", "address_extra", "postal_code", "district", "city", "state",
        "prof_id", "specialty_desc", "registered_on", "category_code", "category", "tenant",
    )


def _period(text: str) -> list:
    whole = lenient_date(text)
    return [F.year(whole).alias("year"), F.month(whole).alias("month")]


def curate_visits(raw: DataFrame) -> DataFrame:
    """Keep effective visits and add the key, the visit date, year and month.

    The date comes from the first ten characters, year and month from the
    whole text, so ``2023-01-31junk`` has a date but no period.
    """
    return (
        raw.where(F.col("effective") == EFFECTIVE_FLAG)
        .select(
            physician_key("reg_no", "reg_state").alias("physician_id"),
            "reg_no", "reg_state",
            lenient_date(F.substring("visited_at", 1, 10)).alias("visit_date"),
            "visit_id", "prof_id", "recorded_on", "visit_type", "tenant",
            *_period("visited_at"),
        )
    )


def curate_prescriptions(raw: DataFrame) -> DataFrame:
    """Keep positive volumes and add the prescription date, year and month."""
    return (
        raw.where(F.col("volume") > 0)
        .select(
            lenient_date(F.substring("prescribed_at", 1, 10)).alias("rx_date"),
            "physician_id", "product_class", "volume",
            *_period("prescribed_at"),
        )
    )


def quarantine_visits(raw: DataFrame) -> DataFrame:
    """Raw visit rows that curation drops or cannot place in a period, with the first reason."""
    key = physician_key("reg_no", "reg_state")
    reason = (
        F.when(F.col("effective").isNull() | (F.col("effective") != EFFECTIVE_FLAG), "not_effective")
        .when(key.isNull(), "no_key")
        .when(lenient_date(F.substring("visited_at", 1, 10)).isNull(), "bad_date")
        .when(lenient_date("visited_at").isNull(), "no_period")
    )
    return (
        raw.select(*RAW_VISIT_COLUMNS, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def quarantine_prescriptions(raw: DataFrame) -> DataFrame:
    """Raw prescription rows that curation drops or cannot place in a period, with the first reason."""
    reason = (
        F.when(F.col("volume").isNull() | (F.col("volume") <= 0), "non_positive_volume")
        .when(F.col("physician_id").isNull(), "no_key")
        .when(lenient_date(F.substring("prescribed_at", 1, 10)).isNull(), "bad_date")
        .when(lenient_date("prescribed_at").isNull(), "no_period")
    )
    return (
        raw.select(*RAW_PRESCRIPTION_COLUMNS, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
