"""Physician score: weighted record completeness plus activity recency.

Base rows are the distinct curated registry records (all 21 columns) of
physicians with at least one visit that has a period and at least one
prescription, with the latest visit and prescription dates. Each record gets
three quality scores (identity fields, key format, address fields), three
recency scores (days since the latest prescription, the registration and the
latest visit, over the largest such age) and a registered-today flag.

The default keeps the historical definition: an older date scores higher, the
recency weights are applied twice, NULLs propagate into the total, and the
recency scores are attached through a join on the physician key, so a
physician with k records yields k * k rows mixing each other's recency.
``ScoreOptions`` switches each behaviour off.

Scale: each fact table is reduced to one latest date per physician before the
join (a maximum ignores repetition), the three maxima come from one global
aggregate used as a scalar subquery, and nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.columns import presence_count, ratio, strict_date
from rxlake.operators.curate import REGISTRY_COLUMNS

SCORE_COLUMNS = REGISTRY_COLUMNS + [
    "last_visit_date", "last_rx_date", "identity_score", "id_format_score", "address_score",
    "rx_recency_score", "registry_recency_score", "visit_recency_score", "new_today_score",
    "total_score",
]

# A physician key in the common national format: exactly seven ASCII digits.
SEVEN_DIGITS = r"^[0-9]{7}\z"


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the score's terms; the address term shares the format weight."""

    identity: int = 10
    id_format: int = 5
    new_today: int = 2
    rx_recency: int = 5
    registry_recency: int = 3
    visit_recency: int = 3


@dataclass(frozen=True)
class ScoreOptions:
    """Corrections to the historical score; all off by default.

    include_inactive: score every registry record, visited or not.
    recent_is_better: recency is ``1 - age / max`` instead of ``age / max``.
    weight_once: apply each recency weight once instead of twice.
    missing_as_zero: a missing date, flag or zero maximum counts 0 instead of NULL.
    one_row_per_record: each record keeps its own recency, no key self-join.
    format_column: column tested for the seven-digit format.
    """

    include_inactive: bool = False
    recent_is_better: bool = False
    weight_once: bool = False
    missing_as_zero: bool = False
    one_row_per_record: bool = False
    format_column: str = "physician_id"


CORRECTED = ScoreOptions(include_inactive=True, recent_is_better=True, weight_once=True,
                         missing_as_zero=True, one_row_per_record=True, format_column="reg_no")


def score_base(registry: DataFrame, visits: DataFrame, prescriptions: DataFrame,
               include_inactive: bool = False) -> DataFrame:
    """Distinct registry records with the physician's latest visit and prescription dates."""
    last_visit = (
        visits.where(F.col("physician_id").isNotNull() & F.col("year").isNotNull()
                     & F.col("month").isNotNull())
        .groupBy("physician_id").agg(F.max("visit_date").alias("last_visit_date"))
    )
    last_rx = (
        prescriptions.where(F.col("physician_id").isNotNull())
        .groupBy("physician_id").agg(F.max("rx_date").alias("last_rx_date"))
    )
    how = "left" if include_inactive else "inner"
    records = registry.select(*REGISTRY_COLUMNS).distinct()
    return records.join(last_visit, "physician_id", how).join(last_rx, "physician_id", how)


def physician_score(registry: DataFrame, visits: DataFrame, prescriptions: DataFrame,
                    as_of: str = "2023-08-24", weights: ScoreWeights = ScoreWeights(),
                    options: ScoreOptions = ScoreOptions()) -> DataFrame:
    """Score physicians over curated tables; highest ``total_score`` first."""
    base = score_base(registry, visits, prescriptions, options.include_inactive)
    return score_records(base, as_of, weights, options)


def score_records(base: DataFrame, as_of: str = "2023-08-24", weights: ScoreWeights = ScoreWeights(),
                  options: ScoreOptions = ScoreOptions()) -> DataFrame:
    """Score the base records of :func:`score_base`.

    ``base`` is consumed several times (the maxima and the per-key recency
    join), so callers working at scale should pass a materialised base.
    """
    o, w = options, weights
    as_of_date = F.lit(as_of).cast("date")
    ages = {
        "rx_age": F.datediff(as_of_date, F.col("last_rx_date")),
        "registry_age": F.datediff(as_of_date, strict_date("registered_on")),
        "visit_age": F.datediff(as_of_date, F.col("last_visit_date")),
    }
    base = base.withColumns(ages)
    # The three maxima come from one scalar subquery over the base: a global
    # aggregate computed once and used as a constant, with no join.
    maxima = base.select(F.struct(*[F.max(c).alias(c) for c in ages])).scalar()
    scored = base

    def recency(age: str, weight: int) -> F.Column:
        share = ratio(age, maxima.getField(age))
        if o.recent_is_better:
            share = F.lit(1.0) - share
        value = share * weight
        return F.coalesce(value, F.lit(0.0)) if o.missing_as_zero else value

    new_today = (F.col("registered_on") == F.lit(as_of)).cast("int")
    if o.missing_as_zero:
        new_today = F.coalesce(new_today, F.lit(0))
    scored = scored.withColumns({
        "identity_score": presence_count("physician_id", "name", "specialty"),
        "id_format_score": F.when(F.col(o.format_column).rlike(SEVEN_DIGITS), 1).otherwise(0),
        "address_score": presence_count("address", "street_no", "district", "city", "state",
                                        "postal_code"),
        "new_today_score": new_today,
        "rx_recency_score": recency("rx_age", w.rx_recency),
        "registry_recency_score": recency("registry_age", w.registry_recency),
        "visit_recency_score": recency("visit_age", w.visit_recency),
    })

    recency_cols = ["rx_recency_score", "registry_recency_score", "visit_recency_score"]
    if not o.one_row_per_record:
        # Attach recency through the physician key: k records give k * k rows.
        own = scored.drop(*recency_cols)
        other = scored.select("physician_id", *recency_cols)
        scored = own.join(other, "physician_id", "left")

    rx_w = 1 if o.weight_once else w.rx_recency
    reg_w = 1 if o.weight_once else w.registry_recency
    visit_w = 1 if o.weight_once else w.visit_recency
    total = (
        w.identity * F.col("identity_score")
        + w.id_format * F.col("id_format_score")
        + w.new_today * F.col("new_today_score")
        + w.id_format * F.col("address_score")
        + rx_w * F.col("rx_recency_score")
        + reg_w * F.col("registry_recency_score")
        + visit_w * F.col("visit_recency_score")
    )
    return (
        scored.withColumn("total_score", total.cast("double"))
        .select(*SCORE_COLUMNS)
        .orderBy(F.col("total_score").desc_nulls_last(), F.col("physician_id").asc_nulls_last(),
                 F.col("tenant").asc_nulls_last(), F.col("prof_id"),
                 F.col("registry_recency_score").desc_nulls_last())
    )


def score_preview(scores: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` highest totals (NULLs last), numbered from 1.

    The limit runs as a distributed top-k; only ``n`` rows reach the window.
    """
    order = [F.col("total_score").desc_nulls_last(), F.col("physician_id").asc_nulls_last(),
             F.col("tenant").asc_nulls_last()]
    top = scores.select("physician_id", "tenant", "total_score").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "physician_id", "tenant", "total_score",
    )
