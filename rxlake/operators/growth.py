"""Year-over-year monthly prescription share per dimension (specialty or state).

The report pairs each dimension and month of the current year with the same
dimension and month of the prior year and shows physicians, visits, volume,
per-capita volume and market share for both, plus the share growth.

By default it keeps the historical definition exactly: every combination of a
physician's registry rows, visits (from any period) and prescriptions counts,
the full join takes its keys from the current year only, keys compare with
plain equality, values are rounded before the growth is taken, and both
years' shares are taken within the current side's month. Each of these is an
option that can be switched off.

Scale: the combinations are never materialised. Each fact table is first
reduced per physician (and month), which also collapses hot physicians inside
the map-side partial aggregation, and the counts are multiplied back:
``visits = sum(r * vi * p)`` and ``volume = sum(r * v * s)``. Both years come
from one aggregation and are paired by a second one on dimension and month
(no self join), so every fact table is read once; the paired frame holds one
row per dimension and month, so the share windows see a few hundred rows
whatever the input size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.columns import ratio

REPORT_COLUMNS = [
    "dimension", "month",
    "physicians_cur", "visits_cur", "volume_cur", "per_capita_cur", "share_cur",
    "physicians_prior", "visits_prior", "volume_prior", "per_capita_prior", "share_prior",
    "share_growth",
]


@dataclass(frozen=True)
class ShareOptions:
    """Switches that correct the historical report definition; all off by default.

    align_periods: count visits and prescriptions only within their own month
        and each (physician, dimension) pair once.
    keep_prior_keys: take dimension and month from whichever year exists.
    null_safe: a NULL dimension pairs with NULL.
    decimals: digits to round per-capita and share to; None leaves them unrounded.
    own_year_totals: take each year's share within that year's own month.
    """

    align_periods: bool = False
    keep_prior_keys: bool = False
    null_safe: bool = False
    decimals: int | None = 0
    own_year_totals: bool = False


CORRECTED = ShareOptions(align_periods=True, keep_prior_keys=True, null_safe=True,
                         decimals=None, own_year_totals=True)


def _combined_groups(registry: DataFrame, visits: DataFrame, prescriptions: DataFrame,
                     dimension: str, years: list[int]) -> DataFrame:
    """Per dimension, prescription year and month, over all registry x visit x rx combinations."""
    key = F.col("physician_id")
    reg = (registry.where(key.isNotNull())
           .groupBy("physician_id", F.col(dimension).alias("dim"))
           .agg(F.count(F.lit(1)).alias("r")))
    vis = (visits.where(key.isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
           .groupBy("physician_id")
           .agg(F.count(F.lit(1)).alias("v"), F.count("visit_id").alias("vi")))
    rx = (prescriptions.where(key.isNotNull() & F.col("year").isin(years))
          .groupBy("physician_id", "year", "month")
          .agg(F.count(F.lit(1)).alias("p"), F.sum("volume").alias("s")))
    return (
        reg.join(vis, "physician_id").join(rx, "physician_id")
        .groupBy("dim", "year", "month")
        .agg(F.count(F.lit(1)).alias("physicians"),
             F.sum(F.col("r") * F.col("vi") * F.col("p")).alias("visits"),
             F.sum(F.col("r") * F.col("v") * F.col("s")).alias("volume"))
    )


def _aligned_groups(registry: DataFrame, visits: DataFrame, prescriptions: DataFrame,
                    dimension: str, years: list[int]) -> DataFrame:
    """Per dimension and month, facts matched on physician, year and month."""
    key = F.col("physician_id")
    pairs = (registry.where(key.isNotNull())
             .select("physician_id", F.col(dimension).alias("dim")).distinct())
    vis = (visits.where(key.isNotNull() & F.col("year").isin(years) & F.col("month").isNotNull())
           .groupBy("physician_id", "year", "month")
           .agg(F.count("visit_id").alias("vi")))
    rx = (prescriptions.where(key.isNotNull() & F.col("year").isin(years))
          .groupBy("physician_id", "year", "month")
          .agg(F.sum("volume").alias("s")))
    return (
        pairs.join(vis.join(rx, ["physician_id", "year", "month"]), "physician_id")
        .groupBy("dim", "year", "month")
        .agg(F.count(F.lit(1)).alias("physicians"),
             F.sum("vi").alias("visits"),
             F.sum("s").alias("volume"))
    )


def _rounded(c: Column, decimals: int | None) -> Column:
    return c if decimals is None else F.round(c, decimals)


def yoy_share(registry: DataFrame, visits: DataFrame, prescriptions: DataFrame,
              dimension: str = "specialty", current_year: int = 2023, prior_year: int = 2022,
              options: ShareOptions = ShareOptions()) -> DataFrame:
    """Year-over-year monthly share report over curated registry, visits and prescriptions.

    ``dimension`` is a registry column, e.g. ``specialty`` or the address ``state``.
    Returns the 13 report columns ordered by ``physicians_cur`` descending.
    """
    build = _aligned_groups if options.align_periods else _combined_groups
    groups = build(registry, visits, prescriptions, dimension, [current_year, prior_year])

    # Pair the two years in one aggregation instead of a self full join, so
    # the facts are read once. Rows pair on equal dimension and month; unless
    # keys are NULL-safe, a NULL dimension pairs with nothing, so each year's
    # NULL-dimension rows stay apart.
    is_cur = F.col("year") == current_year
    is_prior = F.col("year") == prior_year
    apart = F.lit(None) if options.null_safe else F.when(F.col("dim").isNull(), F.col("year"))

    def pick(c: str, cond: Column) -> Column:
        return F.max(F.when(cond, F.col(c)))

    paired = groups.groupBy("dim", "month", apart.alias("_apart")).agg(
        F.max(is_cur).alias("_has_cur"), F.max(is_prior).alias("_has_prior"),
        *[pick(c, is_cur).alias(f"{c}_cur") for c in ("physicians", "visits", "volume")],
        *[pick(c, is_prior).alias(f"{c}_prior") for c in ("physicians", "visits", "volume")],
    )
    month_cur = F.when(F.col("_has_cur"), F.col("month"))
    month_prior = F.when(F.col("_has_prior"), F.col("month"))
    joined = paired.withColumns({"month_cur": month_cur, "month_prior": month_prior})
    if options.keep_prior_keys:
        dim_out, month_out = F.col("dim"), F.col("month")
    else:
        dim_out, month_out = F.when(F.col("_has_cur"), F.col("dim")), F.col("month_cur")
    joined = joined.withColumns({"dimension": dim_out, "month": month_out})

    if options.own_year_totals:
        total_cur = F.sum("volume_cur").over(Window.partitionBy("month_cur"))
        total_prior = F.sum("volume_prior").over(Window.partitionBy("month_prior"))
    else:
        total_cur = F.sum("volume_cur").over(Window.partitionBy("month"))
        total_prior = F.sum("volume_prior").over(Window.partitionBy("month"))

    d = options.decimals
    report = joined.select(
        F.col("dimension").cast("string").alias("dimension"),
        F.col("month").cast("int").alias("month"),
        "physicians_cur", "visits_cur", F.col("volume_cur").cast("double").alias("volume_cur"),
        _rounded(ratio("volume_cur", "physicians_cur"), d).alias("per_capita_cur"),
        _rounded(ratio("volume_cur", total_cur) * 100, d).alias("share_cur"),
        "physicians_prior", "visits_prior", F.col("volume_prior").cast("double").alias("volume_prior"),
        _rounded(ratio("volume_prior", "physicians_prior"), d).alias("per_capita_prior"),
        _rounded(ratio("volume_prior", total_prior) * 100, d).alias("share_prior"),
    ).withColumn("share_growth", F.col("share_cur") - F.col("share_prior"))
    return report.orderBy(
        F.col("physicians_cur").desc(), F.col("dimension").asc_nulls_last(),
        F.col("month").asc_nulls_last(), F.col("physicians_prior").desc(),
        F.col("volume_prior").desc(),
    )
