"""Activity marts and checks over the curated registry, visits and prescriptions.

Pattern used throughout: reduce each fact table per physician (and month)
first. The map-side partial aggregation collapses a hot physician inside each
task, so the shuffle carries at most one row per physician, month and task,
and the joins that follow see one row per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.columns import lenient_date, normalised_key, ratio, strict_date
from rxlake.operators.curate import EFFECTIVE_FLAG


def physician_month_facts(visits: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """One row per (physician_id, year, month) with visits or prescriptions.

    Columns: physician_id, year, month, visits, visits_with_id, rx_rows, volume
    (0 when a side is missing). Keys are compared exactly and must be non-NULL.
    """
    keys = ["physician_id", "year", "month"]
    present = F.col("physician_id").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
    vis = visits.where(present).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("visits"), F.count("visit_id").alias("visits_with_id"))
    rx = prescriptions.where(present).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rx_rows"), F.sum("volume").alias("volume"))
    return vis.join(rx, keys, "full").select(
        *keys,
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
        F.coalesce("visits_with_id", F.lit(0)).cast("long").alias("visits_with_id"),
        F.coalesce("rx_rows", F.lit(0)).cast("long").alias("rx_rows"),
        F.coalesce("volume", F.lit(0.0)).cast("double").alias("volume"),
    )


def specialty_pairs(registry: DataFrame, dimension: str = "specialty") -> DataFrame:
    """Distinct (physician_id, dimension) pairs with a key; a physician may have several."""
    return (registry.where(F.col("physician_id").isNotNull())
            .select("physician_id", dimension).distinct())


def monthly_activity(registry: DataFrame, visits: DataFrame, prescriptions: DataFrame,
                     approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per specialty, year and month: active physicians, visits with an id, rx rows and volume.

    Facts are joined to the specialty pairs after reduction per physician and
    month, so nothing multiplies. ``approximate=True`` counts physicians with
    HyperLogLog++ sketches (``physicians_approx``), which merge map-side and
    never need an exact distinct shuffle.
    """
    facts = physician_month_facts(visits, prescriptions)
    joined = specialty_pairs(registry).join(facts, "physician_id")
    if approximate:
        physicians = F.approx_count_distinct("physician_id", rsd).cast("long").alias("physicians_approx")
    else:
        physicians = F.count(F.lit(1)).alias("physicians")
    return joined.groupBy("specialty", "year", "month").agg(
        physicians,
        F.sum("visits_with_id").cast("long").alias("visits"),
        F.sum("rx_rows").cast("long").alias("rx_rows"),
        F.sum("volume").alias("volume"),
    )


# Size of a sketch of distinct physicians: 2 to this power counters, for an error of about 0.8%.
SKETCH_SIZE = 14


def activity_sketches(registry: DataFrame, visits: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """One mergeable sketch of the active physicians per specialty and month.

    The sketches are built straight from the facts, and each task sends one per specialty
    and month. Those of new facts are added with :func:`merge_sketches`.
    """
    keys = ["physician_id", "year", "month"]
    facts = visits.select(*keys).union(prescriptions.select(*keys)).dropna()
    return (specialty_pairs(registry).join(facts, "physician_id")
            .groupBy("specialty", F.make_date("year", "month", F.lit(1)).alias("month"))
            .agg(F.hll_sketch_agg("physician_id", SKETCH_SIZE).alias("sketch")))


def merge_sketches(*parts: DataFrame) -> DataFrame:
    """Stored sketches and those of newer facts as one table; no fact is read again."""
    every = reduce(DataFrame.unionByName, parts)
    return every.groupBy("specialty", "month").agg(F.hll_union_agg("sketch").alias("sketch"))


def active_in_spans(sketches: DataFrame, year: int = 2023) -> DataFrame:
    """Distinct active physicians per specialty and span of months within ``year``, from sketches alone."""
    day = lambda m: F.make_date(F.lit(year), m, F.lit(1))
    month = F.month("month")
    return (sketches.where(F.year("month") == year)
            .withColumn("first_month", F.explode(F.sequence(F.lit(1), month)))
            .withColumn("last_month", F.explode(F.sequence(month, F.lit(12))))
            .groupBy("specialty", day(F.col("first_month")).alias("first_month"),
                     day(F.col("last_month")).alias("last_month"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("physicians_approx")))


def last_activity_per_physician(registry: DataFrame, visits: DataFrame,
                                prescriptions: DataFrame) -> DataFrame:
    """Per registered physician: latest visit and prescription dates and row counts."""
    keys = registry.where(F.col("physician_id").isNotNull()).select("physician_id").distinct()
    vis = visits.groupBy("physician_id").agg(F.max("visit_date").alias("last_visit_date"),
                                             F.count(F.lit(1)).alias("visits"))
    rx = prescriptions.groupBy("physician_id").agg(F.max("rx_date").alias("last_rx_date"),
                                                   F.count(F.lit(1)).alias("rx_rows"))
    return keys.join(vis, "physician_id", "left").join(rx, "physician_id", "left").select(
        "physician_id", "last_visit_date", "last_rx_date",
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
        F.coalesce("rx_rows", F.lit(0)).cast("long").alias("rx_rows"),
    )


def prescription_share_by_class(prescriptions: DataFrame) -> DataFrame:
    """Monthly volume per product class and its share of the month's total volume."""
    monthly = (prescriptions.where(F.col("year").isNotNull() & F.col("month").isNotNull())
               .groupBy("year", "month", "product_class").agg(F.sum("volume").alias("volume")))
    month_total = F.sum("volume").over(Window.partitionBy("year", "month"))
    return monthly.withColumn("share", ratio("volume", month_total) * 100)


def specialty_class_mix(registry: DataFrame, prescriptions: DataFrame, year: int = 2023) -> DataFrame:
    """Per specialty and product class in ``year``: volume and share within the specialty."""
    rx = (prescriptions.where((F.col("year") == year) & F.col("physician_id").isNotNull())
          .groupBy("physician_id", "product_class").agg(F.sum("volume").alias("volume")))
    mix = (specialty_pairs(registry).join(rx, "physician_id")
           .groupBy("specialty", "product_class").agg(F.sum("volume").alias("volume")))
    return mix.withColumn(
        "share", ratio("volume", F.sum("volume").over(Window.partitionBy("specialty"))) * 100)


def visit_coverage_by_specialty(registry: DataFrame, visits: DataFrame, year: int = 2023) -> DataFrame:
    """Per specialty: registered physicians, those visited in ``year`` and the coverage rate."""
    visited = (visits.where((F.col("year") == year) & F.col("physician_id").isNotNull())
               .select("physician_id").distinct().withColumn("visited", F.lit(1)))
    return (specialty_pairs(registry).join(visited, "physician_id", "left")
            .groupBy("specialty")
            .agg(F.count(F.lit(1)).alias("registered"), F.count("visited").alias("visited"))
            .withColumn("coverage", ratio("visited", "registered")))


def physician_rolling_volume(prescriptions: DataFrame, months: int = 12) -> DataFrame:
    """Per physician and month: the month's volume and the trailing ``months``-month volume."""
    monthly = (prescriptions.where(F.col("physician_id").isNotNull() & F.col("year").isNotNull()
                                   & F.col("month").isNotNull())
               .groupBy("physician_id", "year", "month").agg(F.sum("volume").alias("volume")))
    index = F.col("year") * 12 + F.col("month")
    trailing = (Window.partitionBy("physician_id").orderBy(index)
                .rangeBetween(-(months - 1), Window.currentRow))
    return monthly.withColumn("rolling_12m", F.sum("volume").over(trailing))


def visit_effectiveness_by_tenant(raw_visits: DataFrame) -> DataFrame:
    """Per tenant, year and month of the raw visit log: attempted, effective and the rate."""
    whole = lenient_date("visited_at")
    return (raw_visits
            .groupBy("tenant", F.year(whole).alias("year"), F.month(whole).alias("month"))
            .agg(F.count(F.lit(1)).alias("attempted"),
                 F.count_if(F.col("effective") == EFFECTIVE_FLAG).alias("effective"))
            .withColumn("rate", ratio("effective", "attempted")))


def visit_arrival_lag(visits: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per tenant: curated visits, those entered more than ``late_after_days`` late, longest lag."""
    lag = F.datediff(strict_date("recorded_on"), F.col("visit_date"))
    return (visits.withColumn("lag", lag).groupBy("tenant")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_if(F.col("lag") > late_after_days).alias("late"),
                 F.max("lag").cast("int").alias("max_lag_days")))


def visit_resend_conflicts(raw_visits: DataFrame) -> DataFrame:
    """Visit ids landed more than once, with how many flags the copies carry."""
    return (raw_visits.where(F.col("visit_id").isNotNull())
            .groupBy("visit_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("effective").alias("flags"),
                 F.max(F.coalesce(F.col("effective") == EFFECTIVE_FLAG, F.lit(False))).alias("any_effective"),
                 F.max("recorded_on").alias("last_recorded_on"))
            .where(F.col("row_count") >= 2))


def approx_volume_quantiles(prescriptions: DataFrame, year: int = 2023,
                            accuracy: int = 10000) -> DataFrame:
    """Per product class in ``year``: row count and approximate 50th, 90th, 99th percentiles.

    ``percentile_approx`` keeps mergeable summaries per task, so a hot class
    never needs all its rows in one place; rank error is about 1/accuracy.
    """
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    return (prescriptions.where(F.col("year") == year)
            .groupBy("product_class").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("product_class", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def orphan_prescriptions(registry: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Prescribers with no registry record: rows, volume and first and last dates.

    Registry keys and prescriptions meet in one aggregation instead of a join, so rows
    are reduced per physician before the shuffle and need no sort.
    """
    keys = (registry.where(F.col("physician_id").isNotNull())
            .select("physician_id", F.lit(True).alias("registered")))
    return (prescriptions.select("physician_id", "volume", "rx_date")
            .unionByName(keys, allowMissingColumns=True).groupBy("physician_id")
            .agg(F.count(F.lit(1)).alias("rx_rows"), F.sum("volume").alias("volume"),
                 F.min("rx_date").alias("first_rx_date"), F.max("rx_date").alias("last_rx_date"),
                 F.max("registered").alias("registered"))
            .where(F.col("registered").isNull()).drop("registered"))


def key_match_report(registry: DataFrame, visits: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Per fact source: rows, rows that reach the registry exactly and after key normalisation."""
    exact_keys = (registry.where(F.col("physician_id").isNotNull())
                  .select("physician_id").distinct().withColumn("exact_hit", F.lit(1)))
    norm_keys = (registry.where(F.col("physician_id").isNotNull())
                 .select(normalised_key("physician_id").alias("nkey")).distinct()
                 .withColumn("norm_hit", F.lit(1)))

    def one(source: str, facts: DataFrame) -> DataFrame:
        per_key = facts.groupBy("physician_id").agg(F.count(F.lit(1)).alias("n"))
        matched = (per_key.join(exact_keys, "physician_id", "left")
                   .withColumn("nkey", normalised_key("physician_id"))
                   .join(norm_keys, "nkey", "left"))
        return matched.agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("exact_hit").isNotNull(), F.col("n")).otherwise(0)).alias("exact"),
            F.sum(F.when(F.col("norm_hit").isNotNull(), F.col("n")).otherwise(0)).alias("normalised"),
        ).select(F.lit(source).alias("source"),
                 *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                   for c in ("row_count", "exact", "normalised")])

    return one("visits", visits).unionByName(one("prescriptions", prescriptions))


def visit_cadence(visits: DataFrame) -> DataFrame:
    """Per visited physician: visits, distinct visit days, first and last day, median gap in days.

    Visits are first reduced to distinct (physician, day) pairs, so the per-
    physician window sorts at most one row per calendar day however many
    visits a physician receives. The median gap is NULL with fewer than two days.
    """
    days = (visits.where(F.col("physician_id").isNotNull() & F.col("visit_date").isNotNull())
            .groupBy("physician_id", "visit_date").agg(F.count(F.lit(1)).alias("n")))
    previous = F.lag("visit_date").over(Window.partitionBy("physician_id").orderBy("visit_date"))
    gaps = days.withColumn("gap", F.datediff(F.col("visit_date"), previous))
    return gaps.groupBy("physician_id").agg(
        F.sum("n").cast("long").alias("visits"),
        F.count(F.lit(1)).alias("visit_days"),
        F.min("visit_date").alias("first_visit"),
        F.max("visit_date").alias("last_visit"),
        F.median("gap").cast("double").alias("median_gap_days"),
    )


def class_share_by_state(registry: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Monthly volume per address state and product class, and its share of the state's month.

    A physician registered with several address states counts under each.
    Prescriptions are reduced per physician, month and class before meeting
    the (physician, state) pairs.
    """
    rx = (prescriptions.where(F.col("physician_id").isNotNull() & F.col("year").isNotNull()
                              & F.col("month").isNotNull())
          .groupBy("physician_id", "year", "month", "product_class")
          .agg(F.sum("volume").alias("volume")))
    monthly = (specialty_pairs(registry, "state").join(rx, "physician_id")
               .groupBy("state", "year", "month", "product_class")
               .agg(F.sum("volume").alias("volume")))
    state_month = F.sum("volume").over(Window.partitionBy("state", "year", "month"))
    return monthly.withColumn("share", ratio("volume", state_month) * 100)


def visit_type_impact(visits: DataFrame, prescriptions: DataFrame, days: int = 30) -> DataFrame:
    """Per visit type: visits, physicians, and prescription volume in the ``days`` after each visit.

    A visit's follow-up volume is its physician's volume with ``rx_date`` in
    (visit_date, visit_date + days]. Visits and prescriptions are first summed up
    per physician and day and then lie on one time line, where a window sums the
    volume of the days ahead. No row is repeated, and a physician has at most one
    row per calendar day and visit type, and one per day of prescriptions.
    """
    v = (visits.where(F.col("physician_id").isNotNull() & F.col("visit_date").isNotNull())
         .groupBy("physician_id", F.col("visit_date").alias("day"), "visit_type")
         .agg(F.count(F.lit(1)).alias("n")))
    daily = (prescriptions.where(F.col("physician_id").isNotNull() & F.col("rx_date").isNotNull())
             .groupBy("physician_id", F.col("rx_date").alias("day")).agg(F.sum("volume").alias("vol")))
    ahead = (Window.partitionBy("physician_id").orderBy(F.unix_date("day"))
             .rangeBetween(1, days))
    per_visit = (v.unionByName(daily, allowMissingColumns=True)
                 .withColumn("followup", F.coalesce(F.sum("vol").over(ahead), F.lit(0.0)))
                 .where(F.col("n").isNotNull()))
    return (per_visit.groupBy("visit_type")
            .agg(F.sum("n").cast("long").alias("visits"),
                 F.count_distinct("physician_id").alias("physicians"),
                 F.sum(F.col("n") * F.col("followup")).alias("followup_volume"))
            .withColumn("volume_per_visit", ratio("followup_volume", "visits")))
