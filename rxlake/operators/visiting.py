"""How visits follow each other, and what was known of a physician on the day of a visit.

Visits are reduced to distinct days per physician first. A physician has at most
one such row per calendar day, however often visited, so the windows that follow
stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.columns import lenient_date


def physician_at_visit(visits: DataFrame, registry: DataFrame) -> DataFrame:
    """Each visit with the registry record in force on its day, under any tenant.

    In force is the physician's record with the latest registration date not after
    the visit; ties go to the smallest (prof_id, specialty, state, category), NULL
    first. Records and visit days are sorted together and the last record is carried
    forward, so no visit is joined to more than one record. Visits without a date, a
    key or a record keep NULLs.
    """
    record = F.struct("prof_id", "specialty", "state", "category")
    records = (registry.select("physician_id", record.alias("record"),
                               lenient_date(F.substring("registered_on", 1, 10)).alias("day"))
               .where(F.col("physician_id").isNotNull() & F.col("day").isNotNull())
               .groupBy("physician_id", "day").agg(F.min("record").alias("record"))
               .withColumn("record", F.struct("day", "record.*")))
    days = (visits.where(F.col("physician_id").isNotNull() & F.col("visit_date").isNotNull())
            .select("physician_id", F.col("visit_date").alias("day")).distinct())
    # Rows of the same day are peers, so a record counts on its own day.
    past = Window.partitionBy("physician_id").orderBy("day")
    timeline = (records.withColumn("visited", F.lit(False))
                .unionByName(days.withColumn("visited", F.lit(True)), allowMissingColumns=True)
                .withColumn("record", F.last("record", ignorenulls=True).over(past)))
    in_force = timeline.where("visited AND record IS NOT NULL").select(
        "physician_id", F.col("day").alias("visit_date"), "record")
    return visits.join(in_force, ["physician_id", "visit_date"], "left").select(
        "physician_id", "visit_id", "visit_date", "tenant",
        F.col("record.prof_id").alias("record_prof_id"), F.col("record.day").alias("registered_on"),
        "record.specialty", "record.state", "record.category")


def visit_campaigns(visits: DataFrame, gap_days: int = 30) -> DataFrame:
    """Runs of a physician's visit days in which each comes at most ``gap_days`` after the last."""
    days = (visits.where(F.col("physician_id").isNotNull() & F.col("visit_date").isNotNull())
            .groupBy("physician_id", "visit_date")
            .agg(F.count(F.lit(1)).alias("visits"), F.collect_set("tenant").alias("tenants")))
    order = Window.partitionBy("physician_id").orderBy("visit_date")
    gap = F.date_diff("visit_date", F.lag("visit_date").over(order))
    begins = F.coalesce(gap > gap_days, F.lit(True)).cast("int")
    return (days.withColumn("begins", begins).withColumn("campaign", F.sum("begins").over(order))
            .groupBy("physician_id", "campaign")
            .agg(F.min("visit_date").alias("first_day"), F.max("visit_date").alias("last_day"),
                 F.count(F.lit(1)).alias("visit_days"), F.sum("visits").alias("visits"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("tenants")))).cast("long").alias("tenants"))
            .drop("campaign"))


def visit_retention(visits: DataFrame, as_of: str = "2023-08-24",
                    horizons: tuple[int, ...] = (30, 60, 90, 180, 365)) -> DataFrame:
    """Share of a tenant's visited physicians that it sees again within each number of days.

    A product-limit estimate: an interval that is still open on ``as_of`` counts among
    those that could have ended for as long as it has lasted, and not after. So recent
    visits neither lower the share nor are left out.
    """
    end = F.lit(as_of).cast("date")
    days = (visits.where(F.col("tenant").isNotNull() & F.col("physician_id").isNotNull()
                         & (F.col("visit_date") <= end))
            .select("tenant", "physician_id", "visit_date").distinct())
    following = F.lead("visit_date").over(
        Window.partitionBy("tenant", "physician_id").orderBy("visit_date"))
    lengths = (days.select("tenant", following.isNotNull().alias("finished"),
                           F.date_diff(F.coalesce(following, end), "visit_date").alias("t"))
               .groupBy("tenant", "t")
               .agg(F.count(F.lit(1)).alias("ended"), F.count_if("finished").alias("returned")))
    longest_first = Window.partitionBy("tenant").orderBy(F.desc("t"))
    stays = 1 - F.col("returned") / F.sum("ended").over(longest_first)
    return (lengths.withColumn("stays", stays)
            .withColumn("days", F.explode(F.array(*[F.lit(d) for d in horizons])))
            .groupBy("tenant", "days")
            .agg(F.sum("ended").alias("intervals"),
                 (1 - F.product(F.when(F.col("t") <= F.col("days"), F.col("stays")).otherwise(1.0)))
                 .alias("seen_again")))
