"""Estimate what prescription months will come to while their lines are still landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rx_nowcast(restated: DataFrame, first_known: str = "2022-08-01",
               last_known: str = "2023-07-01") -> DataFrame:
    """Final volume of each prescription month, estimated from what each landing month knew.

    ``restated`` is the result of ``rx_restatement``. Months of one age grow alike, so
    the number of lines that older months gained at every later age tells how much of a
    younger month is still to come; its volume is scaled up by that. Lines are counted
    rather than volumes, because one huge line would tip the factor. An estimate only
    uses what had landed by the end of its own landing month.
    """
    age = F.months_between("known_month", "rx_month").cast("int")
    known = restated.select("rx_month", "known_month", "lines", "volume", age.alias("age"))
    after = Window.partitionBy("rx_month").orderBy("known_month")
    steps = (known.select("age", F.lead("known_month").over(after).alias("landed"),
                          "lines", F.lead("lines").over(after).alias("grown"))
             .where(F.col("landed") <= F.lit(last_known).cast("date"))
             .groupBy("age", "landed").agg(F.sum("lines").alias("lines"), F.sum("grown").alias("grown")))
    # What each landing month had seen of every step: at most months x ages rows.
    since = F.greatest("landed", F.lit(first_known).cast("date"))
    seen = (steps.withColumn("known_month", F.explode(F.sequence(
                since, F.lit(last_known).cast("date"), F.expr("interval 1 month"))))
            .groupBy("known_month", "age")
            .agg((F.sum("grown") / F.sum("lines")).alias("growth")))
    later = Window.partitionBy("known_month").orderBy(F.desc("age"))
    factors = seen.select("known_month", "age", F.product("growth").over(later).alias("factor"))
    wanted = known.where(F.col("known_month").between(first_known, last_known))
    predicted = F.col("volume") * F.coalesce("factor", F.lit(1.0))
    return (wanted.join(factors, ["known_month", "age"], "left")
            .select("rx_month", "known_month", F.col("volume").alias("known_volume"),
                    predicted.alias("predicted_volume")))


def nowcast_errors(nowcast: DataFrame, restated: DataFrame) -> DataFrame:
    """Mean error of the estimates beside that of the volumes known so far, by the newest volumes."""
    newest = restated.agg(F.max("known_month")).scalar()
    final = restated.where(F.col("known_month") == newest).select("rx_month", F.col("volume").alias("final"))
    error = lambda c: F.avg(F.abs(F.col(c) - F.coalesce("final", F.lit(0.0))))
    return nowcast.join(final, "rx_month", "left").agg(
        F.count(F.lit(1)).alias("estimates"), error("predicted_volume").alias("nowcast_error"),
        error("known_volume").alias("known_error"))
