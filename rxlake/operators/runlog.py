"""Scheduler run logs: daily readiness of workflows and tasks, and run durations.

A day runs from midnight up to, not including, the next midnight. Any run in
a blocking state blocks the day even beside a success; otherwise one allowed
run makes it ready; anything else, including no run at all, is waiting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALLOWED_STATES = ("success",)
BLOCKING_STATES = ("failed", "skipped", "upstream_failed", "shutdown")


def _status() -> F.Column:
    return (F.when(F.col("n_blocking") > 0, "blocked")
            .when(F.col("n_allowed") >= 1, "ready")
            .otherwise("waiting"))


def daily_cell_counts(runs: DataFrame, keys: list[str], allowed=ALLOWED_STATES,
                      blocking=BLOCKING_STATES) -> DataFrame:
    """Allowed and blocking run counts per key and calendar day of ``run_at``, with a status."""
    return (runs.groupBy(*keys, F.to_date("run_at").alias("day"))
            .agg(F.count_if(F.col("state").isin(list(allowed))).alias("n_allowed"),
                 F.count_if(F.col("state").isin(list(blocking))).alias("n_blocking"))
            .withColumn("status", _status()))


def daily_status(runs: DataFrame, keys: list[str], start: str, end: str,
                 allowed=ALLOWED_STATES, blocking=BLOCKING_STATES) -> DataFrame:
    """Status of every key and day from ``start`` to ``end`` (inclusive).

    The expected grid is each distinct key with its own generated day list;
    observed counts are reduced per key and day before they meet it.
    """
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    expected = runs.select(*keys).distinct().withColumn("day", F.explode(days))
    counts = daily_cell_counts(runs, keys, allowed, blocking).drop("status")
    return (expected.join(counts, [*keys, "day"], "left")
            .select(*keys, "day",
                    F.coalesce("n_allowed", F.lit(0)).cast("long").alias("n_allowed"),
                    F.coalesce("n_blocking", F.lit(0)).cast("long").alias("n_blocking"))
            .withColumn("status", _status()))


def gate(status: DataFrame, keys: dict[str, str], tasks: list[str], day: str) -> DataFrame:
    """One-row gate for ``tasks`` on ``day``: blocked if any is blocked, ready if all are ready."""
    cond = F.col("day") == F.lit(day).cast("date")
    for k, v in keys.items():
        cond = cond & (F.col(k) == v)
    cells = status.where(cond & F.col("task_id").isin(tasks))
    return cells.agg(
        F.when(F.max((F.col("status") == "blocked").cast("int")) == 1, "blocked")
        .when(F.sum((F.col("status") == "ready").cast("int")) == len(tasks), "ready")
        .otherwise("waiting").alias("gate"))


def run_duration_stats(task_runs: DataFrame) -> DataFrame:
    """Per workflow task: runs, finished runs and mean, minimum and maximum seconds."""
    # Microseconds between the two wall-clock times, free of any session time zone.
    seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / 1e6
    finished = F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    dur = F.when(finished, seconds)
    return (task_runs.groupBy("dag_id", "task_id")
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(finished).alias("finished"),
                 F.avg(dur).alias("avg_seconds"), F.min(dur).alias("min_seconds"),
                 F.max(dur).alias("max_seconds")))


DAY_MICROS = 86_400_000_000


def run_concurrency(runs: DataFrame, first_day: str, last_day: str, limit: int = 1) -> DataFrame:
    """Per workflow and day: the most runs at once, and the seconds with more than ``limit``.

    Every run is cut at midnight, and each day's starts and ends are swept in order, a
    running sum giving the runs active from one to the next. A run does not overlap
    one that starts as it ends.
    """
    timed = (runs.distinct().where(F.col("ended_at") > F.col("started_at"))
             .select("dag_id", "started_at", "ended_at", F.to_date("started_at").alias("from_day"),
                     F.to_date("ended_at").alias("to_day")))
    within = lambda ts: ((F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000
                         + (F.expr(f"extract(SECOND FROM {ts})") * 1_000_000).cast("long"))
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    touched = (timed.where((F.col("from_day") <= last) & (F.col("to_day") >= first))
               .withColumn("day", F.explode(F.sequence(F.greatest("from_day", first), F.least("to_day", last))))
               .select("dag_id", "day",
                       F.when(F.col("day") == F.col("from_day"), within("started_at")).otherwise(0).alias("a"),
                       F.when(F.col("day") == F.col("to_day"), within("ended_at"))
                       .otherwise(DAY_MICROS).alias("b"))
               .where(F.col("a") < F.col("b")))
    moves = F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("change")),
                    F.struct(F.col("b").alias("at"), F.lit(-1).alias("change")))
    order = Window.partitionBy("dag_id", "day").orderBy("at")
    swept = (touched.select("dag_id", "day", F.inline(moves)).groupBy("dag_id", "day", "at")
             .agg(F.sum("change").alias("change"))
             .select("dag_id", "day", F.sum("change").over(order).alias("active"),
                     (F.lead("at").over(order) - F.col("at")).alias("micros")))
    over = F.when(F.col("active") > limit, F.col("micros")).otherwise(0)
    return swept.groupBy("dag_id", "day").agg(F.max("active").alias("peak_runs"),
                                              (F.sum(over) / 1e6).alias("over_limit_seconds"))
