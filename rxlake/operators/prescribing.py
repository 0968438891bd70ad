"""How prescribing changes: between years, after visits, as late lines land, and what comes next.

Facts are reduced per physician and month (or product class) before any join,
so a hot prescriber never sits alone in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.columns import lenient_date


def _month_index() -> Column:
    return F.col("year") * 12 + F.col("month")


def panel_changes(golden: DataFrame, prescriptions: DataFrame, as_of: str = "2023-08-24") -> DataFrame:
    """Each registered physician's last twelve months of prescribing against the twelve before.

    ``golden`` holds one row per physician with state and specialty. A physician
    without rows in either year is left out. ``status`` is 'lost', 'kept',
    'returned' (prescribed before the prior year only) or 'new'. The top class of
    a year is the one with the greatest volume, ties (within 1e-9) going to the
    smallest text; NULL classes count in volumes only.
    """
    end = F.lit(as_of).cast("date")
    middle, start = F.add_months(end, -12), F.add_months(end, -24)
    current, prior = F.col("rx_date") > middle, (F.col("rx_date") > start) & (F.col("rx_date") <= middle)
    volume = lambda within: F.sum(F.when(within, F.col("volume")).otherwise(0.0))
    per_class = (prescriptions
                 .where(F.col("physician_id").isNotNull() & (F.col("rx_date") <= end))
                 .groupBy("physician_id", "product_class")
                 .agg(volume(prior).alias("prior"), volume(current).alias("current"),
                      F.max(prior).alias("in_prior"), F.max(current).alias("in_current"),
                      F.min(F.col("rx_date")).alias("first_date")))
    own = Window.partitionBy("physician_id")
    named = F.col("product_class").isNotNull()
    for name in ("prior", "current"):
        per_class = per_class.withColumn(f"best_{name}", F.max(F.when(named, F.col(name))).over(own))

    def top_class(name: str) -> Column:
        best = (F.col(name) > 0) & (F.col(name) >= F.col(f"best_{name}") * (1 - 1e-9))
        return F.min(F.when(best, F.col("product_class"))).alias(f"top_class_{name}")

    panel = (per_class.groupBy("physician_id")
             .agg(F.sum("prior").alias("volume_prior"), F.sum("current").alias("volume_current"),
                  top_class("prior"), top_class("current"), F.max("in_prior").alias("in_prior"),
                  F.max("in_current").alias("in_current"), F.min("first_date").alias("first_date"))
             .where(F.col("in_prior") | F.col("in_current")))
    status = (F.when(~F.col("in_current"), "lost").when(F.col("in_prior"), "kept")
              .when(F.col("first_date") <= start, "returned").otherwise("new"))
    return (golden.select("physician_id", "state", "specialty").join(panel, "physician_id")
            .select("physician_id", "state", "specialty", status.alias("status"), "volume_prior",
                    "volume_current", "top_class_prior", "top_class_current"))


def visit_uplift(golden: DataFrame, visits: DataFrame, prescriptions: DataFrame,
                 months: int = 6) -> DataFrame:
    """Change in volume around a physician's first visit, against never-visited peers, per specialty.

    The change is the volume of the ``months`` calendar months after the month of
    the first visit minus that of the ``months`` before. Peers share specialty and
    state and were never visited; their mean change is taken around the same month.
    First visits nearer than ``months`` to either end of the prescriptions are
    left out, and so are physicians without peers.
    """
    dated = F.col("year").isNotNull() & F.col("month").isNotNull()
    keyed = F.col("physician_id").isNotNull()
    span = prescriptions.where(dated).agg(F.min(_month_index()).alias("first"),
                                          F.max(_month_index()).alias("last"))
    people = golden.where(F.col("specialty").isNotNull() & F.col("state").isNotNull()).select(
        "physician_id", "specialty", "state")
    monthly = (prescriptions.where(dated & keyed).groupBy("physician_id", _month_index().alias("m"))
               .agg(F.sum("volume").alias("volume")))
    # One row per physician ever visited; the month is NULL when no visit has a period.
    seen = visits.where(keyed).groupBy("physician_id").agg(F.min(_month_index()).alias("f"))
    in_span = ((F.col("f") - months >= span.select("first").scalar())
               & (F.col("f") + months <= span.select("last").scalar()))
    first_visits = seen.where(in_span).join(people, "physician_id")

    gap = F.col("m") - F.col("f")
    signed = (F.when(gap.between(1, months), F.col("volume"))
              .when(gap.between(-months, -1), -F.col("volume")).otherwise(0.0))
    changes = (first_visits.join(monthly, "physician_id", "left")
               .groupBy("physician_id", "specialty", "state", "f")
               .agg(F.sum(signed).alias("change"))
               .groupBy("specialty", "state", "f")
               .agg(F.count(F.lit(1)).alias("physicians"), F.sum("change").alias("change")))

    peers = people.join(seen, "physician_id", "left_anti")
    sizes = peers.groupBy("specialty", "state").agg(F.count(F.lit(1)).alias("peers"))
    # A peer group's volume of one month counts for the first-visit months around it.
    around = F.array(*[F.lit(i) for i in range(-months, months + 1) if i])
    peer_changes = (peers.join(monthly, "physician_id").groupBy("specialty", "state", "m")
                    .agg(F.sum("volume").alias("volume"))
                    .withColumn("offset", F.explode(around))
                    .groupBy("specialty", "state", (F.col("m") - F.col("offset")).alias("f"))
                    .agg(F.sum(F.signum("offset") * F.col("volume")).alias("peer_change")))
    both = (changes.join(sizes, ["specialty", "state"])
            .join(peer_changes, ["specialty", "state", "f"], "left")
            .withColumn("peer_mean", F.coalesce("peer_change", F.lit(0.0)) / F.col("peers")))
    means = both.groupBy("specialty").agg(
        F.sum("physicians").cast("long").alias("n"), F.sum("change").alias("change"),
        F.sum(F.col("physicians") * F.col("peer_mean")).alias("peer"))
    return means.select("specialty", F.col("n").alias("physicians"),
                        (F.col("change") / F.col("n")).alias("mean_change"),
                        (F.col("peer") / F.col("n")).alias("mean_peer_change"),
                        ((F.col("change") - F.col("peer")) / F.col("n")).alias("uplift"))


def rx_restatement(deliveries: DataFrame) -> DataFrame:
    """Volume of each prescription month as it was known at the end of each landing month.

    Of the revisions of a line, the latest landed so far is in force; it counts with
    a positive volume and a readable date. Each change of a line is one signed entry,
    and running sums over the landing months give what was known, so no line is
    repeated for the months in which it did not change.
    """
    landed = F.trunc(F.col("landed_at").cast("date"), "month")
    revision = F.struct("landed_at", "volume", "prescribed_at")
    in_force = (deliveries.groupBy("line_id", landed.alias("known_month"))
                .agg(F.max(revision).alias("r"))
                .select("line_id", "known_month", F.col("r.volume").alias("volume"),
                        F.trunc(lenient_date("r.prescribed_at"), "month").alias("rx_month")))
    entry = F.when((F.col("volume") > 0) & F.col("rx_month").isNotNull(),
                   F.struct("rx_month", F.lit(1).alias("lines"), "volume"))
    before = F.lag("entry").over(Window.partitionBy("line_id").orderBy("known_month"))
    withdrawn = F.struct(F.col("before.rx_month").alias("rx_month"), F.lit(-1).alias("lines"),
                         (-F.col("before.volume")).alias("volume"))
    changes = (in_force.withColumn("entry", entry).withColumn("before", before)
               .select("known_month", F.explode(F.array(
                   F.col("entry"), F.when(F.col("before").isNotNull(), withdrawn))).alias("e"))
               .where(F.col("e").isNotNull())
               .groupBy("e.rx_month", "known_month")
               .agg(F.sum("e.lines").alias("lines"), F.sum("e.volume").alias("volume")))

    months = deliveries.select(landed.alias("known_month")).distinct()
    last = months.agg(F.max("known_month").alias("last")).scalar()
    order = Window.partitionBy("rx_month").orderBy("known_month")
    until = F.coalesce(F.add_months(F.lead("known_month").over(order), -1), last)
    running = changes.select(
        "rx_month", "known_month", until.alias("until"), F.sum("lines").over(order).alias("lines"),
        F.sum("volume").over(order).alias("volume"))
    running = running.select("rx_month", "lines", "volume", F.explode(F.sequence(
        "known_month", "until", F.expr("interval 1 month"))).alias("known_month"))
    latest = F.max(F.when(F.col("known_month") == last, F.col("volume"))).over(Window.partitionBy("rx_month"))
    return (running.where(F.col("lines") > 0).join(months, "known_month", "left_semi")
            .select("rx_month", "known_month", "lines", "volume",
                    (F.col("volume") / latest).alias("share_of_latest")))


# Physicians a group of like ones needs before its own median is trusted.
LEAST_GROUP = 30


def quarter_features(physicians: DataFrame, prescriptions: DataFrame, visits: DataFrame,
                     origin: str, back: tuple[int, ...] = (0,)) -> DataFrame:
    """Per physician and number of quarters ``back`` from ``origin``: what was known, and what followed.

    ``recent`` and ``earlier`` are the volumes of the last quarter and the three
    before it, ``visited`` tells of a visit in those four, ``later`` is the volume
    of the quarter that follows. Each fact is read once, however many quarters are asked for.
    """
    day = lambda quarter: F.add_months(F.lit(origin).cast("date"), -3 * quarter)
    within = lambda date, first, last: (F.col(date) > day(first + 1)) & (F.col(date) <= day(last))
    newest, oldest = min(back) - 1, max(back) + 3
    quarters = range(newest, oldest + 1)
    name = lambda kind, quarter: f"{kind}_{quarter - newest}"
    rx = (prescriptions.where(within("rx_date", oldest, newest)).groupBy("physician_id")
          .agg(*[F.sum(F.when(within("rx_date", q, q), F.col("volume"))).alias(name("volume", q))
                 for q in quarters]))
    seen = (visits.where(within("visit_date", oldest, newest + 1)).groupBy("physician_id")
            .agg(*[F.max(within("visit_date", q, q)).alias(name("seen", q)) for q in quarters]))
    volume = lambda q: F.coalesce(name("volume", q), F.lit(0.0))
    known = [F.struct(F.lit(q).alias("back"), volume(q).alias("recent"),
                      (volume(q + 1) + volume(q + 2) + volume(q + 3)).alias("earlier"),
                      F.coalesce(F.greatest(*[name("seen", q + i) for i in range(4)]),
                                 F.lit(False)).alias("visited"),
                      volume(q - 1).alias("later")) for q in back]
    return (physicians.select("physician_id").join(rx, "physician_id", "left")
            .join(seen, "physician_id", "left").select("physician_id", F.inline(F.array(*known))))


def volume_forecast(physicians: DataFrame, prescriptions: DataFrame, visits: DataFrame,
                    as_of: str = "2023-08-24",
                    materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Predicted volume of every physician for the three months after ``as_of``.

    Physicians are grouped by the size of their recent and earlier volume and by
    whether they were visited. The prediction is the median volume that physicians of
    the same group went on to prescribe in the last four quarters, which is the
    best single guess for errors on a logarithmic scale. Small groups fall back to
    coarser ones. Nothing after ``as_of`` is read. With ``materialize`` (for example
    a reliable checkpoint) the facts are read once for all of these steps.
    """
    day = F.lit(as_of).cast("date")
    known = prescriptions.where((F.col("rx_date") <= day) & F.col("physician_id").isNotNull())
    visits = visits.where((F.col("visit_date") <= day) & F.col("physician_id").isNotNull())
    size = lambda c, steps: F.floor(F.log2(1 + F.col(c)) * steps)
    grouped = quarter_features(physicians, known, visits, as_of, (0, 1, 2, 3, 4)).select(
        "physician_id", "back", "later", size("recent", 1).alias("recent"),
        size("earlier", 1).alias("earlier"), "visited")
    if materialize:
        grouped = materialize(grouped)
    history = grouped.where(F.col("back") > 0)
    levels = [["recent", "earlier", "visited"], ["recent", "earlier"], ["recent"], []]
    sets = history.groupingSets([[F.col(c) for c in level] for level in levels], *levels[0])
    medians = sets.agg(F.grouping_id().alias("level"), F.count(F.lit(1)).alias("n"),
                       F.percentile_approx("later", 0.5, 10_000).alias("median"))
    medians = medians.where((F.col("n") >= LEAST_GROUP) | (F.col("level") == 7))
    predicted = grouped.where(F.col("back") == 0).select("physician_id", *levels[0])
    for i, (level, code) in enumerate(zip(levels[:3], (0, 1, 3), strict=True)):
        own = medians.where(F.col("level") == code).select(*level, F.col("median").alias(f"median_{i}"))
        predicted = predicted.join(own, level, "left")
    overall = medians.where(F.col("level") == 7).select("median").scalar()
    best = F.coalesce("median_0", "median_1", "median_2", overall, F.lit(0.0))
    return predicted.select("physician_id", best.alias("predicted_volume"))


def forecast_errors(forecast: DataFrame, prescriptions: DataFrame, visits: DataFrame,
                    as_of: str = "2023-08-24") -> DataFrame:
    """Mean logarithmic error of a forecast beside two simple ones, once the three months are known.

    The simple forecasts repeat each physician's last three months, or give everyone
    the median of what was prescribed.
    """
    actual = quarter_features(forecast, prescriptions, visits, as_of).join(forecast, "physician_id")
    median = actual.agg(F.percentile_approx("later", 0.5, 10_000).alias("m")).scalar()
    error = lambda guess: F.avg(F.abs(F.log1p(guess) - F.log1p("later")))
    return actual.agg(F.count(F.lit(1)).alias("physicians"),
                      error(F.col("predicted_volume")).alias("forecast_error"),
                      error(F.col("recent")).alias("repeat_error"), error(median).alias("median_error"))
