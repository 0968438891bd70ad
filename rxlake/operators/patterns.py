"""Patterns in prescribing: classes prescribed together, and lasting changes of a physician's level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _larger_sets(classes: Column) -> Column:
    """All sets of two and three members of a sorted array, each in order."""
    after = lambda i: F.slice(classes, i + 2, F.size(classes))
    pairs = F.flatten(F.transform(classes, lambda a, i: F.transform(after(i), lambda b: F.array(a, b))))
    triples = F.flatten(F.transform(pairs, lambda p: F.transform(
        F.filter(classes, lambda c: c > p[1]), lambda c: F.array(p[0], p[1], c))))
    return F.concat(pairs, triples)


def class_affinity(prescriptions: DataFrame, first: str = "2022-08-25", last: str = "2023-08-24",
                   least_percent: int = 5) -> DataFrame:
    """Sets of two or three product classes that at least ``least_percent`` of physicians hold.

    ``lift`` compares a set's share with what its classes would give by chance. Only
    classes that are common enough by themselves can be in such a set, so each physician
    is reduced to those; physicians with equal classes are counted together before sets
    are formed.
    """
    held = (prescriptions.where(F.col("rx_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
                                & F.col("physician_id").isNotNull() & F.col("product_class").isNotNull())
            .select("physician_id", "product_class").distinct())
    everyone = held.agg(F.count_distinct("physician_id")).scalar()
    common = lambda n: 100 * F.col(n) >= least_percent * everyone
    single = (held.groupBy("product_class").agg(F.count(F.lit(1)).alias("holders"))
              .where(common("holders")))
    baskets = (held.join(single, "product_class", "left_semi").groupBy("physician_id")
               .agg(F.sort_array(F.collect_list("product_class")).alias("held"))
               .groupBy("held").agg(F.count(F.lit(1)).alias("n")))
    sets = (baskets.select("n", F.explode(_larger_sets(F.col("held"))).alias("classes"))
            .groupBy("classes").agg(F.sum("n").alias("physicians")).where(common("physicians")))
    support = (F.col("physicians") / everyone).alias("support")
    chance = F.product(F.col("holders") / everyone)
    return (sets.withColumn("product_class", F.explode("classes")).join(single, "product_class")
            .groupBy("classes", "physicians").agg(chance.alias("chance"))
            .select("classes", "physicians", support, (support / F.col("chance")).alias("lift")))


# Costs closer than this share count as equal, and so do volumes whose spread is below it.
TIE = 1e-9


def cheapest_cuts(series: np.ndarray, shortest: int, penalty: float) -> list[list[int]]:
    """Where each row of ``series`` is best cut into stretches of a steady level.

    The cost is the squared distance from the stretches' means, plus for each cut
    ``penalty`` of that distance for the uncut row. Ties go to fewer, then to earlier cuts.
    """
    rows, n = series.shape
    centred = series - series.mean(axis=1, keepdims=True)
    total, square = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (centred, centred**2))

    def spread(i: int, j: int) -> np.ndarray:
        return np.maximum(square[:, j] - square[:, i] - (total[:, j] - total[:, i]) ** 2 / (j - i), 0)

    apart = {(i, j): spread(i, j) for i in range(n) for j in range(i + shortest, n + 1)}
    uncut = apart[0, n]
    fee = penalty * uncut
    # rest[k][i]: the least cost of what begins at i and has k more cuts.
    rest = [{i: apart[i, n] for i in range(n - shortest + 1)}]
    for _ in range(n // shortest - 1):
        rest.append({
            i: np.min([apart[i, j] + fee + rest[-1][j] for j in rest[-1] if j - i >= shortest], axis=0)
            for i in rest[-1] if i + shortest in rest[-1]
        })
    costs = np.array([level[0] for level in rest if 0 in level])
    limit = costs.min(axis=0) * (1 + TIE)
    number = np.argmax(costs <= limit, axis=0)
    steady = uncut <= (TIE * np.abs(series).max(axis=1)) ** 2
    found = []
    for row in range(rows):
        cuts, at, paid = [], 0, 0.0
        for left in range(0 if steady[row] else int(number[row]), 0, -1):
            for j in sorted(rest[left - 1]):
                if j - at >= shortest:
                    cost = paid + apart[at, j][row] + fee[row]
                    if cost + rest[left - 1][j][row] <= limit[row]:
                        break
            cuts.append(j)
            at, paid = j, cost
        found.append(cuts)
    return found


def volume_breaks(prescriptions: DataFrame, first_month: str = "2021-08-01", months: int = 24,
                  shortest: int = 3, penalty: float = 0.25) -> DataFrame:
    """Months in which a physician's monthly volume moved to another lasting level.

    Months without rows count as 0. Volumes are summed per physician and month by Spark;
    a physician is then one row of ``months`` numbers, and rows are cut in batches.
    """
    year, month = int(first_month[:4]), int(first_month[5:7])
    place = (F.col("year") - year) * 12 + F.col("month") - month
    monthly = (prescriptions.where(F.col("physician_id").isNotNull() & place.between(0, months - 1))
               .groupBy("physician_id", place.alias("m")).agg(F.sum("volume").alias("volume"))
               .groupBy("physician_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("m", "volume"))).alias("volumes")))
    filled = F.transform(F.sequence(F.lit(0), F.lit(months - 1)),
                         lambda m: F.coalesce(F.try_element_at("volumes", m), F.lit(0.0)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series = batch.column(1).flatten().to_numpy().reshape(-1, months)
            out = []
            ids = batch.column(0).to_pylist()
            for who, own, cuts in zip(ids, series, cheapest_cuts(series, shortest, penalty), strict=True):
                ends = [0, *cuts, months]
                levels = [float(own[a:b].mean()) for a, b in zip(ends, ends[1:])]
                out += [(who, at, *levels[i : i + 2]) for i, at in enumerate(cuts)]
            if out:
                arrays = [pa.array(x, t) for x, t in zip(
                    zip(*out, strict=True), (pa.string(), pa.int32(), pa.float64(), pa.float64()))]
                yield pa.RecordBatch.from_arrays(arrays, ["physician_id", "m", "level_before", "level_after"])

    breaks = monthly.select("physician_id", filled.alias("volumes")).mapInArrow(
        cut, "physician_id string, m int, level_before double, level_after double")
    return breaks.select("physician_id", F.add_months(F.lit(first_month).cast("date"), F.col("m")).alias("break_month"),
                         "level_before", "level_after")
