"""Exact ranks within groups without putting a whole group into one task.

A window partitioned by the group key sorts each group inside one task, which
fails when one group holds a large share of the rows. Here the rows are
range-partitioned on (group, order) instead, so a large group spreads over
many tasks; each task ranks its slice, and a small table of slice sizes (at
most one row per slice and group) gives every slice its offset.

Range bounds are sampled each time a range shuffle runs, so the sliced rows
must be materialised once (``materialize``, e.g. a reliable checkpoint) before
their sizes and ranks are combined. Without it the exact per-group window is
used instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within_groups(df: DataFrame, group_cols: list[str], order: list[Column],
                       partitions: int | None = None,
                       materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``rank`` (1-based position within the group under ``order``) and ``group_size``.

    ``order`` must make the position unique within a group (add a key as the
    last tie-breaker), so the result is deterministic.
    """
    if materialize is None:
        by_group = Window.partitionBy(*group_cols)
        return df.select(
            *df.columns,
            F.row_number().over(by_group.orderBy(*order)).cast("long").alias("rank"),
            F.count(F.lit(1)).over(by_group).cast("long").alias("group_size"),
        )
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_keys = ["_slice", *group_cols]
    sliced = materialize(
        df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_local_rank",
                    F.row_number().over(Window.partitionBy(*slice_keys).orderBy(*order))))
    sizes = sliced.groupBy(*slice_keys).agg(F.max("_local_rank").alias("_slice_size"))
    by_group = Window.partitionBy(*group_cols)
    offsets = sizes.select(
        *[F.col(c).alias(f"_o{c}") for c in slice_keys],
        (F.sum("_slice_size").over(by_group.orderBy("_slice")
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_slice_size")).alias("_offset"),
        F.sum("_slice_size").over(by_group).alias("group_size"),
    )
    cond = None
    for c in slice_keys:
        eq = F.col(c).eqNullSafe(F.col(f"_o{c}"))
        cond = eq if cond is None else cond & eq
    return sliced.join(offsets, cond, "inner").select(
        *df.columns,
        (F.col("_offset") + F.col("_local_rank")).cast("long").alias("rank"),
        F.col("group_size").cast("long").alias("group_size"),
    )
