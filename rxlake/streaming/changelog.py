"""An idempotent table for streaming upserts: one partition of changes per micro-batch.

Each micro-batch writes its rows into ``changes/batch_id=<id>`` with dynamic
partition overwrite, so a replayed batch replaces exactly what it wrote
before. The current table is derived by keeping, per key, the row of the
latest batch (or what another merge rule makes of them, such as their sum).
The aggregates that do this combine map-side, so they never gather a key's
history in one task.

Compaction keeps reads bounded without deleting anything: it writes the
current table as a snapshot folder ``snapshots/upto=<id>``; readers start
from the newest snapshot whose write committed and add only the batches
written after it.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rxlake.sources.lake import child_folders, committed_path

BATCH_COLUMN = "batch_id"


def latest_per_key(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A merge rule: per key, the row written by the greatest batch."""
    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
        best = F.max(F.struct(F.col(BATCH_COLUMN), F.struct(*values).alias("row")))
        return (rows.groupBy(*keys).agg(best.alias("best"))
                .select(*keys, F.col(f"best.{BATCH_COLUMN}").alias(BATCH_COLUMN),
                        *[F.col(f"best.row.{c}").alias(c) for c in values]))
    return merge


def summed_per_key(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A merge rule for batches that hold increments: per key, the sum of each value."""
    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
        return rows.groupBy(*keys).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
                                       *[F.sum(c).alias(c) for c in values])
    return merge


class ChangelogTable:
    """Per-batch change partitions and compacted snapshots under ``path``.

    ``schema`` (the rows' columns, without ``batch_id``) lets an empty
    changelog, one no batch has written to yet, read as an empty table.
    """

    def __init__(self, path: str, schema: StructType | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.changes_path = posixpath.join(self.path, "changes")
        self.snapshots_path = posixpath.join(self.path, "snapshots")

    def write(self, changes: DataFrame, batch_id: int) -> None:
        (changes.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(self.changes_path))

    def writer(self, prepare: Callable[[DataFrame], DataFrame] | None = None):
        """A ``foreachBatch`` function writing each micro-batch (optionally reduced first)."""
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self.write(prepare(batch) if prepare else batch, batch_id)
        return write_batch

    def newest_snapshot(self, spark: SparkSession) -> int | None:
        """The batch id the newest committed snapshot covers, if any."""
        done = [int(name.split("=", 1)[1]) for name in child_folders(spark, self.snapshots_path)
                if name.startswith("upto=")
                and committed_path(spark, posixpath.join(self.snapshots_path, name))]
        return max(done) if done else None

    def _changes(self, spark: SparkSession) -> DataFrame:
        # Batch folders appear only when a batch's write commits (dynamic
        # partition overwrite moves them into place), so none means no change yet.
        written = [n for n in child_folders(spark, self.changes_path) if n.startswith(f"{BATCH_COLUMN}=")]
        if self.schema is not None and not written:
            fields = [*self.schema.fields, StructField(BATCH_COLUMN, LongType())]
            return spark.createDataFrame([], StructType(fields))
        return spark.read.parquet(self.changes_path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Rows to merge: the newest snapshot (as of its batch) and every later change."""
        changes = self._changes(spark)
        upto = self.newest_snapshot(spark)
        if upto is None:
            return changes
        snapshot = (spark.read.parquet(posixpath.join(self.snapshots_path, f"upto={upto}"))
                    .withColumn(BATCH_COLUMN, F.lit(upto).cast("long")))
        return snapshot.unionByName(changes.where(F.col(BATCH_COLUMN) > upto))

    def current(self, spark: SparkSession, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The merged table under ``merge`` (see :func:`latest_per_key`)."""
        return merge(self.read(spark))

    def latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """The newest version of every key: the row written by the greatest batch."""
        return self.current(spark, latest_per_key(keys)).drop(BATCH_COLUMN)

    def compact(self, spark: SparkSession, merge: Callable[[DataFrame], DataFrame]) -> int | None:
        """Write the merged table as a snapshot of every batch so far; return its batch id.

        A new folder is written each time and nothing is removed, so a stop
        part-way leaves an uncommitted folder that readers ignore.
        """
        upto = self._changes(spark).agg(F.max(BATCH_COLUMN)).first()[0]
        if upto is None or upto == self.newest_snapshot(spark):
            return upto
        merged = merge(self.read(spark).where(F.col(BATCH_COLUMN) <= upto))
        (merged.drop(BATCH_COLUMN).write.mode("overwrite")
         .parquet(posixpath.join(self.snapshots_path, f"upto={upto}")))
        return upto
