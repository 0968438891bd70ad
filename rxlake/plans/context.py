"""Shared wiring for jobs: where the lake is and how the curated inputs are built."""

from __future__ import annotations

import hashlib
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.functions.columns import year_text_filter
from rxlake.operators import curate
from rxlake.sources.lake import Lake, default_lake_root, files_tag, read_source_table


def report_schema(name: str, df: DataFrame) -> None:
    """Show a written table's columns and types, as every job reports them."""
    print(f"{name} schema: {df.schema.simpleString()}", file=sys.stderr)


def report_preview(name: str, df: DataFrame, n: int = 12) -> None:
    """Show the first ``n`` rows of an ordered result (a bounded top-n action)."""
    rows = df.limit(n).collect()
    print(f"{name} preview:", *(tuple(r) for r in rows), sep="\n", file=sys.stderr)


# Raw tables a source folder delivers, by the name landing systems give them.
RAW_TABLES = (
    "physician_registry", "field_visits", "rx_records", "item_catalog",
    "item_type_moves", "item_documents", "task_runs", "dag_runs",
)


@dataclass
class JobContext:
    """A session, the folder raw sources land in, and the lake jobs write to."""

    spark: SparkSession
    source_dir: str
    lake: Lake

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str, lake_root: str | None = None) -> "JobContext":
        root = lake_root or default_lake_root(spark, source_dir)
        return cls(spark, source_dir, Lake(spark, root))

    def raw(self, name: str) -> DataFrame:
        return read_source_table(self.spark, self.source_dir, name)

    def source_tag(self, name: str) -> str:
        """The tag of a raw table's files as they are now."""
        return files_tag(self.spark, f"{self.source_dir.rstrip('/')}/{name}.parquet")

    def facts_tag(self) -> str:
        """One tag for the files of the registry, the visits and the prescriptions together."""
        tags = [self.source_tag(n) for n in ("physician_registry", "field_visits", "rx_records")]
        return hashlib.sha1("".join(tags).encode()).hexdigest()[:16]

    # Curated inputs. A stored curated table is read when it was made from the
    # raw files as they are now: visits and prescriptions are partitioned by
    # year and month, so period filters prune whole folders. Otherwise the
    # curation is applied to the raw table on the fly; it is narrow, so it fuses
    # into the consumer's scan stage instead of costing a pass. Both ways give
    # the same rows.
    def _curated(self, table: str, raw: str, inline: DataFrame) -> DataFrame:
        if path := self.lake.snapshot("curated", table, self.source_tag(raw)):
            return self.spark.read.schema(inline.schema).parquet(path).select(*inline.columns)
        return inline

    def registry(self) -> DataFrame:
        inline = curate.curate_registry(self.raw("physician_registry"))
        return self._curated("registry", "physician_registry", inline)

    # ``years`` (first, last) tells which periods the caller will keep. On the
    # fly, the raw text is pre-filtered with a pushable string range; a stored
    # table is read only in the folders of those years and of unknown years (the
    # caller still filters).
    def _facts(self, table: str, raw: str, date: str, curated, years) -> DataFrame:
        rows = self.raw(raw)
        if not years:
            return self._curated(table, raw, curated(rows))
        facts = self._curated(table, raw, curated(rows.where(year_text_filter(date, *years))))
        return facts.where(F.col("year").isNull() | F.col("year").between(*years))

    def visits(self, years: tuple[int, int] | None = None) -> DataFrame:
        return self._facts("visits", "field_visits", "visited_at", curate.curate_visits, years)

    def prescriptions(self, years: tuple[int, int] | None = None) -> DataFrame:
        return self._facts("prescriptions", "rx_records", "prescribed_at",
                           curate.curate_prescriptions, years)

    def curated(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.registry(), self.visits(), self.prescriptions()

    def checkpoint_dir(self) -> str | None:
        """The session's checkpoint directory, if one is configured."""
        try:
            return self.spark.sparkContext.getCheckpointDir()
        except Exception:
            return self.spark.conf.get("spark.checkpoint.dir", None)

    def checkpointer(self):
        """``DataFrame.checkpoint`` when the session has a checkpoint directory, else None."""
        if self.checkpoint_dir():
            return lambda df: df.checkpoint(eager=True)
        return None

    def reuse(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` once for several consumers and cut its lineage.

        Uses a reliable checkpoint in the session's checkpoint directory (a
        shared folder on a cluster), so a lost executor does not recompute the
        inputs. Without a checkpoint directory the plan is returned as it is.
        """
        if self.checkpoint_dir():
            return df.checkpoint(eager=True)
        return df
