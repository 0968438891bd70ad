"""The lake: zone folders of Parquet tables on any Hadoop-compatible file system.

A table is addressed as ``<root>/<zone>/<table>``; the zones are ``raw`` (landed
as received), ``curated`` (cleaned) and ``marts`` (reports). Every write
makes a new snapshot of the whole table, and readers take the newest finished
one. Older snapshots stay until an operator removes them.
Object-store settings (endpoint, keys, path-style access) belong in the
session's ``spark.hadoop.fs.*`` configuration, supplied by the caller.
"""

from __future__ import annotations

import hashlib
import posixpath
import time
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ZONES = ("raw", "curated", "marts")
SNAPSHOTS = "snapshots"
# Where streams append a table's rows, and the end of a snapshot's name that stands for them.
STREAM = "stream"


def _join(root: str, *parts: str) -> str:
    return posixpath.join(root.rstrip("/"), *parts)


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(sc._jsc.hadoopConfiguration())


def committed_path(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds a finished write (its commit marker exists)."""
    marker, fs = _fs(spark, _join(path, "_SUCCESS"))
    return bool(fs.exists(marker))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    folder, fs = _fs(spark, path)
    if not fs.exists(folder):
        return []
    return [st.getPath().getName() for st in fs.listStatus(folder) if st.isDirectory()]


def files_tag(spark: SparkSession, path: str) -> str:
    """A short digest of the names, sizes and change times of all files under ``path``."""
    folder, fs = _fs(spark, path)
    if not fs.exists(folder):
        return "missing"
    files, found = fs.listFiles(folder, True), []
    while files.hasNext():
        st = files.next()
        found.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def read_source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``, the layout landing systems deliver."""
    return spark.read.parquet(_join(source_dir, f"{name}.parquet"))


def default_lake_root(spark: SparkSession, source_dir: str) -> str:
    """A lake folder per source folder, under ``spark.rxlake.root`` or the warehouse directory.

    On a cluster that folder must be one that all executors share. Keeping one
    lake per source keeps stream checkpoints and tables of different sources apart.
    """
    warehouse = spark.conf.get("spark.rxlake.root", None) or spark.conf.get("spark.sql.warehouse.dir")
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    base = posixpath.basename(source_dir.rstrip("/")) or "source"
    return _join(warehouse, "rxlake", f"{base}-{tag}")


class Lake:
    """Zone-addressed Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, zone: str, table: str) -> str:
        if zone not in ZONES and not zone.startswith("_"):
            raise ValueError(f"unknown zone {zone!r}; expected one of {ZONES}")
        return _join(self.root, zone, table)

    def snapshot(self, zone: str, table: str, source: str | None = None) -> str | None:
        """Folder of the table's newest finished snapshot, if there is one.

        With ``source``, only if that snapshot was made from the files of that tag.
        """
        folder = _join(self.path(zone, table), SNAPSHOTS)
        for name in sorted(child_folders(self.spark, folder), reverse=True):
            if committed_path(self.spark, _join(folder, name)):
                fits = source is None or name.split("-")[1] == source
                streamed = name.endswith(f"-{STREAM}")
                path = self.stream_path(zone, table) if streamed else _join(folder, name)
                return path if fits else None
        return None

    def read(self, zone: str, table: str, schema: StructType | None = None,
             source: str | None = None) -> DataFrame:
        """Read a table's newest snapshot; with ``schema``, in that order and those types."""
        path = self.snapshot(zone, table, source)
        if path is None:
            raise FileNotFoundError(f"no finished snapshot of {zone}/{table} in {self.root}")
        return self._load(path, schema)

    def _load(self, path: str, schema: StructType | None) -> DataFrame:
        if schema is None:
            return self.spark.read.parquet(path)
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def committed(self, zone: str, table: str, source: str | None = None) -> bool:
        """Whether the table has a finished snapshot (of the files of tag ``source``)."""
        return self.snapshot(zone, table, source) is not None

    def replace(self, df: DataFrame, zone: str, table: str,
                partition_by: Iterable[str] | None = None, source: str | None = None) -> DataFrame:
        """Replace the table whole with ``df`` and return the table as written.

        The rows go to a snapshot folder of their own, which readers take once
        it is complete. Jobs that read or replace the table meanwhile are not
        disturbed, and a write that stops part-way leaves the old table as it
        was. ``source`` names the files ``df`` was made from (:func:`files_tag`).
        With ``partition_by`` the rows are first rebalanced on those columns:
        adaptive execution sizes the write tasks, splitting a large partition
        value over several files and merging small ones, so the table gets
        neither one huge file per value nor a file per value and task.
        The returned frame reads the written files (same columns, order and
        types as ``df``), so later steps start from the stored snapshot
        instead of recomputing ``df``'s lineage.
        """
        cols = list(partition_by or [])
        if cols:
            df = df.hint("rebalance", *cols)
        writer = df.write
        if cols:
            writer = writer.partitionBy(*cols)
        name = f"{time.time_ns():020d}-{source or 'any'}-{uuid4().hex[:8]}"
        path = _join(self.path(zone, table), SNAPSHOTS, name)
        writer.parquet(path)
        return self._load(path, df.schema)

    def stream_path(self, zone: str, table: str) -> str:
        """Folder to which streams append the table's rows."""
        return _join(self.path(zone, table), STREAM)

    def take_stream(self, zone: str, table: str, schema: StructType, source: str) -> DataFrame:
        """Make the rows that streams have appended the table's newest snapshot, and return them.

        Nothing is copied: the snapshot is a mark that leads readers to the stream's folder,
        whose own log tells which files are complete. ``source`` names the landed files as
        they were before the stream started, so files that landed since are not taken as read.
        """
        name = f"{time.time_ns():020d}-{source}-{uuid4().hex[:8]}-{STREAM}"
        marker, fs = _fs(self.spark, _join(self.path(zone, table), SNAPSHOTS, name, "_SUCCESS"))
        fs.create(marker).close()
        return self._load(self.stream_path(zone, table), schema)

    def tables(self) -> list[tuple[str, str]]:
        """(zone, table) of every table that has a finished snapshot."""
        return [(zone, table) for zone in ZONES
                for table in child_folders(self.spark, _join(self.root, zone))
                if self.committed(zone, table)]

    def checkpoint_location(self, name: str) -> str:
        """Folder for a streaming query's offsets and state."""
        return _join(self.root, "_checkpoints", name)
