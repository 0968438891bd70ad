"""Relational sources read over JDBC, whole tables, optionally in parallel ranges.

Connection settings always come from the caller; nothing here names a host or
a credential. Without partition bounds Spark reads a table in one task, so
give ``partition_column`` and its bounds for large tables.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

# JDBC driver classes of the stores the landing jobs read.
DRIVERS = {
    "postgresql": "org.postgresql.Driver",
    "mysql": "com.mysql.cj.jdbc.Driver",
    "derby": "org.apache.derby.jdbc.EmbeddedDriver",
}


def jdbc_url(kind: str, host: str, port: int, database: str) -> str:
    """URL for a PostgreSQL or MySQL server."""
    if kind not in ("postgresql", "mysql"):
        raise ValueError(f"unsupported store {kind!r}")
    return f"jdbc:{kind}://{host}:{port}/{database}"


@dataclass(frozen=True)
class JdbcTable:
    """A whole table of a relational store, with optional range partitioning."""

    url: str
    table: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None
    fetch_size: int = 10000

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "dbtable": self.table, "fetchsize": str(self.fetch_size)}
        kind = self.url.split(":")[1] if self.url.startswith("jdbc:") else ""
        driver = self.driver or DRIVERS.get(kind)
        if driver:
            opts["driver"] = driver
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.partition_column:
            if None in (self.lower_bound, self.upper_bound, self.num_partitions):
                raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
            opts.update({
                "partitionColumn": self.partition_column,
                "lowerBound": str(self.lower_bound),
                "upperBound": str(self.upper_bound),
                "numPartitions": str(self.num_partitions),
            })
        return opts

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("jdbc").options(**self.options()).load()

    def partitioned_by(self, spark: SparkSession, column: str, num_partitions: int) -> "JdbcTable":
        """The same table read in ``num_partitions`` ranges of ``column``.

        The bounds come from one ``min``/``max`` query that the database
        answers itself; only those two numbers reach the driver. Rows outside
        the bounds are still read (the first and last ranges are open).
        """
        probe = replace(self, table=f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi "
                                    f"FROM {self.table}) bounds",
                        partition_column=None, lower_bound=None, upper_bound=None,
                        num_partitions=None)
        row = probe.read(spark).first()
        if row is None or row["lo"] is None:
            return self
        return replace(self, partition_column=column, lower_bound=int(row["lo"]),
                       upper_bound=int(row["hi"]) + 1, num_partitions=num_partitions)
