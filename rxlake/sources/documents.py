"""Document collections: read from a document store or from an export of it.

The schema is taken from the documents themselves: nested lists stay arrays
and records stay structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_collection(spark: SparkSession, connection_uri: str, database: str, collection: str,
                    schema: StructType | None = None) -> DataFrame:
    """Read a MongoDB collection through the MongoDB Spark connector (must be on the classpath)."""
    reader = (spark.read.format("mongodb")
              .option("connection.uri", connection_uri)
              .option("database", database)
              .option("collection", collection))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()


# Timestamps in JSON exports carry microseconds; Spark's default JSON pattern keeps milliseconds.
MICROSECOND_TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def read_export(spark: SparkSession, path: str, fmt: str = "json",
                schema: StructType | None = None, **options: str) -> DataFrame:
    """Read an export of a collection: JSON lines or Parquet files.

    JSON timestamps are read with microseconds unless ``options`` say otherwise.
    """
    if fmt == "json":
        options = {"timestampNTZFormat": MICROSECOND_TIMESTAMPS, **options}
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
