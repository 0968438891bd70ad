"""Schema reports and SQL over the lake's zones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

SCHEMA_REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("position", IntegerType()),
    StructField("column_name", StringType()),
    StructField("data_type", StringType()),
])


def schema_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per top-level column of each table: position, name and SQL type text.

    Only the schemas (file footers) are read, never the rows.
    """
    rows = [
        (name, i, field.name, field.dataType.simpleString())
        for name, df in tables.items()
        for i, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMA_REPORT_SCHEMA)


def sql_over_zones(spark: SparkSession, views: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Expose each frame as a temporary view under its name and run ``sql`` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
