"""Source readers: JDBC option maps and document exports, without any server."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from rxlake.sources.documents import MICROSECOND_TIMESTAMPS, read_export
from rxlake.sources.lake import Lake
from rxlake.sources.relational import JdbcTable, jdbc_url
from rxlake.streaming.schemas import ITEM_DOCUMENTS
from tests.compare import data_dir


def test_jdbc_options_for_a_parallel_read():
    # Made-up connection settings for the test.
    table = JdbcTable(jdbc_url("postgresql", "db.example", 5432, "catalog"), "public.items",
                      user="reader", password="secret", partition_column="item_id",
                      lower_bound=1, upper_bound=1000, num_partitions=8)
    opts = table.options()
    assert opts["url"] == "jdbc:postgresql://db.example:5432/catalog"
    assert opts["driver"] == "org.postgresql.Driver"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == (
        "item_id", "1", "1000", "8")
    assert JdbcTable("jdbc:mysql://h:3306/d", "t").options()["driver"] == "com.mysql.cj.jdbc.Driver"


def test_jdbc_partitioned_read_needs_bounds():
    with pytest.raises(ValueError):
        JdbcTable("jdbc:mysql://h:3306/d", "t", partition_column="id").options()
    with pytest.raises(ValueError):
        jdbc_url("oracle", "h", 1, "d")


def test_document_export_round_trip_keeps_nesting(spark):
    docs = spark.read.parquet(os.path.join(data_dir("odd"), "item_documents.parquet"))
    folder = os.path.join(tempfile.mkdtemp(prefix="export-"), "docs")
    docs.write.option("timestampNTZFormat", MICROSECOND_TIMESTAMPS).json(folder)
    back = read_export(spark, folder, "json", ITEM_DOCUMENTS)
    assert back.schema == docs.schema
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0


def test_lake_replace_keeps_column_order_with_partitions(spark, lake_root):
    df = spark.createDataFrame([(1, "a", 2023, 1), (2, None, None, None)],
                               "id int, v string, year int, month int")
    lake = Lake(spark, lake_root)
    written = lake.replace(df, "curated", "t", partition_by=["year", "month"])
    assert written.schema == df.schema
    assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert lake.committed("curated", "t") and not lake.committed("curated", "missing")
    written2 = lake.replace(df.limit(1), "curated", "t", partition_by=["year", "month"])
    assert written2.count() == 1


def test_readers_and_writers_of_a_table_do_not_disturb_each_other(spark, lake_root):
    lake = Lake(spark, lake_root)
    lake.replace(spark.range(1000), "curated", "t")
    reader = lake.read("curated", "t")
    with ThreadPoolExecutor(3) as pool:
        writes = [pool.submit(lake.replace, spark.range(n), "curated", "t") for n in (10, 20, 30)]
        assert reader.count() == 1000
        assert sorted(w.result().count() for w in writes) == [10, 20, 30]
    assert reader.count() == 1000


def test_a_write_that_stops_leaves_the_old_table(spark, lake_root):
    lake = Lake(spark, lake_root)
    lake.replace(spark.range(5), "curated", "t")
    broken = spark.range(5).select(F.raise_error(F.lit("stopped for the test")).alias("id"))
    with pytest.raises(Exception, match="stopped for the test"):
        lake.replace(broken, "curated", "t")
    assert lake.read("curated", "t").count() == 5


def test_partitioned_read_takes_its_bounds_from_the_source(spark, monkeypatch):
    # Made-up connection settings; the database's answer to the bounds query is stubbed.
    table = JdbcTable("jdbc:postgresql://db.example:5432/catalog", "public.items")
    asked = []

    def fake_read(self, session):
        asked.append(self.options()["dbtable"])
        return session.createDataFrame([(3, 998)], "lo bigint, hi bigint")

    monkeypatch.setattr(JdbcTable, "read", fake_read)
    ranged = table.partitioned_by(spark, "item_id", 8)
    assert asked == ["(SELECT MIN(item_id) AS lo, MAX(item_id) AS hi FROM public.items) bounds"]
    opts = ranged.options()
    assert (opts["dbtable"], opts["partitionColumn"], opts["lowerBound"], opts["upperBound"],
            opts["numPartitions"]) == ("public.items", "item_id", "3", "999", "8")
