"""Properties on generated data (made up for the test): shortcuts equal their brute-force definitions."""

import pyspark.sql.functions as F
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window

from rxlake.operators import catalogue, growth
from rxlake.operators.curate import REGISTRY_COLUMNS
from rxlake.operators.ranking import rank_within_groups

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
keys = st.sampled_from(["1SP", "2SP", "3RJ", None])
specialties = st.sampled_from(["A", "B", None])
months = st.integers(1, 3)
years = st.sampled_from([2022, 2023])


def registry_frame(spark, rows):
    data = [tuple({"physician_id": k, "specialty": s, "state": s, "prof_id": i}.get(c)
                  for c in REGISTRY_COLUMNS) for i, (k, s) in enumerate(rows)]
    schema = ", ".join(f"{c} {'bigint' if c == 'prof_id' else 'int' if c == 'category_code' else 'string'}"
                       for c in REGISTRY_COLUMNS)
    return spark.createDataFrame(data, schema)


@SETTINGS
@given(reg=st.lists(st.tuples(keys, specialties), min_size=1, max_size=8),
       vis=st.lists(st.tuples(keys, years, months, st.booleans()), max_size=10),
       rx=st.lists(st.tuples(keys, years, months, st.integers(1, 50)), max_size=12))
def test_pre_aggregated_report_equals_direct_join(spark, reg, vis, rx):
    registry = registry_frame(spark, reg)
    visits = spark.createDataFrame(
        [(k, y, m, 7 if has_id else None) for k, y, m, has_id in vis],
        "physician_id string, year int, month int, visit_id bigint")
    prescriptions = spark.createDataFrame([(k, y, m, float(v)) for k, y, m, v in rx],
                                          "physician_id string, year int, month int, volume double")
    got = growth._combined_groups(registry, visits, prescriptions, "specialty", [2022, 2023])
    direct = (registry.alias("r").join(visits.alias("v"), F.col("r.physician_id") == F.col("v.physician_id"))
              .where(F.col("v.year").isNotNull() & F.col("v.month").isNotNull())
              .join(prescriptions.alias("p"), F.col("v.physician_id") == F.col("p.physician_id"))
              .where(F.col("p.year").isin(2022, 2023))
              .groupBy(F.col("r.specialty").alias("dim"), F.col("p.year").alias("year"),
                       F.col("p.month").alias("month"))
              .agg(F.count_distinct("r.physician_id").alias("physicians"),
                   F.count("v.visit_id").alias("visits"), F.sum("p.volume").alias("volume")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["big", "big", "big", "x", None]),
                               st.integers(0, 5), st.text(min_size=1, max_size=3)),
                     min_size=1, max_size=40, unique_by=lambda t: t[2]))
def test_distributed_rank_equals_window_rank(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int, id string")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = rank_within_groups(df, ["g"], order, partitions=4,
                             materialize=lambda d: d.checkpoint(eager=True))
    expected = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))) \
                 .withColumn("group_size", F.count(F.lit(1)).over(Window.partitionBy("g")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


@SETTINGS
@given(forms=st.lists(st.sampled_from([None, "[]", "oops", '[{"name":"a"}]',
                                       '[{"name":"a","url":"u"},{"name":"b"}]', '{"name":"x"}']),
                      min_size=1, max_size=10))
def test_flattening_forms_keeps_every_item(spark, forms):
    raw = spark.createDataFrame([(i, "n", 1, 1, 1, "t", f) for i, f in enumerate(forms)],
                                "item_id bigint, item_name string, experience int, height int, "
                                "weight int, item_type string, forms string")
    items = catalogue.land_items(raw)
    expected = sum(max(1, len(r["forms"] or [])) for r in items.collect())
    flat = catalogue.item_forms(items)
    assert flat.count() == expected
    assert flat.select("item_id").distinct().count() == len(forms)


@SETTINGS
@given(rx=st.lists(st.tuples(keys, months, st.integers(1, 50)), min_size=1, max_size=15))
def test_corrected_shares_sum_to_100(spark, rx):
    registry = registry_frame(spark, [("1SP", "A"), ("2SP", "B"), ("3RJ", None)])
    visits = spark.createDataFrame([(k, 2023, m, 1) for k, m, _ in rx] + [(k, 2022, m, 1) for k, m, _ in rx],
                                   "physician_id string, year int, month int, visit_id bigint")
    prescriptions = spark.createDataFrame([(k, 2023, m, float(v)) for k, m, v in rx],
                                          "physician_id string, year int, month int, volume double")
    report = growth.yoy_share(registry, visits, prescriptions, "specialty", options=growth.CORRECTED)
    for r in report.groupBy("month").agg(F.sum("share_cur").alias("s")).collect():
        assert r["s"] is None or abs(r["s"] - 100.0) < 1e-9


def test_results_do_not_depend_on_partitioning(spark, lake_root):
    from rxlake.plans import jobs
    from tests.compare import data_dir, spark_rows

    src = data_dir("odd")
    chosen = [jobs.yoy_by_specialty, jobs.physician_score_per_record, jobs.prescriber_deciles,
              jobs.monthly_activity, jobs.tenant_overlap]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(spark_rows(job(spark, src, lake_root)), key=str) for job in chosen])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(*results):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert all((u == v) or (isinstance(u, float) and abs(u - v) <= 1e-9 * max(1, abs(u)))
                       for u, v in zip(x, y))
