"""Queries without an exact answer, checked against brute force within their stated bounds."""

import pyspark.sql.functions as F

from rxlake.plans import jobs
from rxlake.plans.context import JobContext
from tests.compare import data_dir


def test_approx_activity_is_within_bounds_of_the_exact_count(spark, lake_root):
    src = data_dir("odd")
    approx = jobs.approx_monthly_activity(spark, src, lake_root)
    exact = jobs.monthly_activity(spark, src, lake_root)
    keys = ["specialty", "year", "month"]
    joined = approx.alias("a").join(exact.alias("e"), [F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys],
                                    "full")
    rows = joined.collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert abs(r["physicians_approx"] - r["physicians"]) <= 0.05 * r["physicians"] + 1
    same = approx.select(*keys, "visits", "rx_rows", "volume").exceptAll(
        exact.select(*keys, "visits", "rx_rows", "volume"))
    assert same.count() == 0


def test_approx_quantiles_fall_in_the_rank_window(spark, lake_root):
    src = data_dir("odd")
    got = {r["product_class"]: r for r in jobs.approx_volume_quantiles(spark, src, lake_root).collect()}
    rx = JobContext.of(spark, src, lake_root).prescriptions().where(F.col("year") == 2023)
    volumes = {}
    for r in rx.select("product_class", "volume").collect():
        volumes.setdefault(r[0], []).append(r[1])
    assert set(got) == set(volumes)
    for cls, values in volumes.items():
        values.sort()
        n = len(values)
        assert got[cls]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cls][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (cls, col, v)
            # One percent of the rows either side, but never less than one rank:
            # a window narrower than one rank holds no row at all in small classes.
            slack = max(1.0, 0.01 * n)
            lo, hi = q * n - slack, q * n + slack
            assert ranks[0] <= hi and ranks[-1] >= lo, (cls, col, ranks, lo, hi)


def test_category_model_beats_or_matches_the_majority(spark, lake_root):
    src = data_dir("odd")
    predictions = jobs.unvisited_category_model(spark, src, lake_root)
    lake = JobContext.of(spark, src, lake_root).lake
    report = lake.read("marts", "unvisited_category_model_report").first()
    assert report["accuracy"] >= report["baseline_accuracy"]
    assert report["holdout_rows"] > 0
    rows = predictions.collect()
    assert all(0.0 <= r["confidence"] <= 1.0 for r in rows)
    training = {r[0] for r in jobs.physician_golden_record(spark, src, lake_root)
                .select("category").distinct().collect() if r[0] is not None}
    assert {r["predicted_category"] for r in rows} <= training
    unvisited = {r[0] for r in jobs.unvisited_physicians(spark, src, lake_root).select("physician_id").collect()}
    assert {r["physician_id"] for r in rows} <= unvisited
    assert len(rows) == len({r["physician_id"] for r in rows})


def test_segments_cover_each_profiled_physician_once(spark, lake_root):
    src = data_dir("odd")
    segments = jobs.physician_clusters(spark, src, lake_root, k=4)
    rows = segments.collect()
    assert len(rows) == len({r["physician_id"] for r in rows})
    assert {r["segment"] for r in rows} <= set(range(4))
    assert all(r["volume_12m"] > 0 for r in rows)


def test_segment_profile_accounts_for_every_physician(spark, lake_root):
    src = data_dir("odd")
    profile = jobs.segment_profile(spark, src, lake_root, k=4).collect()
    clusters = jobs.physician_clusters(spark, src, lake_root, k=4)
    assert sum(r["physicians"] for r in profile) == clusters.count()
    for r in profile:
        assert 0.0 <= r["visited_share"] <= 1.0
        assert 1 <= len(r["top_classes"]) <= 3
