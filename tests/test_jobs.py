"""Jobs that write the lake: reruns, gating and written tables."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rxlake.plans import jobs
from rxlake.plans.context import RAW_TABLES, JobContext
from rxlake.sources.lake import Lake
from tests.compare import data_dir


def test_curation_rerun_gives_the_same_tables(spark, lake_root):
    first = {r["table_name"]: (r["rows_in"], r["rows_out"])
             for r in jobs.refresh_curated_zone(spark, data_dir("odd"), lake_root).collect()}
    second = {r["table_name"]: (r["rows_in"], r["rows_out"])
              for r in jobs.refresh_curated_zone(spark, data_dir("odd"), lake_root).collect()}
    assert first == second
    lake = Lake(spark, lake_root)
    for table, (_, rows_out) in first.items():
        assert lake.read("curated", table).count() == rows_out
    assert first["visits"][1] < first["visits"][0]


def test_catalog_refresh_writes_eight_tables(spark, lake_root):
    got = {r["table_name"]: r["row_count"] for r in jobs.catalog_refresh(spark, data_dir("odd"), lake_root).collect()}
    assert len(got) == 8
    again = {r["table_name"]: r["row_count"] for r in jobs.catalog_refresh(spark, data_dir("odd"), lake_root).collect()}
    assert got == again


def source_with_runs(states):
    """A copy of the odd source folder whose task log holds only ``states`` for 2023-08-24."""
    folder = tempfile.mkdtemp(prefix="source-")
    for t in RAW_TABLES:
        if t != "task_runs":
            shutil.copy(os.path.join(data_dir("odd"), f"{t}.parquet"), folder)
    when = dt.datetime(2023, 8, 24, 3, 0)
    # Made-up scheduler runs of the curation tasks.
    rows = [{"dag_id": "curation_daily", "task_id": task, "run_at": when, "state": state,
             "try_number": 1, "started_at": when, "ended_at": when} for task, state in states]
    pq.write_table(pa.Table.from_pylist(rows), os.path.join(folder, "task_runs.parquet"))
    return folder


def test_reports_rebuild_only_when_curation_is_ready(spark, lake_root):
    ready = source_with_runs([("curate_registry", "success"), ("curate_visits", "success"),
                              ("curate_prescriptions", "success")])
    got = {r["report"]: (r["gate"], r["row_count"]) for r in jobs.gated_report_refresh(spark, ready, lake_root).collect()}
    lake = Lake(spark, lake_root)
    assert {g for g, _ in got.values()} == {"ready"}
    assert got["physician_score"][1] == lake.read("marts", "physician_score").count()

    blocked = source_with_runs([("curate_registry", "success"), ("curate_visits", "failed"),
                                ("curate_visits", "success"), ("curate_prescriptions", "success")])
    before = lake.read("marts", "yoy_by_state").count()
    got = {r["report"]: (r["gate"], r["row_count"]) for r in jobs.gated_report_refresh(spark, blocked, lake_root).collect()}
    assert got == {"yoy_by_specialty": ("blocked", None), "yoy_by_state": ("blocked", None),
                   "physician_score": ("blocked", None)}
    assert lake.read("marts", "yoy_by_state").count() == before

    waiting = source_with_runs([("curate_registry", "success"), ("curate_visits", "running")])
    got = {r["gate"] for r in jobs.gated_report_refresh(spark, waiting, tempfile.mkdtemp()).collect()}
    assert got == {"waiting"}


def test_schema_report_spells_nested_types(spark):
    rows = {(r["table_name"], r["column_name"]): r["data_type"]
            for r in jobs.schema_report(spark, data_dir("odd")).collect()}
    assert rows[("item_documents", "forms")] == "array<struct<name:string,url:string>>"
    assert rows[("item_documents", "stats")] == "struct<hp:int,attack:int,defense:int,speed:int>"
    assert rows[("task_runs", "run_at")] == "timestamp_ntz"
    assert rows[("physician_registry", "prof_id")] == "bigint"


def test_sql_over_zones_reaches_every_zone(spark):
    got = {r["zone"] for r in jobs.sql_over_zones(spark, data_dir("odd")).collect()}
    assert got == {"raw", "curated", "marts"}


def test_zone_census_matches_direct_counts(spark, lake_root):
    from rxlake.operators import growth
    src = data_dir("odd")
    got = {r["table_name"]: (r["row_count"], r["volume"])
           for r in jobs.sql_over_zones(spark, src, lake_root).collect()}
    ctx = JobContext.of(spark, src, lake_root)
    raw = ctx.raw("rx_records").agg(F.count(F.lit(1)), F.sum("volume")).first()
    cur = ctx.prescriptions().agg(F.count(F.lit(1)), F.sum("volume")).first()
    y23 = ctx.prescriptions().where("year = 2023").agg(F.count(F.lit(1)), F.sum("volume")).first()
    marts = growth.yoy_share(*ctx.curated(), "specialty", options=growth.ShareOptions(align_periods=True))
    mrow = marts.agg(F.count(F.lit(1)), F.sum("volume_cur")).first()
    for name, (n, v) in [("rx_records", raw), ("prescriptions", cur), ("prescriptions_2023", y23),
                         ("yoy_by_specialty_aligned", mrow)]:
        assert got[name][0] == n and abs(got[name][1] - v) <= 1e-6 * max(1.0, abs(v))


def test_schema_report_is_the_stored_schema(spark):
    rows = jobs.schema_report(spark, data_dir("odd")).collect()
    ctx = JobContext.of(spark, data_dir("odd"))
    for table in RAW_TABLES:
        stored = ctx.raw(table).schema
        mine = sorted((r["position"], r["column_name"], r["data_type"]) for r in rows
                      if r["table_name"] == table)
        assert mine == [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(stored.fields, 1)]


def test_reports_show_a_twelve_row_preview(spark, lake_root, capfd):
    jobs.yoy_by_state(spark, data_dir("odd"), lake_root)
    shown = capfd.readouterr().err.split("yoy_by_state preview:\n")[1]
    assert len([line for line in shown.splitlines() if line.startswith("(")]) == 12


def test_results_follow_a_changed_source(spark, lake_root, tmp_path):
    for name in RAW_TABLES:
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    source = str(tmp_path)
    jobs.refresh_curated_zone(spark, source, lake_root)
    jobs.physician_score(spark, source, lake_root)
    before = jobs.physician_monthly_summary(spark, source, lake_root).agg(F.sum("rx_rows")).first()[0]
    top = jobs.score_preview_top12(spark, source, lake_root).collect()
    more = spark.read.parquet(f"{data_dir('odd')}/rx_records.parquet")
    more.write.mode("append").parquet(f"{source}/rx_records.parquet")
    registry = spark.read.parquet(f"{data_dir('odd')}/physician_registry.parquet")
    keep = registry.where(F.col("prof_id") % 2 == 0)
    keep.write.mode("overwrite").parquet(f"{source}/physician_registry.parquet")
    after = jobs.physician_monthly_summary(spark, source, lake_root).agg(F.sum("rx_rows")).first()[0]
    assert after == 2 * before
    assert jobs.score_preview_top12(spark, source, lake_root).collect() != top


def test_sql_reads_a_table_that_only_the_lake_holds(spark, lake_root):
    jobs.quarantine_visits(spark, data_dir("odd"), lake_root)
    got = jobs.sql_over_zones(spark, data_dir("odd"), lake_root,
                              "SELECT count(*) FROM curated_visits_quarantine").first()[0]
    assert got == jobs.quarantine_visits(spark, data_dir("odd"), lake_root).count()
