"""Streams over a landing folder: restarts, replays and late data."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from rxlake.operators import curate
from rxlake.plans import jobs, streams
from rxlake.plans.context import JobContext
from rxlake.streaming import jobs as sj
from rxlake.streaming import schemas
from rxlake.streaming.changelog import ChangelogTable, latest_per_key
from tests.compare import data_dir


def land(folder, name, table):
    pq.write_table(table, os.path.join(folder, name))


def test_curated_stream_resumes_without_loss_or_repeats(spark):
    raw = pq.read_table(os.path.join(data_dir("odd"), "field_visits.parquet"))
    n = raw.num_rows
    work = tempfile.mkdtemp(prefix="stream-")
    landing, target, ckpt = (os.path.join(work, d) for d in ("landing", "target", "ckpt"))
    os.makedirs(landing)
    land(landing, "field_visits_000.parquet", raw.slice(0, n // 3))
    land(landing, "field_visits_001.parquet", raw.slice(n // 3, n // 3))

    def run():
        stream = sj.landing_stream(spark, landing, "field_visits*.parquet", schemas.RAW_VISITS, 1)
        sj.append_curated(sj.curate_visits_stream(stream), target, ckpt).awaitTermination()

    run()
    land(landing, "field_visits_002.parquet", raw.slice(2 * (n // 3)))
    run()
    run()  # nothing new: no rows may be written twice
    expected = curate.curate_visits(spark.read.parquet(os.path.join(data_dir("odd"), "field_visits.parquet")))
    got = spark.read.parquet(target)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_monthly_volume_adds_up_over_batches_and_restarts(spark, lake_root, tmp_path):
    rows = pq.read_table(os.path.join(data_dir("odd"), "rx_records.parquet"))
    land(tmp_path, "physician_registry.parquet",
         pq.read_table(os.path.join(data_dir("odd"), "physician_registry.parquet")))
    third = rows.num_rows // 3
    land(tmp_path, "rx_records_0.parquet", rows.slice(0, third))
    land(tmp_path, "rx_records_1.parquet", rows.slice(third, third))
    streams.stream_monthly_volume_by_specialty(spark, str(tmp_path), lake_root, 1)
    land(tmp_path, "rx_records_2.parquet", rows.slice(2 * third))
    streams.stream_monthly_volume_by_specialty(spark, str(tmp_path), lake_root, 1)
    got = streams.stream_monthly_volume_by_specialty(spark, str(tmp_path), lake_root, 1)
    whole = streams.stream_monthly_volume_by_specialty(spark, data_dir("odd"), f"{lake_root}/whole")
    plain = lambda df: {(r.specialty, r.year, r.month): (r.rx_rows, round(r.volume, 3)) for r in df.collect()}
    assert plain(got) == plain(whole) != {}


def test_streams_read_a_table_stored_as_a_folder(spark, lake_root, tmp_path):
    runs = pq.read_table(os.path.join(data_dir("odd"), "task_runs.parquet"))
    half, folder = runs.num_rows // 2, tmp_path / "task_runs.parquet"
    folder.mkdir()
    land(folder, "part-0.parquet", runs.slice(0, half))
    streams.stream_daily_task_status(spark, str(tmp_path), lake_root)
    land(folder, "part-1.parquet", runs.slice(half))
    got = streams.stream_daily_task_status(spark, str(tmp_path), lake_root)
    whole = streams.stream_daily_task_status(spark, data_dir("odd"), f"{lake_root}/whole")
    assert got.count() == whole.count() > 0
    assert got.exceptAll(whole).count() == 0


def test_changelog_replay_is_idempotent_and_compacts(spark):
    table = ChangelogTable(os.path.join(tempfile.mkdtemp(prefix="changelog-"), "t"))
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    table.write(first, 0)
    second = spark.createDataFrame([("a", 5)], "k string, v int")
    table.write(second, 1)
    table.write(second, 1)  # a replayed batch rewrites its own partition only
    got = {r["k"]: r["v"] for r in table.latest(spark, ["k"]).collect()}
    assert got == {"a": 5, "b": 2}
    assert table.read(spark).count() == 3

    assert table.compact(spark, latest_per_key(["k"])) == 1
    assert table.newest_snapshot(spark) == 1 and table.read(spark).count() == 2
    table.write(spark.createDataFrame([("b", 7), ("c", 1)], "k string, v int"), 2)
    got = {r["k"]: r["v"] for r in table.latest(spark, ["k"]).collect()}
    assert got == {"a": 5, "b": 7, "c": 1}
    assert table.compact(spark, latest_per_key(["k"])) == 2
    assert table.compact(spark, latest_per_key(["k"])) == 2  # nothing new: no new snapshot
    assert {r["k"]: r["v"] for r in table.latest(spark, ["k"]).collect()} == got
    assert table.read(spark).count() == 3


def test_document_upsert_ignores_stale_revisions_and_replays(spark):
    work = tempfile.mkdtemp(prefix="docs-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    schema = schemas.ITEM_DOCUMENTS
    docs = spark.read.parquet(os.path.join(data_dir("odd"), "item_documents.parquet"))
    table = pq.read_table(os.path.join(data_dir("odd"), "item_documents.parquet"))
    half = table.num_rows // 2
    # Newer revisions may land before older ones; the merge must not care.
    land(landing, "item_documents_b.parquet", table.slice(half))
    changelog = ChangelogTable(os.path.join(work, "changes"))
    ckpt = os.path.join(work, "ckpt")

    def run():
        stream = sj.landing_stream(spark, landing, "item_documents*.parquet", schema, 1)
        sj.upsert_changes(stream, changelog, ckpt, output_mode="append",
                          prepare=sj.reduce_documents).awaitTermination()

    run()
    land(landing, "item_documents_c.parquet", table.slice(0, half))
    run()
    from rxlake.operators.catalogue import current_documents
    expected = current_documents(docs)
    got = sj.current_documents(spark, changelog)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_watermark_closes_days_and_drops_late_rows(spark):
    work = tempfile.mkdtemp(prefix="wm-")
    landing, target, ckpt = (os.path.join(work, d) for d in ("landing", "target", "ckpt"))
    os.makedirs(landing)
    names = schemas.RAW_VISITS.fieldNames()

    def visits(days):
        # Made-up effective visits of one tenant, one row per listed day.
        rows = [{"reg_no": "1", "reg_state": "SP", "visited_at": d, "effective": "S", "visit_id": i,
                 "prof_id": 1, "recorded_on": d, "visit_type": "REMOTE", "tenant": "T01"}
                for i, d in enumerate(days)]
        return pa.Table.from_pylist(rows).select(names)

    def run():
        stream = sj.landing_stream(spark, landing, "field_visits*.parquet", schemas.RAW_VISITS, 1)
        daily = sj.daily_visits_watermarked(sj.curate_visits_stream(stream), "3 days")
        sj.append_curated(daily, target, ckpt).awaitTermination()

    land(landing, "field_visits_1.parquet", visits(["2023-01-10"] * 5 + ["2023-01-20"] * 3))
    run()
    land(landing, "field_visits_2.parquet", visits(["2023-01-05"] * 2 + ["2023-01-19"]))
    run()
    got = {(r["day"], r["visits"]) for r in spark.read.parquet(target).collect()}
    assert got == {(dt.date(2023, 1, 10), 5)}  # 2023-01-05 came after its day closed
    land(landing, "field_visits_3.parquet", visits(["2023-02-01"]))
    run()
    got = {(r["day"], r["visits"]) for r in spark.read.parquet(target).collect()}
    assert got == {(dt.date(2023, 1, 10), 5), (dt.date(2023, 1, 19), 1), (dt.date(2023, 1, 20), 3)}


def test_running_task_status_matches_batch_counts(spark):
    work = tempfile.mkdtemp(prefix="status-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    runs = pq.read_table(os.path.join(data_dir("odd"), "task_runs.parquet"))
    n = runs.num_rows
    for i in range(3):
        land(landing, f"task_runs_{i}.parquet", runs.slice(i * (n // 3), n // 3 if i < 2 else None))
    changelog = ChangelogTable(os.path.join(work, "changes"))
    stream = sj.landing_stream(spark, landing, "task_runs*.parquet", schemas.TASK_RUNS, 1)
    sj.upsert_changes(sj.daily_task_counts(stream), changelog,
                      os.path.join(work, "ckpt")).awaitTermination()
    got = changelog.latest(spark, ["dag_id", "task_id", "day"])
    from rxlake.operators.runlog import daily_cell_counts
    expected = daily_cell_counts(spark.read.parquet(os.path.join(data_dir("odd"), "task_runs.parquet")),
                                 ["dag_id", "task_id"]).drop("status")
    cols = ["dag_id", "task_id", "day", "n_allowed", "n_blocking"]
    assert got.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert got.count() == expected.count()
    assert changelog.read(spark).select("batch_id").distinct().count() == 3


REPORTS = {"yoy_by_specialty": "volume_cur", "yoy_by_state": "volume_cur", "physician_score": "total_score",
           "visit_recommendations": "volume_12m"}


def test_reports_stay_current_through_restarts_replays_and_batch_runs(spark, lake_root, tmp_path):
    whole = {t: pq.read_table(os.path.join(data_dir("odd"), f"{t}.parquet"))
             for t in ("physician_registry", "field_visits", "rx_records")}
    land(tmp_path, "physician_registry.parquet", whole.pop("physician_registry"))
    for table, rows in whole.items():
        (tmp_path / f"{table}.parquet").mkdir()
        land(tmp_path / f"{table}.parquet", "part-0.parquet", rows.slice(0, rows.num_rows // 2))
    source = str(tmp_path)
    early = streams.stream_report_refresh(spark, source, lake_root, 1).collect()
    for table, rows in whole.items():
        rest = rows.slice(rows.num_rows // 2)
        land(tmp_path / f"{table}.parquet", "part-1.parquet", rest.slice(0, 100))
        land(tmp_path / f"{table}.parquet", "part-2.parquet", rest.slice(100))
    # A batch refresh in between reads the new files before the stream does.
    jobs.refresh_curated_zone(spark, source, lake_root)
    late = streams.stream_report_refresh(spark, source, lake_root, 1).collect()
    again = streams.stream_report_refresh(spark, source, lake_root).collect()
    assert [r.report for r in late] == list(REPORTS) and early != late
    plain = f"{lake_root}/plain"
    for row, repeated in zip(late, again):
        rows = getattr(jobs, row.report)(spark, data_dir("odd"), plain).collect()
        total = sum(r[REPORTS[row.report]] or 0 for r in rows)
        for found in (row, repeated):
            assert found.row_count == len(rows) and abs(found.total - total) <= 1e-9 * abs(total)
    ctx = JobContext.of(spark, source, lake_root)
    assert ctx.lake.snapshot("curated", "visits").endswith("/stream")
    assert ctx.visits().count() == jobs.curate_visits(spark, data_dir("odd"), plain).count()


def test_preview_reads_the_stored_score_only_while_it_fits(spark, lake_root, tmp_path):
    for table in ("physician_registry", "field_visits", "rx_records"):
        land(tmp_path, f"{table}.parquet", pq.read_table(os.path.join(data_dir("odd"), f"{table}.parquet")))
    preview = lambda: jobs.score_preview_top12(spark, str(tmp_path), lake_root)
    fresh = preview().collect()
    jobs.physician_score(spark, str(tmp_path), lake_root)
    stored = preview()
    assert "physician_score/snapshots" in "".join(stored.inputFiles()) and stored.collect() == fresh
    visits = pq.read_table(os.path.join(data_dir("odd"), "field_visits.parquet"))
    land(tmp_path, "field_visits.parquet", visits.slice(0, 50))
    assert "physician_score/snapshots" not in "".join(preview().inputFiles())
