"""Streaming jobs of the lake: each runs its stream over what has landed and returns the result.

Each job reads the source folder as a landing folder (files named like the
raw table), keeps its checkpoint under the lake's ``_checkpoints`` folder and
runs with an available-now trigger: everything landed so far is processed,
then the query stops. Run again later and it resumes from its checkpoint.
``max_files_per_trigger`` bounds the files per micro-batch when a large
backlog has landed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from rxlake.operators import activity
from rxlake.plans import jobs
from rxlake.plans.context import JobContext
from rxlake.streaming import jobs as sj
from rxlake.streaming import schemas
from rxlake.streaming.changelog import ChangelogTable, latest_per_key, summed_per_key


def _run(query) -> None:
    query.awaitTermination()


def _append(ctx: JobContext, name: str, raw_name: str, table: str, schema: StructType,
            curated: Callable[[DataFrame], DataFrame], max_files: int | None) -> DataFrame:
    """Append what has landed to a curated table, which reports then read as its newest snapshot."""
    tag = ctx.source_tag(raw_name)
    rows = curated(sj.landing_stream(ctx.spark, ctx.source_dir, f"{raw_name}*.parquet", schema, max_files))
    _run(sj.append_curated(rows, ctx.lake.stream_path("curated", table), ctx.lake.checkpoint_location(name),
                           partition_by=jobs.CURATED_PARTITIONS))
    return ctx.lake.take_stream("curated", table, rows.schema, tag)


def stream_curate_visits(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append curated visits to ``curated/visits`` as raw visit files land.

    Landed files must not change: each is read once.
    """
    return _append(JobContext.of(spark, source_dir, lake_root), "stream_curate_visits", "field_visits",
                   "visits", schemas.RAW_VISITS, sj.curate_visits_stream, max_files_per_trigger)


def stream_curate_prescriptions(spark: SparkSession, source_dir: str,
                                lake_root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Append curated prescription rows to ``curated/prescriptions`` as files land.

    Landed files must not change: each is read once.
    """
    return _append(JobContext.of(spark, source_dir, lake_root), "stream_curate_prescriptions", "rx_records",
                   "prescriptions", schemas.RAW_PRESCRIPTIONS, sj.curate_prescriptions_stream,
                   max_files_per_trigger)


REPORT_SCHEMA = StructType([StructField("report", StringType()), StructField("row_count", LongType()),
                            StructField("total", DoubleType())])


def stream_report_refresh(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Catch up with landed visits and prescriptions, then rebuild the reports that use them.

    Visits and prescriptions are appended to the curated tables, so only new files are
    read; the registry is curated as a whole. The share reports, the score and the visit
    recommendations are each replaced whole, so a run that stops part-way leaves the old
    ones, and the next run ends like one that never stopped.
    """
    ctx = JobContext.of(spark, source_dir, lake_root)
    root = ctx.lake.root
    stream_curate_visits(spark, source_dir, root, max_files_per_trigger)
    stream_curate_prescriptions(spark, source_dir, root, max_files_per_trigger)
    jobs.curate_registry(spark, source_dir, root)
    reports = [
        ("yoy_by_specialty", jobs.yoy_by_specialty(spark, source_dir, root), "volume_cur"),
        ("yoy_by_state", jobs.yoy_by_state(spark, source_dir, root), "volume_cur"),
        ("physician_score", jobs.physician_score(spark, source_dir, root), "total_score"),
        ("visit_recommendations", ctx.lake.replace(jobs.visit_recommendations(spark, source_dir, root),
                                                   "marts", "visit_recommendations"), "volume_12m"),
    ]
    rows = [(name, *written.agg(F.count(F.lit(1)), F.sum(measure).cast("double")).first())
            for name, written, measure in reports]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def stream_monthly_volume_by_specialty(spark: SparkSession, source_dir: str,
                                       lake_root: str | None = None,
                                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running monthly volume per specialty: each batch stores its own sums, which add up when read.

    The stream keeps no state, and a batch that is replayed replaces what it had stored.
    """
    ctx = JobContext.of(spark, source_dir, lake_root)
    raw = sj.landing_stream(spark, source_dir, "rx_records*.parquet", schemas.RAW_PRESCRIPTIONS,
                            max_files_per_trigger)
    pairs = activity.specialty_pairs(ctx.registry())
    sums = lambda batch: sj.monthly_volume_by_specialty(batch, pairs)
    rows = sj.curate_prescriptions_stream(raw)
    changelog = ChangelogTable(ctx.lake.path("marts", "monthly_volume_by_specialty_sums"),
                               sums(rows).schema)
    _run(sj.upsert_changes(rows, changelog, ctx.lake.checkpoint_location("monthly_volume_by_specialty_sums"),
                           output_mode="append", prepare=sums))
    keys = ["specialty", "year", "month"]
    changelog.compact(spark, summed_per_key(keys))
    return changelog.current(spark, summed_per_key(keys)).select(*keys, "rx_rows", "volume")


def stream_daily_task_status(spark: SparkSession, source_dir: str,
                             lake_root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running status per workflow task and day, published per batch into a changelog table."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    runs = sj.landing_stream(spark, source_dir, "task_runs*.parquet", schemas.TASK_RUNS,
                            max_files_per_trigger)
    counts = sj.daily_task_counts(runs)
    changelog = ChangelogTable(ctx.lake.path("marts", "daily_task_status_changes"), counts.schema)
    _run(sj.upsert_changes(counts, changelog,
                           ctx.lake.checkpoint_location("stream_daily_task_status")))
    keys = ["dag_id", "task_id", "day"]
    changelog.compact(spark, latest_per_key(keys))
    latest = changelog.latest(spark, keys)
    return latest.select("dag_id", "task_id", "day", "n_allowed", "n_blocking").withColumn(
        "status", F.when(F.col("n_blocking") > 0, "blocked")
        .when(F.col("n_allowed") >= 1, "ready").otherwise("waiting"))


def stream_item_documents_upsert(spark: SparkSession, source_dir: str,
                                 lake_root: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge document revisions as they stream in; the result is the current catalogue.

    Each micro-batch stores its winning revisions per item in a changelog
    (idempotent on replay); after the stream has caught up, the merged target
    ``curated/item_documents_merged`` is rewritten from the changelog, which it
    never reads itself.
    """
    ctx = JobContext.of(spark, source_dir, lake_root)
    changelog = ChangelogTable(ctx.lake.path("curated", "item_documents_changes"),
                               schemas.ITEM_DOCUMENTS)
    docs = sj.landing_stream(spark, source_dir, "item_documents*.parquet", schemas.ITEM_DOCUMENTS,
                            max_files_per_trigger)
    _run(sj.upsert_changes(docs, changelog,
                           ctx.lake.checkpoint_location("stream_item_documents_upsert"),
                           output_mode="append", prepare=sj.reduce_documents))
    changelog.compact(spark, sj.merge_documents)
    return ctx.lake.replace(sj.current_documents(spark, changelog), "curated", "item_documents_merged")


def stream_daily_visits_watermarked(spark: SparkSession, source_dir: str,
                                    lake_root: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Effective visits per tenant and day in event time, days closed after three days."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    target = ctx.lake.path("marts", "daily_visits_watermarked")
    raw = sj.landing_stream(spark, source_dir, "field_visits*.parquet", schemas.RAW_VISITS,
                            max_files_per_trigger)
    daily = sj.daily_visits_watermarked(sj.curate_visits_stream(raw), "3 days")
    _run(sj.append_curated(daily, target, ctx.lake.checkpoint_location("stream_daily_visits_watermarked")))
    return spark.read.parquet(target)
