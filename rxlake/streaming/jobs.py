"""Streaming queries over a landing folder.

Each builder returns a started ``StreamingQuery``; pass ``available_now=True``
to process everything that has landed and stop (a scheduled catch-up run),
or a processing-time interval to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rxlake.operators import catalogue, curate, runlog
from rxlake.streaming.changelog import ChangelogTable


def landing_stream(spark: SparkSession, landing_dir: str, file_glob: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the tables matching ``file_glob`` in ``landing_dir``, as they land.

    A table may be a Parquet file or a folder of them; new files are found either way.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{file_glob}")


def _start(writer, checkpoint: str, available_now: bool, interval: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer


def append_curated(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                   interval: str | None = None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append curated rows to a Parquet table; the file sink commits exactly once per batch."""
    writer = stream.writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, checkpoint, available_now, interval).start(target)


def curate_visits_stream(stream: DataFrame) -> DataFrame:
    """Visits curated on arrival; stateless, so late rows are simply appended."""
    return curate.curate_visits(stream)


def curate_prescriptions_stream(stream: DataFrame) -> DataFrame:
    """Prescription rows curated on arrival."""
    return curate.curate_prescriptions(stream)


def monthly_volume_by_specialty(prescriptions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rx rows and volume per specialty, year and month of one batch of curated prescriptions.

    ``pairs`` is the registry's distinct (physician_id, specialty). Rows are summed up per
    physician before they meet it, so a busy physician does not fill one task.
    """
    per_physician = (prescriptions.where(F.col("year").isNotNull() & F.col("month").isNotNull())
                     .groupBy("physician_id", "year", "month")
                     .agg(F.count(F.lit(1)).alias("rx_rows"), F.sum("volume").alias("volume")))
    return (per_physician.join(pairs, "physician_id").groupBy("specialty", "year", "month")
            .agg(F.sum("rx_rows").alias("rx_rows"), F.sum("volume").alias("volume")))


def daily_task_counts(runs: DataFrame) -> DataFrame:
    """Running allowed and blocking counts per workflow task and day of ``run_at``."""
    return runlog.daily_cell_counts(runs, ["dag_id", "task_id"]).drop("status")


def upsert_changes(stream: DataFrame, changelog: ChangelogTable, checkpoint: str,
                   output_mode: str = "update", prepare=None, available_now: bool = True,
                   interval: str | None = None) -> StreamingQuery:
    """Write each micro-batch's changes to ``changelog`` (idempotent per batch id)."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(changelog.writer(prepare))
    return _start(writer, checkpoint, available_now, interval).start()


def reduce_documents(batch: DataFrame) -> DataFrame:
    """Within one batch, keep only the winning revision per item before it is stored."""
    return catalogue.current_documents(batch)


def merge_documents(rows: DataFrame) -> DataFrame:
    """Merge rule for document changelogs: the winning revision per item."""
    return catalogue.current_documents(rows.drop("batch_id"))


def current_documents(spark: SparkSession, changelog: ChangelogTable) -> DataFrame:
    """The merged catalogue: the winning revision per item over all stored batches."""
    return changelog.current(spark, merge_documents)


def daily_visits_watermarked(visits: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Effective visits per tenant and visit day, each day closed ``lateness`` after it.

    Rows for a day already closed by the watermark are dropped. A day's row is
    emitted once, when it closes. The event time is the visit day's midnight in
    the session time zone, cast back to a date for output.
    """
    timed = (visits.where(F.col("visit_date").isNotNull())
             .withColumn("event_time", F.col("visit_date").cast("timestamp")))
    return (timed.withWatermark("event_time", lateness)
            .groupBy("tenant", "event_time").agg(F.count(F.lit(1)).alias("visits"))
            .select("tenant", F.col("event_time").cast("date").alias("day"), "visits"))
