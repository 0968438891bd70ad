"""Identities the jobs must satisfy on data full of odd rows."""

import pyspark.sql.functions as F

from rxlake.plans import jobs
from rxlake.plans.context import JobContext
from tests.compare import data_dir

SRC = "odd"


def test_quarantine_and_curation_partition_the_raw_rows(spark, lake_root):
    src = data_dir(SRC)
    ctx = JobContext.of(spark, src, lake_root)
    for raw, quarantine, curated, dropped in [
        ("field_visits", jobs.quarantine_visits, jobs.curate_visits, "not_effective"),
        ("rx_records", jobs.quarantine_prescriptions, jobs.curate_prescriptions, "non_positive_volume"),
    ]:
        q = quarantine(spark, src, lake_root)
        n_dropped = q.where(F.col("reason") == dropped).count()
        assert n_dropped + curated(spark, src, lake_root).count() == ctx.raw(raw).count()


def test_key_match_counts_are_nested(spark, lake_root):
    for r in jobs.key_match_report(spark, data_dir(SRC), lake_root).collect():
        assert r["exact"] <= r["normalised"] <= r["row_count"]


def test_tenant_pairs_follow_the_tenant_count_per_physician(spark, lake_root):
    src = data_dir(SRC)
    total = sum(r["shared"] for r in jobs.tenant_overlap(spark, src, lake_root).collect())
    per_key = (JobContext.of(spark, src, lake_root).registry()
               .where(F.col("tenant").isNotNull() & F.col("physician_id").isNotNull())
               .groupBy("physician_id").agg(F.count_distinct("tenant").alias("k")))
    assert total == sum(r["k"] * (r["k"] - 1) // 2 for r in per_key.collect())


def test_per_record_rows_are_rows_of_the_default_score(spark, lake_root):
    src = data_dir(SRC)
    cols = ["physician_id", "reg_no", "reg_state", "name", "sex", "specialty", "specialty_2",
            "workplace", "address", "street_no", "address_extra", "postal_code", "district", "city",
            "state", "prof_id", "specialty_desc", "registered_on", "category_code", "category",
            "tenant", "registry_recency_score"]
    per_record = jobs.physician_score_per_record(spark, src, lake_root).select(*cols)
    default = jobs.physician_score(spark, src, lake_root).select(*cols).distinct()
    assert per_record.exceptAll(default).count() == 0


def test_flattening_keeps_every_item_and_document(spark, lake_root):
    src = data_dir(SRC)
    ctx = JobContext.of(spark, src, lake_root)
    items = jobs.ingest_items(spark, src, lake_root)
    expected = items.select(F.sum(F.greatest(F.lit(1), F.coalesce(F.size("forms"), F.lit(0))))).first()[0]
    assert jobs.item_forms(spark, src, lake_root).count() == expected
    docs = ctx.raw("item_documents")
    expected_docs = docs.select(F.sum(F.greatest(F.lit(1), F.coalesce(F.size("forms"), F.lit(0))))).first()[0]
    assert jobs.document_forms(spark, src, lake_root).count() == expected_docs


def test_task_status_grid_is_complete(spark, lake_root):
    src = data_dir(SRC)
    status = jobs.daily_task_status(spark, src, lake_root)
    tasks = JobContext.of(spark, src, lake_root).raw("task_runs").select("dag_id", "task_id").distinct().count()
    assert status.count() == tasks * 365
