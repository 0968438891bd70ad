"""Every job with reference SQL gives the same rows as DuckDB, on tables full of odd rows.

The odd tables hold NULLs, repeated rows, repeated keys and malformed text in
every column the jobs touch.
"""

import pytest

from rxlake.operators import (
    activity_sql,
    catalogue_sql,
    curate_sql,
    growth_sql,
    prescribing_sql,
    registry_sql,
    runlog_sql,
    scoring_sql,
    targeting_sql,
)
from rxlake.plans import jobs, jobs_sql, streams
from rxlake.streaming import streams_sql
from tests.compare import assert_same, data_dir

CASES = [
    (jobs.curate_registry, curate_sql.CURATE_REGISTRY_SQL),
    (jobs.curate_visits, curate_sql.CURATE_VISITS_SQL),
    (jobs.curate_prescriptions, curate_sql.CURATE_PRESCRIPTIONS_SQL),
    (jobs.quarantine_visits, curate_sql.QUARANTINE_VISITS_SQL),
    (jobs.quarantine_prescriptions, curate_sql.QUARANTINE_PRESCRIPTIONS_SQL),
    (jobs.refresh_curated_zone, jobs_sql.REFRESH_CURATED_ZONE_SQL),
    (jobs.yoy_by_specialty, growth_sql.YOY_BY_SPECIALTY_SQL),
    (jobs.yoy_by_state, growth_sql.YOY_BY_STATE_SQL),
    (jobs.yoy_by_specialty_aligned, growth_sql.YOY_BY_SPECIALTY_ALIGNED_SQL),
    (jobs.yoy_by_state_aligned, growth_sql.YOY_BY_STATE_ALIGNED_SQL),
    (jobs.yoy_by_specialty_corrected, growth_sql.YOY_BY_SPECIALTY_CORRECTED_SQL),
    (jobs.yoy_by_state_corrected, growth_sql.YOY_BY_STATE_CORRECTED_SQL),
    (jobs.physician_score, scoring_sql.PHYSICIAN_SCORE_SQL),
    (jobs.physician_score_per_record, scoring_sql.PHYSICIAN_SCORE_PER_RECORD_SQL),
    (jobs.physician_score_corrected, scoring_sql.PHYSICIAN_SCORE_CORRECTED_SQL),
    (jobs.score_preview_top12, scoring_sql.SCORE_PREVIEW_TOP12_SQL),
    (jobs.gated_report_refresh, jobs_sql.GATED_REPORT_REFRESH_SQL),
    (jobs.monthly_activity, activity_sql.MONTHLY_ACTIVITY_SQL),
    (jobs.last_activity_per_physician, activity_sql.LAST_ACTIVITY_PER_PHYSICIAN_SQL),
    (jobs.physician_monthly_summary, activity_sql.PHYSICIAN_MONTHLY_SUMMARY_SQL),
    (jobs.prescription_share_by_class, activity_sql.PRESCRIPTION_SHARE_BY_CLASS_SQL),
    (jobs.specialty_class_mix, activity_sql.SPECIALTY_CLASS_MIX_SQL),
    (jobs.class_share_by_state, activity_sql.CLASS_SHARE_BY_STATE_SQL),
    (jobs.visit_coverage_by_specialty, activity_sql.VISIT_COVERAGE_BY_SPECIALTY_SQL),
    (jobs.physician_rolling_volume, activity_sql.PHYSICIAN_ROLLING_VOLUME_SQL),
    (jobs.visit_effectiveness_by_tenant, activity_sql.VISIT_EFFECTIVENESS_BY_TENANT_SQL),
    (jobs.visit_arrival_lag, activity_sql.VISIT_ARRIVAL_LAG_SQL),
    (jobs.visit_resend_conflicts, activity_sql.VISIT_RESEND_CONFLICTS_SQL),
    (jobs.visit_cadence, activity_sql.VISIT_CADENCE_SQL),
    (jobs.visit_type_impact, activity_sql.VISIT_TYPE_IMPACT_SQL),
    (jobs.orphan_prescriptions, activity_sql.ORPHAN_PRESCRIPTIONS_SQL),
    (jobs.key_match_report, activity_sql.KEY_MATCH_REPORT_SQL),
    (jobs.physician_golden_record, registry_sql.PHYSICIAN_GOLDEN_RECORD_SQL),
    (jobs.registry_duplicates, registry_sql.REGISTRY_DUPLICATES_SQL),
    (jobs.registry_completeness_by_tenant, registry_sql.REGISTRY_COMPLETENESS_BY_TENANT_SQL),
    (jobs.tenant_overlap, registry_sql.TENANT_OVERLAP_SQL),
    (jobs.tenant_conflicts, registry_sql.TENANT_CONFLICTS_SQL),
    (jobs.physician_crosswalk, registry_sql.PHYSICIAN_CROSSWALK_SQL),
    (jobs.panel_changes, prescribing_sql.PANEL_CHANGES_SQL),
    (jobs.visit_uplift, prescribing_sql.VISIT_UPLIFT_SQL),
    (jobs.rx_restatement, prescribing_sql.RX_RESTATEMENT_SQL),
    (jobs.unvisited_physicians, targeting_sql.UNVISITED_PHYSICIANS_SQL),
    (jobs.visit_recommendations, targeting_sql.VISIT_RECOMMENDATIONS_SQL),
    (jobs.prescriber_deciles, targeting_sql.PRESCRIBER_DECILES_SQL),
    (jobs.similar_physicians, targeting_sql.SIMILAR_PHYSICIANS_SQL),
    (jobs.ingest_items, catalogue_sql.INGEST_ITEMS_SQL),
    (jobs.ingest_item_types, catalogue_sql.INGEST_ITEM_TYPES_SQL),
    (jobs.land_items_text, catalogue_sql.LAND_ITEMS_TEXT_SQL),
    (jobs.land_item_documents, catalogue_sql.LAND_ITEM_DOCUMENTS_SQL),
    (jobs.item_forms, catalogue_sql.ITEM_FORMS_SQL),
    (jobs.item_moves, catalogue_sql.ITEM_MOVES_SQL),
    (jobs.weight_class_counts, catalogue_sql.WEIGHT_CLASS_COUNTS_SQL),
    (jobs.moves_per_item, catalogue_sql.MOVES_PER_ITEM_SQL),
    (jobs.moves_per_type, catalogue_sql.MOVES_PER_TYPE_SQL),
    (jobs.type_profile, catalogue_sql.TYPE_PROFILE_SQL),
    (jobs.type_profile_per_item, catalogue_sql.TYPE_PROFILE_PER_ITEM_SQL),
    (jobs.weight_class_counts_per_item, catalogue_sql.WEIGHT_CLASS_COUNTS_PER_ITEM_SQL),
    (jobs.catalog_refresh, jobs_sql.CATALOG_REFRESH_SQL),
    (jobs.item_documents_current, catalogue_sql.ITEM_DOCUMENTS_CURRENT_SQL),
    (jobs.document_forms, catalogue_sql.DOCUMENT_FORMS_SQL),
    (jobs.document_type_counts, catalogue_sql.DOCUMENT_TYPE_COUNTS_SQL),
    (jobs.catalog_reconciliation, catalogue_sql.CATALOG_RECONCILIATION_SQL),
    (jobs.daily_task_status, runlog_sql.DAILY_TASK_STATUS_SQL),
    (jobs.daily_dag_status, runlog_sql.DAILY_DAG_STATUS_SQL),
    (jobs.run_duration_stats, runlog_sql.RUN_DURATION_STATS_SQL),
    (streams.stream_curate_visits, streams_sql.STREAM_CURATE_VISITS_SQL),
    (streams.stream_curate_prescriptions, streams_sql.STREAM_CURATE_PRESCRIPTIONS_SQL),
    (streams.stream_monthly_volume_by_specialty, streams_sql.STREAM_MONTHLY_VOLUME_BY_SPECIALTY_SQL),
    (streams.stream_daily_task_status, streams_sql.STREAM_DAILY_TASK_STATUS_SQL),
    (streams.stream_item_documents_upsert, streams_sql.STREAM_ITEM_DOCUMENTS_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, lake_root, job, sql):
    source = data_dir("odd")
    assert_same(job(spark, source, lake_root), source, sql)


@pytest.mark.parametrize("job,sql", [
    (jobs.prescriber_deciles, targeting_sql.PRESCRIBER_DECILES_SQL),
    (jobs.physician_score, scoring_sql.PHYSICIAN_SCORE_SQL),
    (jobs.similar_physicians, targeting_sql.SIMILAR_PHYSICIANS_SQL),
], ids=["prescriber_deciles", "physician_score", "similar_physicians"])
def test_same_rows_without_a_checkpoint_directory(spark, lake_root, monkeypatch, job, sql):
    from rxlake.plans.context import JobContext

    monkeypatch.setattr(JobContext, "checkpoint_dir", lambda self: None)
    source = data_dir("odd")
    assert_same(job(spark, source, lake_root), source, sql)
