"""Physical plans: filters and column pruning reach the scan, no row-at-a-time Python."""

from rxlake.operators import activity, curate, growth, scoring
from rxlake.plans import jobs
from rxlake.plans.context import JobContext
from tests.compare import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_visit_filter_is_pushed_into_the_scan(spark):
    ctx = JobContext.of(spark, data_dir("odd"))
    plan = plan_of(curate.curate_visits(ctx.raw("field_visits")))
    assert "PushedFilters: [IsNotNull(effective), EqualTo(effective,S)]" in plan


def test_prescription_filter_is_pushed_into_the_scan(spark):
    ctx = JobContext.of(spark, data_dir("odd"))
    plan = plan_of(curate.curate_prescriptions(ctx.raw("rx_records")))
    assert "GreaterThan(volume,0.0)" in plan


def test_share_report_reads_only_the_columns_it_needs(spark):
    ctx = JobContext.of(spark, data_dir("odd"))
    plan = plan_of(growth.yoy_share(*ctx.curated(), "specialty"))
    assert "ReadSchema: struct<reg_no:string,reg_state:string,specialty:string>" in plan
    assert "ReadSchema: struct<reg_no:string,reg_state:string,visited_at:string,effective:string,visit_id:bigint>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_score_has_no_python_and_no_cross_join(spark):
    ctx = JobContext.of(spark, data_dir("odd"))
    plan = plan_of(scoring.physician_score(*ctx.curated()))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Subquery" in plan


def test_look_alikes_score_blocks_in_arrow_batches(spark):
    plan = plan_of(jobs.similar_physicians(spark, data_dir("odd")))
    assert "FlatMapCoGroupsInPandas" in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_recommendations_limit_each_state_before_the_shuffle(spark):
    plan = plan_of(jobs.visit_recommendations(spark, data_dir("odd")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_year_bounded_jobs_push_a_text_range_into_the_raw_scan(spark, lake_root):
    ctx = JobContext.of(spark, data_dir("odd"), lake_root)
    plan = plan_of(ctx.prescriptions((2022, 2023)))
    assert "LessThan(prescribed_at,1)" in plan and "GreaterThanOrEqual(prescribed_at,2022)" in plan


def test_orphans_are_reduced_before_the_shuffle(spark):
    registry = spark.createDataFrame([("1SP",), ("1SP",), (None,)], "physician_id string")
    rows = [("1SP", 1.0), ("2SP", 2.0), ("2SP", 3.0), (None, 4.0)]
    rx = spark.createDataFrame(rows, "physician_id string, volume double").selectExpr("*", "date'2023-01-01' as rx_date")
    orphans = activity.orphan_prescriptions(registry, rx)
    assert {(r.physician_id, r.rx_rows, r.volume) for r in orphans.collect()} == {("2SP", 2, 5.0), (None, 1, 4.0)}
    plan = plan_of(activity.orphan_prescriptions(registry, rx))
    assert "Join" not in plan and plan.count("Exchange") == 1 and "partial_sum(volume" in plan
