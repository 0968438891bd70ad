"""Visiting panels and briefings, on tables full of odd rows."""

from rxlake.operators import targeting_sql
from rxlake.plans import jobs
from rxlake.sources.lake import Lake
from tests.compare import assert_same, data_dir


def test_panels_match_reference_sql(spark, lake_root):
    source = data_dir("odd")
    panels = jobs.panel_renewal(spark, source, lake_root)
    assert_same(panels, source, targeting_sql.PANEL_RENEWAL_SQL)
    sizes = panels.groupBy("tenant", "state").pivot("action", ["add", "drop"]).count().fillna(0)
    assert sizes.where("`add` <> `drop`").isEmpty() and not sizes.where("`add` > 0").isEmpty()


def test_briefings_repeat_what_each_report_says(spark, lake_root):
    source = data_dir("odd")
    briefings = {r.physician_id: r for r in jobs.physician_briefing(spark, source, lake_root).collect()}
    golden = jobs.physician_golden_record(spark, source, lake_root).collect()
    assert briefings.keys() == {g.physician_id for g in golden} and len(briefings) == len(golden)
    assert all((briefings[g.physician_id].name, briefings[g.physician_id].state) == (g.name, g.state) for g in golden)
    for r in jobs.last_activity_per_physician(spark, source, lake_root).collect():
        own = briefings[r.physician_id]
        assert (own.last_visit_date, own.visited) == (r.last_visit_date, r.visits > 0)
    for r in jobs.unvisited_physicians(spark, source, lake_root).collect():
        assert abs(briefings[r.physician_id].volume_12m - r.volume_12m) < 1e-6
    alike, of_state, volumes = {}, {}, {}
    for r in sorted(jobs.similar_physicians(spark, source, lake_root).collect(), key=lambda r: r["rank"]):
        alike.setdefault(r.physician_id, []).append(r.candidate_id)
    for r in sorted(jobs.visit_recommendations(spark, source, lake_root).collect(), key=lambda r: r["rank"]):
        of_state.setdefault(r.state, []).append(r.physician_id)
    window = "rx_date BETWEEN '2022-08-25' AND '2023-08-24' AND product_class IS NOT NULL"
    for r in jobs.curate_prescriptions(spark, source, lake_root).where(window).collect():
        own = volumes.setdefault(r.physician_id, {})
        own[r.product_class] = own.get(r.product_class, 0) + r.volume
    segments = {r.physician_id: r.segment for r in Lake(spark, lake_root).read("marts", "physician_clusters").collect()}
    for who, own in briefings.items():
        others = [p for p in of_state.get(own.state, []) if p != who][:5]
        assert own.recommended == alike.get(who, others)
        best = sorted(volumes.get(who, {}).items(), key=lambda x: (-round(x[1], 6), x[0]))
        assert own.top_classes == [c for c, _ in best[:3]]
        assert own.segment == segments.get(who)
    assert any(r.predicted_category for r in briefings.values())
