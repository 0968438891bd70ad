"""Jobs of the lake, one function per table or report.

Each job takes ``(spark, source_dir)`` and an optional ``lake_root`` (default:
a folder under the session's warehouse directory, see
:func:`rxlake.sources.lake.default_lake_root`). Jobs that the pipeline
persists replace their table in the lake and return the table as written;
analytical views return a lazy DataFrame for the caller to act on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from rxlake.operators import (
    activity,
    catalogue,
    curate,
    growth,
    linkage,
    metadata,
    nowcast,
    patterns,
    prescribing,
    registry,
    runlog,
    scoring,
    segments,
    targeting,
    visiting,
)
from rxlake.plans.context import RAW_TABLES, JobContext, report_preview, report_schema
from rxlake.sources.documents import read_collection
from rxlake.sources.lake import Lake
from rxlake.sources.relational import JdbcTable

# ---------------------------------------------------------------- curation

# Fact tables are stored by period, so reports that filter years read only those folders.
CURATED_PARTITIONS = ("year", "month")


def curate_registry(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Curate the raw registry into ``curated/registry``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    tag = ctx.source_tag("physician_registry")
    written = ctx.lake.replace(curate.curate_registry(ctx.raw("physician_registry")),
                               "curated", "registry", source=tag)
    report_schema("curate_registry", written)
    return written


def curate_visits(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Curate raw visits into ``curated/visits``, partitioned by year and month."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    tag = ctx.source_tag("field_visits")
    return ctx.lake.replace(curate.curate_visits(ctx.raw("field_visits")), "curated", "visits",
                            partition_by=CURATED_PARTITIONS, source=tag)


def curate_prescriptions(spark: SparkSession, source_dir: str,
                         lake_root: str | None = None) -> DataFrame:
    """Curate raw prescription rows into ``curated/prescriptions``, partitioned by year and month."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    tag = ctx.source_tag("rx_records")
    return ctx.lake.replace(curate.curate_prescriptions(ctx.raw("rx_records")), "curated",
                            "prescriptions", partition_by=CURATED_PARTITIONS,
                            source=tag)


def quarantine_visits(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write raw visit rows that curation drops, with a reason, to ``curated/visits_quarantine``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return ctx.lake.replace(curate.quarantine_visits(ctx.raw("field_visits")),
                            "curated", "visits_quarantine")


def quarantine_prescriptions(spark: SparkSession, source_dir: str,
                             lake_root: str | None = None) -> DataFrame:
    """Write dropped raw prescription rows, with a reason, to ``curated/prescriptions_quarantine``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return ctx.lake.replace(curate.quarantine_prescriptions(ctx.raw("rx_records")),
                            "curated", "prescriptions_quarantine")


REFRESH_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("rows_in", LongType()),
    StructField("rows_out", LongType()),
])


def refresh_curated_zone(spark: SparkSession, source_dir: str,
                         lake_root: str | None = None) -> DataFrame:
    """Daily curation run: replace the three curated tables and report row counts.

    Each table is written by its own job, so one failing leaves the others
    whole; a rerun replaces each table again and yields the same counts.
    """
    ctx = JobContext.of(spark, source_dir, lake_root)
    steps = [
        ("registry", "physician_registry", curate_registry),
        ("visits", "field_visits", curate_visits),
        ("prescriptions", "rx_records", curate_prescriptions),
    ]
    rows = []
    for table, raw_name, job in steps:
        written = job(spark, source_dir, ctx.lake.root)
        rows.append((table, ctx.raw(raw_name).count(), written.count()))
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


# ---------------------------------------------------------------- share reports


def _share_report(spark: SparkSession, source_dir: str, lake_root: str | None, dimension: str,
                  table: str, options: growth.ShareOptions) -> DataFrame:
    ctx = JobContext.of(spark, source_dir, lake_root)
    years = (2022, 2023)
    visits = ctx.visits(years if options.align_periods else None)
    report = growth.yoy_share(ctx.registry(), visits, ctx.prescriptions(years),
                              dimension=dimension, current_year=2023, prior_year=2022,
                              options=options)
    written = ctx.lake.replace(report, "marts", table)
    ordered = written.orderBy(F.col("physicians_cur").desc(), F.col("dimension").asc_nulls_last(),
                              F.col("month").asc_nulls_last())
    report_preview(table, ordered)
    return ordered


def yoy_by_specialty(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Specialty share report, 2023 against 2022, in ``marts/yoy_by_specialty``."""
    return _share_report(spark, source_dir, lake_root, "specialty", "yoy_by_specialty",
                         growth.ShareOptions())


def yoy_by_state(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Address-state share report, 2023 against 2022, in ``marts/yoy_by_state``."""
    return _share_report(spark, source_dir, lake_root, "state", "yoy_by_state",
                         growth.ShareOptions())


def yoy_by_specialty_aligned(spark: SparkSession, source_dir: str,
                             lake_root: str | None = None) -> DataFrame:
    """Specialty share report with visits and prescriptions matched by month."""
    return _share_report(spark, source_dir, lake_root, "specialty", "yoy_by_specialty_aligned",
                         growth.ShareOptions(align_periods=True))


def yoy_by_state_aligned(spark: SparkSession, source_dir: str,
                         lake_root: str | None = None) -> DataFrame:
    """State share report with visits and prescriptions matched by month."""
    return _share_report(spark, source_dir, lake_root, "state", "yoy_by_state_aligned",
                         growth.ShareOptions(align_periods=True))


def yoy_by_specialty_corrected(spark: SparkSession, source_dir: str,
                               lake_root: str | None = None) -> DataFrame:
    """Specialty share report with every correction switched on."""
    return _share_report(spark, source_dir, lake_root, "specialty", "yoy_by_specialty_corrected",
                         growth.CORRECTED)


def yoy_by_state_corrected(spark: SparkSession, source_dir: str,
                           lake_root: str | None = None) -> DataFrame:
    """State share report with every correction switched on."""
    return _share_report(spark, source_dir, lake_root, "state", "yoy_by_state_corrected",
                         growth.CORRECTED)


# ---------------------------------------------------------------- physician score


def _score(spark: SparkSession, source_dir: str, lake_root: str | None, table: str,
           options: scoring.ScoreOptions) -> DataFrame:
    ctx = JobContext.of(spark, source_dir, lake_root)
    tag = ctx.facts_tag()
    base = ctx.reuse(scoring.score_base(*ctx.curated(), include_inactive=options.include_inactive))
    scores = scoring.score_records(base, as_of="2023-08-24", options=options)
    written = ctx.lake.replace(scores, "marts", table, source=tag)
    ordered = written.orderBy(F.col("total_score").desc_nulls_last(),
                              F.col("physician_id").asc_nulls_last(), F.col("tenant").asc_nulls_last())
    report_preview(table, ordered)
    return ordered


def physician_score(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Rank physicians by completeness and recency into ``marts/physician_score``."""
    return _score(spark, source_dir, lake_root, "physician_score", scoring.ScoreOptions())


def physician_score_per_record(spark: SparkSession, source_dir: str,
                               lake_root: str | None = None) -> DataFrame:
    """Physician score with one row per registry record and its own recency."""
    return _score(spark, source_dir, lake_root, "physician_score_per_record",
                  scoring.ScoreOptions(one_row_per_record=True))


def physician_score_corrected(spark: SparkSession, source_dir: str,
                              lake_root: str | None = None) -> DataFrame:
    """Physician score with every correction switched on."""
    return _score(spark, source_dir, lake_root, "physician_score_corrected", scoring.CORRECTED)


def score_preview_top12(spark: SparkSession, source_dir: str,
                        lake_root: str | None = None) -> DataFrame:
    """The twelve best-scoring rows of the physician score, numbered.

    The stored score is read if it was made from the raw files as they are now.
    """
    ctx = JobContext.of(spark, source_dir, lake_root)
    if stored := ctx.lake.snapshot("marts", "physician_score", ctx.facts_tag()):
        return scoring.score_preview(spark.read.parquet(stored), 12)
    scores = scoring.score_records(ctx.reuse(scoring.score_base(*ctx.curated())))
    return scoring.score_preview(scores, 12)


# ---------------------------------------------------------------- activity marts


def monthly_activity(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Monthly activity per specialty over all years, facts never multiplied."""
    return activity.monthly_activity(*JobContext.of(spark, source_dir, lake_root).curated())


def approx_monthly_activity(spark: SparkSession, source_dir: str,
                            lake_root: str | None = None) -> DataFrame:
    """Monthly activity per specialty with a sketch-based physician count."""
    return activity.monthly_activity(*JobContext.of(spark, source_dir, lake_root).curated(),
                                     approximate=True)


def activity_sketches(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Distinct active physicians per specialty and span of months of 2023, from stored sketches.

    One sketch per specialty and month of the whole history goes to ``marts/activity_sketches``.
    """
    ctx = JobContext.of(spark, source_dir, lake_root)
    stored = ctx.lake.replace(activity.activity_sketches(*ctx.curated()), "marts", "activity_sketches")
    return activity.active_in_spans(stored, 2023)


def last_activity_per_physician(spark: SparkSession, source_dir: str,
                                lake_root: str | None = None) -> DataFrame:
    """Latest visit and prescription dates and counts per registered physician."""
    return activity.last_activity_per_physician(*JobContext.of(spark, source_dir, lake_root).curated())


def physician_monthly_summary(spark: SparkSession, source_dir: str,
                              lake_root: str | None = None) -> DataFrame:
    """Physician-month fact mart of visits and prescriptions, registered or not."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return activity.physician_month_facts(ctx.visits(), ctx.prescriptions())


def prescription_share_by_class(spark: SparkSession, source_dir: str,
                                lake_root: str | None = None) -> DataFrame:
    """Monthly volume per product class and its share of the month."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return activity.prescription_share_by_class(ctx.prescriptions())


def class_share_by_state(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Monthly volume per address state and product class with its share of the state's month."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return activity.class_share_by_state(ctx.registry(), ctx.prescriptions())


def specialty_class_mix(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """2023 volume per specialty and product class with the class's share in the specialty."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return activity.specialty_class_mix(ctx.registry(), ctx.prescriptions((2023, 2023)), 2023)


def visit_coverage_by_specialty(spark: SparkSession, source_dir: str,
                                lake_root: str | None = None) -> DataFrame:
    """Share of registered physicians per specialty visited in 2023."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return activity.visit_coverage_by_specialty(ctx.registry(), ctx.visits((2023, 2023)), 2023)


def physician_rolling_volume(spark: SparkSession, source_dir: str,
                             lake_root: str | None = None) -> DataFrame:
    """Monthly and trailing twelve-month prescription volume per physician."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return activity.physician_rolling_volume(ctx.prescriptions())


def visit_effectiveness_by_tenant(spark: SparkSession, source_dir: str,
                                  lake_root: str | None = None) -> DataFrame:
    """Attempted and effective visits per tenant and month from the raw log."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return activity.visit_effectiveness_by_tenant(ctx.raw("field_visits"))


def visit_arrival_lag(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Late-arriving effective visits per tenant."""
    return activity.visit_arrival_lag(JobContext.of(spark, source_dir, lake_root).visits(), 30)


def visit_resend_conflicts(spark: SparkSession, source_dir: str,
                           lake_root: str | None = None) -> DataFrame:
    """Visit ids landed more than once and whether their flags disagree."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return activity.visit_resend_conflicts(ctx.raw("field_visits"))


def approx_volume_quantiles(spark: SparkSession, source_dir: str,
                            lake_root: str | None = None) -> DataFrame:
    """Approximate 2023 volume percentiles per product class."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return activity.approx_volume_quantiles(ctx.prescriptions((2023, 2023)), 2023)


def orphan_prescriptions(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Prescribers with no registry record."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return activity.orphan_prescriptions(ctx.registry(), ctx.prescriptions())


def visit_cadence(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """How often each visited physician is seen: visit days and the median gap between them."""
    return activity.visit_cadence(JobContext.of(spark, source_dir, lake_root).visits())


def visit_type_impact(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Prescription volume in the 30 days after visits, per visit type."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return activity.visit_type_impact(ctx.visits(), ctx.prescriptions(), 30)


def key_match_report(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Fact rows that miss the registry by key format, exactly and after normalisation."""
    return activity.key_match_report(*JobContext.of(spark, source_dir, lake_root).curated())


# ---------------------------------------------------------------- registry quality


def physician_golden_record(spark: SparkSession, source_dir: str,
                            lake_root: str | None = None) -> DataFrame:
    """One registry record per physician into ``curated/registry_golden``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return ctx.lake.replace(registry.golden_record(ctx.registry()), "curated", "registry_golden")


def registry_duplicates(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Physician keys held by several registry rows."""
    return registry.registry_duplicates(JobContext.of(spark, source_dir, lake_root).registry())


def registry_completeness_by_tenant(spark: SparkSession, source_dir: str,
                                    lake_root: str | None = None) -> DataFrame:
    """Fill rate of registry fields per tenant."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return registry.registry_completeness_by_tenant(ctx.raw("physician_registry"))


def tenant_overlap(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Physicians shared by each pair of tenants."""
    return registry.tenant_overlap(JobContext.of(spark, source_dir, lake_root).registry())


def tenant_conflicts(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """How often the records of each pair of tenants disagree on the physicians both hold."""
    return registry.tenant_conflicts(JobContext.of(spark, source_dir, lake_root).registry())


def physician_crosswalk(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Every spelling of a physician key with its registry key into ``curated/physician_crosswalk``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return ctx.lake.replace(registry.physician_crosswalk(*ctx.curated()), "curated", "physician_crosswalk")


def registry_linkage(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The person behind each registry record into ``curated/registry_linkage``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return ctx.lake.replace(linkage.registry_linkage(ctx.registry(), ctx.reuse), "curated", "registry_linkage")


# ---------------------------------------------------------------- visit histories


def physician_at_visit(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Each visit with the registry record in force on its day."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return visiting.physician_at_visit(ctx.visits(), ctx.registry())


def visit_campaigns(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Runs of visits to one physician with gaps of at most 30 days."""
    return visiting.visit_campaigns(JobContext.of(spark, source_dir, lake_root).visits(), 30)


def visit_retention(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Share of visited physicians that each tenant sees again within 30 to 365 days."""
    return visiting.visit_retention(JobContext.of(spark, source_dir, lake_root).visits(), AS_OF)


# ---------------------------------------------------------------- changes in prescribing


def panel_changes(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """New, lost, kept and returned prescribers with their volumes of two years."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    golden = registry.golden_record(ctx.registry(), ["state", "specialty"])
    return prescribing.panel_changes(golden, ctx.prescriptions(), AS_OF)


def visit_uplift(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Change in volume around first visits against never-visited peers, per specialty."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    reg, visits, rx = ctx.curated()
    return prescribing.visit_uplift(registry.golden_record(reg, ["state", "specialty"]), visits, rx)


def rx_restatement(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Volume per prescription month as known at the end of each landing month."""
    return prescribing.rx_restatement(JobContext.of(spark, source_dir, lake_root).raw("rx_deliveries"))


def rx_nowcast(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Estimated final volume of prescription months still filling up into ``marts/rx_nowcast``.

    The error beside that of the volumes known so far goes to ``marts/rx_nowcast_errors``.
    """
    ctx = JobContext.of(spark, source_dir, lake_root)
    restated = ctx.reuse(prescribing.rx_restatement(ctx.raw("rx_deliveries")))
    written = ctx.lake.replace(nowcast.rx_nowcast(restated), "marts", "rx_nowcast")
    errors = ctx.lake.replace(nowcast.nowcast_errors(written, restated), "marts", "rx_nowcast_errors")
    report_preview("rx_nowcast_errors", errors)
    return written


def volume_breaks(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Months of the last 24 whole ones in which a physician's prescribing moved to another level."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return patterns.volume_breaks(ctx.prescriptions((2021, 2023)))


def class_affinity(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Product classes that the same physicians prescribe, with their lift over chance."""
    return patterns.class_affinity(JobContext.of(spark, source_dir, lake_root).prescriptions((2022, 2023)))


def volume_forecast(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Predicted volume of the next three months per physician into ``marts/volume_forecast``.

    The error beside two simple forecasts goes to ``marts/volume_forecast_errors``.
    """
    ctx = JobContext.of(spark, source_dir, lake_root)
    reg, visits, rx = ctx.curated()
    physicians = reg.where(F.col("physician_id").isNotNull()).select("physician_id").distinct()
    forecast = prescribing.volume_forecast(physicians, rx, visits, AS_OF, ctx.reuse)
    written = ctx.lake.replace(forecast, "marts", "volume_forecast")
    errors = ctx.lake.replace(prescribing.forecast_errors(written, rx, visits, AS_OF), "marts",
                              "volume_forecast_errors")
    report_preview("volume_forecast_errors", errors)
    return written


# ---------------------------------------------------------------- targeting

# The day targeting looks back from; its 12-month window spans two calendar years.
AS_OF = "2023-08-24"


def _recent(ctx: JobContext) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Curated inputs for jobs that use prescriptions of the 12 months before ``AS_OF`` only."""
    first = int(AS_OF[:4]) - 1
    return ctx.registry(), ctx.visits(), ctx.prescriptions((first, first + 1))


def unvisited_physicians(spark: SparkSession, source_dir: str,
                         lake_root: str | None = None) -> DataFrame:
    """Registered physicians never visited, with 12-month prescription activity."""
    return targeting.unvisited_physicians(*_recent(JobContext.of(spark, source_dir, lake_root)),
                                          as_of=AS_OF)


def visit_recommendations(spark: SparkSession, source_dir: str,
                          lake_root: str | None = None) -> DataFrame:
    """Top 20 unvisited physicians per state by 12-month volume."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    unvisited = targeting.unvisited_physicians(*_recent(ctx), as_of=AS_OF)
    return targeting.visit_recommendations(unvisited, registry.golden_record(ctx.registry(), ["state"]), 20)


def panel_renewal(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Physicians each tenant keeps, adds and drops per state into ``marts/panel_renewal``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    reg, _, rx = _recent(ctx)
    panels = targeting.panel_renewal(reg, registry.golden_record(reg, ["state"]), rx, AS_OF, ctx.checkpointer())
    return ctx.lake.replace(panels, "marts", "panel_renewal")


def physician_briefing(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """One page per physician for the next visit into ``marts/physician_briefing``.

    The segments and predicted categories it names are stored as well.
    """
    ctx = JobContext.of(spark, source_dir, lake_root)
    root = ctx.lake.root
    found = ctx.lake.replace(physician_clusters(spark, source_dir, root), "marts", "physician_clusters")
    predictions = unvisited_category_model(spark, source_dir, root)
    reg, visits, rx = _recent(ctx)
    golden = registry.golden_record(reg, ["name", "specialty", "state"])
    briefing = targeting.physician_briefing(
        golden, visits, rx, similar_physicians(spark, source_dir, root),
        visit_recommendations(spark, source_dir, root), found, predictions, AS_OF)
    return ctx.lake.replace(briefing, "marts", "physician_briefing")


def prescriber_deciles(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Decile of 2023 volume within the specialty per physician."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return targeting.prescriber_deciles(registry.golden_record(ctx.registry(), ["specialty"]),
                                        ctx.prescriptions((2023, 2023)), 2023,
                                        materialize=ctx.checkpointer())


def _profiled(golden: DataFrame, keys: DataFrame, profiles: DataFrame) -> DataFrame:
    return (keys.join(golden.select("physician_id", "state"), "physician_id")
            .join(profiles, "physician_id"))


def similar_physicians(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Five most similar unvisited physicians of the same state per visited physician."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    reg, visits, rx = _recent(ctx)
    golden = registry.golden_record(reg, ["state"])
    profiles = targeting.class_profiles(rx, AS_OF)
    visited = visits.where(F.col("physician_id").isNotNull()).select("physician_id").distinct()
    unvisited = targeting.unvisited_physicians(reg, visits, rx, AS_OF).select("physician_id")
    # Each side is read several times by the blocking step; build it once.
    sources = ctx.reuse(_profiled(golden, visited, profiles))
    candidates = ctx.reuse(_profiled(golden, unvisited, profiles))
    return targeting.similar_physicians(sources, candidates, k=5)


# ---------------------------------------------------------------- catalogue


def ingest_items(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land the item table with parsed forms into ``raw/items``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    written = ctx.lake.replace(catalogue.land_items(ctx.raw("item_catalog")), "raw", "items")
    report_schema("ingest_items", written)
    return written


def ingest_items_from_store(spark: SparkSession, table: JdbcTable, lake_root: str) -> DataFrame:
    """Land the item table read over JDBC (whole, optionally in ranges) into ``raw/items``."""
    written = Lake(spark, lake_root).replace(catalogue.land_items(table.read(spark)), "raw", "items")
    report_schema("ingest_items", written)
    return written


def land_items_text_from_store(spark: SparkSession, table: JdbcTable, lake_root: str) -> DataFrame:
    """Copy the item table read over JDBC, JSON kept as text, into ``raw/items_text``."""
    return Lake(spark, lake_root).replace(table.read(spark), "raw", "items_text")


def ingest_item_types_from_store(spark: SparkSession, table: JdbcTable, lake_root: str) -> DataFrame:
    """Land the type table read over JDBC into ``raw/item_types``."""
    return Lake(spark, lake_root).replace(catalogue.land_item_types(table.read(spark)), "raw",
                                          "item_types")


def land_item_documents_from_store(spark: SparkSession, connection_uri: str, database: str,
                                   collection: str, lake_root: str) -> DataFrame:
    """Copy a document collection, nesting kept, into ``raw/item_documents``."""
    docs = read_collection(spark, connection_uri, database, collection)
    return Lake(spark, lake_root).replace(docs, "raw", "item_documents")


def ingest_item_types(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land the type table with parsed moves into ``raw/item_types``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return ctx.lake.replace(catalogue.land_item_types(ctx.raw("item_type_moves")), "raw", "item_types")


def land_items_text(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Copy the item table as it is, JSON kept as text, into ``raw/items_text``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return ctx.lake.replace(ctx.raw("item_catalog"), "raw", "items_text")


def land_item_documents(spark: SparkSession, source_dir: str,
                        lake_root: str | None = None) -> DataFrame:
    """Copy the document collection, nesting kept, into ``raw/item_documents``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return ctx.lake.replace(ctx.raw("item_documents"), "raw", "item_documents")


def _items(ctx: JobContext) -> DataFrame:
    return catalogue.land_items(ctx.raw("item_catalog"))


def item_forms(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """One row per item and form into ``curated/item_forms``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return ctx.lake.replace(catalogue.item_forms(_items(ctx)), "curated", "item_forms")


def item_moves(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """One row per item and move of its type into ``curated/item_moves``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return ctx.lake.replace(_moves(ctx), "curated", "item_moves")


def _moves(ctx: JobContext) -> DataFrame:
    return catalogue.item_moves(_items(ctx), catalogue.land_item_types(ctx.raw("item_type_moves")))


def weight_class_counts(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Named item-form rows per weight class into ``marts/weight_class_counts``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return ctx.lake.replace(catalogue.weight_class_counts(catalogue.item_forms(_items(ctx))),
                            "marts", "weight_class_counts")


def moves_per_item(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Distinct moves per item name into ``marts/moves_per_item``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return ctx.lake.replace(catalogue.moves_per_item(_moves(ctx)), "marts", "moves_per_item")


def moves_per_type(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Distinct moves per item type into ``marts/moves_per_type``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return ctx.lake.replace(catalogue.moves_per_type(_moves(ctx)), "marts", "moves_per_type")


def type_profile(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Weight and height profile per type over item-form rows into ``marts/type_profile``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    written = ctx.lake.replace(catalogue.type_profile(catalogue.item_forms(_items(ctx))),
                               "marts", "type_profile")
    return written.orderBy(F.col("n_items").desc(), F.col("item_type").asc_nulls_last())


def type_profile_per_item(spark: SparkSession, source_dir: str,
                          lake_root: str | None = None) -> DataFrame:
    """Weight and height profile per type, each item counted once."""
    return catalogue.type_profile(_items(JobContext.of(spark, source_dir, lake_root)))


def weight_class_counts_per_item(spark: SparkSession, source_dir: str,
                                 lake_root: str | None = None) -> DataFrame:
    """Named items per weight class, each item counted once."""
    return catalogue.weight_class_counts(_items(JobContext.of(spark, source_dir, lake_root)))


CATALOG_SCHEMA = StructType([StructField("table_name", StringType()),
                             StructField("row_count", LongType())])


def catalog_refresh(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Catalogue run: land items and types, build forms and moves, then the four reports.

    Later steps read the tables the earlier steps wrote, so each report starts
    from the stored snapshot; rerunning replaces every table with the same rows.
    """
    ctx = JobContext.of(spark, source_dir, lake_root)
    lake = ctx.lake
    items = lake.replace(catalogue.land_items(ctx.raw("item_catalog")), "raw", "items")
    types = lake.replace(catalogue.land_item_types(ctx.raw("item_type_moves")), "raw", "item_types")
    forms = lake.replace(catalogue.item_forms(items), "curated", "item_forms")
    moves = lake.replace(catalogue.item_moves(items, types), "curated", "item_moves")
    written = {
        "ingest_items": items,
        "ingest_item_types": types,
        "item_forms": forms,
        "item_moves": moves,
        "weight_class_counts": lake.replace(catalogue.weight_class_counts(forms), "marts",
                                            "weight_class_counts"),
        "moves_per_item": lake.replace(catalogue.moves_per_item(moves), "marts", "moves_per_item"),
        "moves_per_type": lake.replace(catalogue.moves_per_type(moves), "marts", "moves_per_type"),
        "type_profile": lake.replace(catalogue.type_profile(forms), "marts", "type_profile"),
    }
    rows = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def item_documents_current(spark: SparkSession, source_dir: str,
                           lake_root: str | None = None) -> DataFrame:
    """Latest revision per item into ``curated/item_documents_current``."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return ctx.lake.replace(catalogue.current_documents(ctx.raw("item_documents")),
                            "curated", "item_documents_current")


def document_forms(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """One row per landed document and form."""
    return catalogue.document_forms(JobContext.of(spark, source_dir, lake_root).raw("item_documents"))


def document_type_counts(spark: SparkSession, source_dir: str,
                         lake_root: str | None = None) -> DataFrame:
    """Items and mean hit points per type of the current documents."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return catalogue.document_type_counts(catalogue.current_documents(ctx.raw("item_documents")))


def catalog_reconciliation(spark: SparkSession, source_dir: str,
                           lake_root: str | None = None) -> DataFrame:
    """Relational against document catalogue, item by item."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return catalogue.catalog_reconciliation(
        ctx.raw("item_catalog"), catalogue.current_documents(ctx.raw("item_documents")))


# ---------------------------------------------------------------- run logs

# The calendar the daily checks cover, and the workflow whose tasks gate the reports.
STATUS_START, STATUS_END = "2023-01-01", "2023-12-31"
CURATION_WORKFLOW = "curation_daily"
GATE_DAY = "2023-08-24"
CURATION_TASKS = ["curate_registry", "curate_visits", "curate_prescriptions"]


def daily_task_status(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Blocked, ready or waiting per workflow task and day of 2023."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return runlog.daily_status(ctx.raw("task_runs"), ["dag_id", "task_id"], STATUS_START, STATUS_END)


def daily_dag_status(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Blocked, ready or waiting per workflow and day of 2023."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return runlog.daily_status(ctx.raw("dag_runs"), ["dag_id"], STATUS_START, STATUS_END)


def run_duration_stats(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Run counts and durations per workflow task."""
    return runlog.run_duration_stats(JobContext.of(spark, source_dir, lake_root).raw("task_runs"))


def run_concurrency(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Most runs at once per workflow and day of 2023, and the time over one active run."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return runlog.run_concurrency(ctx.raw("dag_runs"), STATUS_START, STATUS_END)


GATED_SCHEMA = StructType([StructField("report", StringType()), StructField("gate", StringType()),
                           StructField("row_count", LongType())])


def gated_report_refresh(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                         day: str = GATE_DAY) -> DataFrame:
    """Daily report run: rebuild the share reports and the score only when curation is ready.

    The gate is one row computed in Spark; only that value reaches the driver.
    When it is not ready nothing is written and the old reports stay.
    """
    ctx = JobContext.of(spark, source_dir, lake_root)
    status = runlog.daily_status(ctx.raw("task_runs").where(F.col("dag_id") == CURATION_WORKFLOW),
                                 ["dag_id", "task_id"], day, day)
    state = runlog.gate(status, {"dag_id": CURATION_WORKFLOW}, CURATION_TASKS, day).first()["gate"]
    reports = [("yoy_by_specialty", yoy_by_specialty), ("yoy_by_state", yoy_by_state),
               ("physician_score", physician_score)]
    rows = []
    for name, job in reports:
        count = job(spark, source_dir, ctx.lake.root).count() if state == "ready" else None
        rows.append((name, state, count))
    return spark.createDataFrame(rows, GATED_SCHEMA)


# ---------------------------------------------------------------- metadata and SQL


def schema_report(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Column names and types of every raw table, as stored."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    return metadata.schema_report(spark, {name: ctx.raw(name) for name in RAW_TABLES})


# Default ad-hoc question: how rows flow from the raw zone through curation into a report.
ZONE_CENSUS_SQL = """
SELECT 'raw' AS zone, 'rx_records' AS table_name, count(*) AS row_count,
       sum(volume) AS volume FROM raw_rx_records
UNION ALL
SELECT 'curated', 'prescriptions', count(*), sum(volume) FROM curated_prescriptions
UNION ALL
SELECT 'curated', 'prescriptions_2023', count(*), sum(volume) FROM curated_prescriptions WHERE year = 2023
UNION ALL
SELECT 'marts', 'yoy_by_specialty_aligned', count(*), sum(volume_cur) FROM marts_yoy_by_specialty_aligned
"""


def zone_views(ctx: JobContext) -> dict[str, DataFrame]:
    """Every zone table under a SQL name: ``raw_<table>``, ``curated_<table>``, ``marts_<table>``.

    Tables stored in the lake are read as stored. The core tables and reports
    are worked out when the lake does not hold them yet.
    """
    reg, visits, rx = ctx.curated()
    views = {f"raw_{name}": ctx.raw(name) for name in RAW_TABLES}
    views.update({
        "curated_registry": reg,
        "curated_visits": visits,
        "curated_prescriptions": rx,
        "curated_registry_golden": registry.golden_record(reg),
        "marts_yoy_by_specialty": growth.yoy_share(reg, visits, rx, "specialty"),
        "marts_yoy_by_state": growth.yoy_share(reg, visits, rx, "state"),
        "marts_yoy_by_specialty_aligned": growth.yoy_share(
            reg, visits, rx, "specialty", options=growth.ShareOptions(align_periods=True)),
        "marts_physician_score": scoring.physician_score(reg, visits, rx),
    })
    for zone, table in ctx.lake.tables():
        # The raw and curated tables above are already read as stored, if that is up to date.
        if zone == "marts" or f"{zone}_{table}" not in views:
            views[f"{zone}_{table}"] = ctx.lake.read(zone, table)
    return views


def sql_over_zones(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                   sql: str = ZONE_CENSUS_SQL) -> DataFrame:
    """Answer SQL over raw, curated and report tables registered by name."""
    return metadata.sql_over_zones(spark, zone_views(JobContext.of(spark, source_dir, lake_root)), sql)


# Every table of a full rebuild: the job that writes it and where it is stored.
REBUILT_TABLES = [
    (ingest_items, "raw", "items"),
    (ingest_item_types, "raw", "item_types"),
    (land_items_text, "raw", "items_text"),
    (land_item_documents, "raw", "item_documents"),
    (curate_registry, "curated", "registry"),
    (curate_visits, "curated", "visits"),
    (curate_prescriptions, "curated", "prescriptions"),
    (quarantine_visits, "curated", "visits_quarantine"),
    (quarantine_prescriptions, "curated", "prescriptions_quarantine"),
    (physician_golden_record, "curated", "registry_golden"),
    (item_forms, "curated", "item_forms"),
    (item_moves, "curated", "item_moves"),
    (item_documents_current, "curated", "item_documents_current"),
    (weight_class_counts, "marts", "weight_class_counts"),
    (moves_per_item, "marts", "moves_per_item"),
    (moves_per_type, "marts", "moves_per_type"),
    (type_profile, "marts", "type_profile"),
    (yoy_by_specialty, "marts", "yoy_by_specialty"),
    (yoy_by_state, "marts", "yoy_by_state"),
    (physician_score, "marts", "physician_score"),
]


def lake_rebuild(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write every table of the lake anew and count each one as stored, by SQL under its job's name.

    Each job replaces its table whole, so a rerun after a stop ends like one clean run.
    """
    lake = JobContext.of(spark, source_dir, lake_root).lake
    stored = {}
    for job, zone, table in REBUILT_TABLES:
        # The schema makes a partitioned table without rows readable, as it has no files.
        schema = job(spark, source_dir, lake.root).schema
        stored[job.__name__] = lake.read(zone, table, schema)
    census = [f"SELECT '{zone.replace('marts', 'reports')}' AS zone, '{job.__name__}' AS table_name, "
              f"count(*) AS row_count, {len(stored[job.__name__].columns)} AS column_count "
              f"FROM {job.__name__}" for job, zone, _ in REBUILT_TABLES]
    return metadata.sql_over_zones(spark, stored, " UNION ALL ".join(census))


# ---------------------------------------------------------------- segments and models


def _segments(ctx: JobContext, k: int) -> tuple[DataFrame, DataFrame]:
    reg, visits, rx = _recent(ctx)
    registered = reg.where(F.col("physician_id").isNotNull()).select("physician_id").distinct()
    per_class = ctx.reuse(targeting.class_volumes(rx, AS_OF)
                          .join(registered, "physician_id", "left_semi"))
    visited = (visits.where(F.col("physician_id").isNotNull()).select("physician_id").distinct()
               .withColumn("visited", F.lit(True)))
    segs = (segments.physician_segments(per_class, k=k)
            .join(visited, "physician_id", "left")
            .select("physician_id", "segment", "volume_12m", "top_class",
                    F.coalesce("visited", F.lit(False)).alias("visited")))
    return segs, per_class


def physician_clusters(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                       k: int = 8) -> DataFrame:
    """Segments of registered physicians by 12-month prescription mix, with visit status."""
    return _segments(JobContext.of(spark, source_dir, lake_root), k)[0]


def segment_profile(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                    k: int = 8) -> DataFrame:
    """Size, visited share, mean volume and leading classes of each physician segment."""
    ctx = JobContext.of(spark, source_dir, lake_root)
    segs, per_class = _segments(ctx, k)
    segs = ctx.reuse(segs)
    return segments.segment_profile(segs, per_class)


MODEL_REPORT_SCHEMA = StructType([
    StructField("model", StringType()), StructField("accuracy", DoubleType()),
    StructField("baseline_accuracy", DoubleType()), StructField("training_rows", LongType()),
    StructField("holdout_rows", LongType()),
])


def unvisited_category_model(spark: SparkSession, source_dir: str,
                             lake_root: str | None = None) -> DataFrame:
    """Predict the category of never-visited physicians; trained on visited ones.

    Writes ``marts/unvisited_category_predictions`` and the held-out accuracy
    beside the majority baseline to ``marts/unvisited_category_model_report``.
    """
    ctx = JobContext.of(spark, source_dir, lake_root)
    reg, visits, rx = _recent(ctx)
    golden = ctx.reuse(registry.golden_record(reg, ["category", "specialty", "state"]))
    feats, _ = segments.mix_features(ctx.reuse(targeting.class_volumes(rx, AS_OF)))
    feats = ctx.reuse(feats)
    visited = visits.where(F.col("physician_id").isNotNull()).select("physician_id").distinct()
    unvisited = targeting.unvisited_physicians(reg, visits, rx, AS_OF).select("physician_id")
    labelled = (golden.where(F.col("category").isNotNull())
                .join(visited, "physician_id", "left_semi").join(feats, "physician_id"))
    unlabelled = golden.join(unvisited, "physician_id", "left_semi").join(feats, "physician_id")
    predictions, report = segments.category_model(labelled, unlabelled)
    ctx.lake.replace(spark.createDataFrame(
        [(report.model, report.accuracy, report.baseline_accuracy, report.training_rows,
          report.holdout_rows)], MODEL_REPORT_SCHEMA), "marts", "unvisited_category_model_report")
    return ctx.lake.replace(predictions, "marts", "unvisited_category_predictions")
