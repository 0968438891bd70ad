"""A full rebuild stores every table under its name; forecasts use the past only and beat simple ones."""

import datetime as dt

from pyspark.sql import functions as F

from rxlake.operators import curate, prescribing
from rxlake.plans import jobs
from rxlake.sources.lake import Lake, read_source_table
from tests.compare import data_dir


def test_rebuild_counts_tables_as_stored_and_can_be_repeated(spark, lake_root):
    source = data_dir("odd")
    first = jobs.lake_rebuild(spark, source, lake_root).collect()
    assert len({r.table_name for r in first}) == len(jobs.REBUILT_TABLES) == 20
    raw = read_source_table(spark, source, "item_catalog")
    landed = next(r for r in first if r.table_name == "land_items_text")
    assert (landed.row_count, landed.column_count) == (raw.count(), len(raw.columns))
    assert spark.sql("SELECT count(*) AS n FROM land_items_text").first().n == landed.row_count
    assert sorted(jobs.lake_rebuild(spark, source, lake_root).collect()) == sorted(first)


def test_forecast_beats_simple_ones(spark, lake_root):
    forecast = jobs.volume_forecast(spark, data_dir("sf0.01"), lake_root)
    assert forecast.where("predicted_volume IS NULL OR predicted_volume < 0").count() == 0
    errors = Lake(spark, lake_root).read("marts", "volume_forecast_errors").first()
    assert errors.physicians == forecast.count()
    assert errors.forecast_error <= min(errors.repeat_error, errors.median_error), errors


def test_forecast_ignores_later_rows(spark):
    source = data_dir("odd")
    reg = curate.curate_registry(read_source_table(spark, source, "physician_registry"))
    physicians = reg.where("physician_id IS NOT NULL").select("physician_id").distinct()
    rx = curate.curate_prescriptions(read_source_table(spark, source, "rx_records"))
    visits = curate.curate_visits(read_source_table(spark, source, "field_visits"))
    day = F.lit(dt.date(2023, 8, 24))
    full = prescribing.volume_forecast(physicians, rx, visits)
    past = prescribing.volume_forecast(physicians, rx.where(F.col("rx_date") <= day),
                                       visits.where(F.col("visit_date") <= day))
    assert sorted(full.collect()) == sorted(past.collect())


def test_quarters_of_one_pass_equal_separate_sums(spark):
    days = ["2023-08-24", "2023-08-25", "2023-05-24", "2023-05-25", "2022-08-24", "2022-08-25", "2022-01-01"]
    rx = spark.createDataFrame([("a", dt.date.fromisoformat(d), float(2 ** i)) for i, d in enumerate(days)]
                               + [("b", None, 1.0), ("b", dt.date(2023, 6, 1), None)],
                               "physician_id string, rx_date date, volume double")
    visits = spark.createDataFrame([("a", dt.date(2022, 8, 24)), ("b", dt.date(2023, 8, 24)), ("b", None)],
                                   "physician_id string, visit_date date")
    physicians = spark.createDataFrame([("a",), ("b",), ("c",)], "physician_id string")
    found = prescribing.quarter_features(physicians, rx, visits, "2023-08-24", (0, 1))
    assert sorted(map(tuple, found.collect())) == [
        # physician, quarters back, recent, earlier, visited, later
        ("a", 0, 9.0, 36.0, False, 2.0), ("a", 1, 4.0, 48.0, True, 9.0),
        ("b", 0, 0.0, 0.0, True, 0.0), ("b", 1, 0.0, 0.0, False, 0.0),
        ("c", 0, 0.0, 0.0, False, 0.0), ("c", 1, 0.0, 0.0, False, 0.0),
    ]
