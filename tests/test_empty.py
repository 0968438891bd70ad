"""Every job and stream runs on a landing folder whose tables have no rows."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from rxlake.__main__ import _jobs
from rxlake.plans.context import RAW_TABLES
from tests.compare import data_dir


@pytest.fixture(scope="module")
def empty_source():
    folder = tempfile.mkdtemp(prefix="empty-source-")
    for t in (*RAW_TABLES, "rx_deliveries"):
        table = pq.read_table(os.path.join(data_dir("odd"), f"{t}.parquet"))
        pq.write_table(table.slice(0, 0), os.path.join(folder, f"{t}.parquet"))
    return folder


# Results that report on tables rather than rows keep their rows on empty input.
FIXED_ROWS = {"refresh_curated_zone": 3, "catalog_refresh": 8, "schema_report": None,
              "sql_over_zones": 4, "gated_report_refresh": 3, "key_match_report": 2,
              "lake_rebuild": 20, "stream_report_refresh": 4}


@pytest.mark.parametrize("name", sorted(_jobs()))
def test_runs_on_empty_tables(spark, empty_source, name):
    lake = tempfile.mkdtemp(prefix="empty-lake-")
    rows = _jobs()[name](spark, empty_source, lake).collect()
    expected = FIXED_ROWS.get(name, 0)
    if expected is not None:
        assert len(rows) == expected, (name, rows[:3])
