"""The command-line entry point runs jobs by name."""

import pytest

from rxlake.__main__ import _jobs, main
from tests.compare import data_dir


def test_every_job_and_stream_is_runnable_by_name():
    names = set(_jobs())
    assert {"refresh_curated_zone", "yoy_by_specialty", "stream_curate_visits",
            "similar_physicians", "catalog_refresh"} <= names
    assert "ingest_items_from_store" not in names


def test_runs_a_job(spark, lake_root, capsys):
    assert main(["weight_class_counts", data_dir("odd"), "--lake", lake_root]) == 0
    assert "weight_class" in capsys.readouterr().out


def test_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
