"""Run one job from the command line.

    python -m rxlake refresh_curated_zone s3a://landing/daily --lake s3a://lake
    spark-submit --py-files rxlake.zip rxlake/__main__.py yoy_by_state /data/landing

The job's result is shown (first rows) unless ``--quiet``; jobs that write
tables have written them by then. Session settings come from spark-submit or
``spark-defaults.conf``; this is the only place the library creates a session.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession


def _jobs() -> dict:
    from rxlake.plans import jobs, streams

    names = {}
    for module in (jobs, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:3] == ("spark", "source_dir", "lake_root"):
                    names[name] = fn
    return names


def main(argv: list[str] | None = None) -> int:
    available = _jobs()
    parser = argparse.ArgumentParser(prog="rxlake", description="Run one rxlake job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("source_dir", help="folder where the raw tables land")
    parser.add_argument("--lake", default=None, help="lake root (default: under the warehouse dir)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--quiet", action="store_true", help="run without showing rows")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"rxlake-{args.job}").getOrCreate()
    result = available[args.job](spark, args.source_dir, args.lake)
    if args.quiet:
        result.write.format("noop").mode("overwrite").save()
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
