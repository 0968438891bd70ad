"""rxlake: a PySpark analytics library for a pharmaceutical field-sales lake.

The library lands raw relational and document sources, curates the physician
registry, sales visits and prescription rows, builds year-over-year share
reports, scores physicians on record completeness and recency, flattens and
summarises a nested catalogue, checks scheduler run logs and keeps curated
tables up to date from streams.

Every transform is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst can prune, push down and plan it; the
``plans`` package wires them into jobs that read a source folder and write the
lake's zones.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
