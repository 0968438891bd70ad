"""Readers and writers: the lake's zones, relational tables and document collections."""

from rxlake.sources.lake import Lake, default_lake_root, read_source_table

__all__ = ["Lake", "default_lake_root", "read_source_table"]
