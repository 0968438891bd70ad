"""Jobs: read a source folder, run the transforms, write the lake's zones.

Every job is a function of ``(spark, source_dir)`` with an optional
``lake_root``; see :mod:`rxlake.plans.jobs`.
"""
