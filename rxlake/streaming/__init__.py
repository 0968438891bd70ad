"""Structured Streaming versions of the curation and status jobs.

Sources are folders where raw files land, read with a declared schema; every
query keeps its offsets (and state, if any) in a checkpoint folder, so a
restart resumes without losing or repeating input.
"""
