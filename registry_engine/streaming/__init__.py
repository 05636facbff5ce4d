"""Incremental jobs on Structured Streaming: archive ingest, state counts, lead feed.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarted on the same folders resumes where it stopped without losing or
repeating input.  Runs use ``availableNow`` triggers: process what has
arrived, then stop -- suitable for scheduled incremental loads.
"""
