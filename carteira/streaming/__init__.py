"""Structured Streaming jobs: the incremental forms of refinement, ingest,
arrival de-duplication, daily totals and the per-arrival refinement log.

Each job reads a folder where files land, keeps its progress (and any
state) in a checkpoint, and runs with ``trigger(availableNow=True)`` so
that a call processes everything that has landed and returns; calling it
again with the same checkpoint continues where it stopped.
"""
