"""Structured Streaming jobs that update tables incrementally as records arrive.

A ``StreamJob`` watches a landing directory until it is stopped. The ``stream_`` functions backfill
a job from a data directory and return its output table once it has caught up.
"""
