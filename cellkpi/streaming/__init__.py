"""Streaming jobs that update tables incrementally. Late-arriving rows are never dropped.

Each job is a class that accepts a streaming DataFrame from any source. A companion function taking
``(spark, source, target)`` backfills it from a stored table and returns the result.
"""
