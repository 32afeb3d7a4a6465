"""Spark runtime utilities for sessions, shared storage, parallelism and driver-side data."""
