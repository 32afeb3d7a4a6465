"""Batch jobs.

Each job takes a SparkSession and ``source``, the directory containing its input tables, and returns
a DataFrame. Jobs that write output also take ``target``, a directory whose previous output is
overwritten. Without a target, they write to a new directory under ``spark.checkpoint.dir``.
"""
