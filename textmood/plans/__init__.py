"""Runnable jobs.

Each job takes a SparkSession and the directory of input tables and returns a DataFrame. Jobs that
write results also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
