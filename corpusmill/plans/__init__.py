"""Predefined batch jobs.

Every job takes a SparkSession and the directory of input tables, and returns its result as a
DataFrame. Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
