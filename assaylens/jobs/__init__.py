"""Batch jobs that write tables. Each takes ``(spark, data_dir, output_dir)`` and returns a result.

A job writes only to its own subfolders of ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. Every job can be safely rerun after an interruption.
"""
