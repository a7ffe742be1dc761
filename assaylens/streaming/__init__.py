"""Structured Streaming jobs. Each takes ``(spark, data_dir, output_dir, trigger_config)`` and returns its table.

Laboratory results can arrive days or months late and must still be processed, so no job sets a watermark. Output
tables converge to the result of a batch run over the same rows, regardless of arrival order. Restarting a job
with the same ``output_dir`` resumes it without losing or duplicating rows.
"""
