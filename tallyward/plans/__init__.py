"""Jobs for the visits warehouse, built from the generic operators and checks.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` holds the input
tables as ``NAME.parquet``. Jobs that write output also take ``output_dir``, which defaults to a
new directory under ``spark.checkpoint.dir``.
"""
