"""Batch jobs. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write output also take `out_dir`, which defaults to a new folder under `spark.checkpoint.dir`.
"""
