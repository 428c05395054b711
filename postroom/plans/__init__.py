"""Entry points that run each job and report against a single directory containing all input tables.

Each function takes ``(spark, data_dir)`` and returns the main result. Jobs write their tables to a new
directory under ``spark.checkpoint.dir``; call them directly to set the output directory or other parameters.
"""
