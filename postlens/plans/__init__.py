"""End-to-end jobs and predefined queries, with one module per pipeline stage.

A job (``run_*``) takes its inputs and an output directory. A query takes ``(spark, data_dir)``, reads the standard
tables from ``data_dir`` and returns a DataFrame; any output goes to a new directory under ``spark.checkpoint.dir``.
"""
