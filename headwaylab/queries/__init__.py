"""Catalogue of the library's jobs as functions of ``(spark, tables_dir)``.

Each function reads the study tables it needs from ``tables_dir`` (one
``<name>.parquet`` per table), runs one job and returns its result as a
DataFrame.  Jobs that produce files write them under the session's shared
folder (``spark.checkpoint.dir``) and return what they wrote.
"""
