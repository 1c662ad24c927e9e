"""Runnable jobs: each binds operators to the landed tables under a root folder.

Every job is a function ``job(spark, root, **params) -> DataFrame``.  ``root``
is the folder holding the landed tables (one Parquet folder or file per
table name); tables a job writes go under the shared folder named by
``spark.checkpoint.dir``.
"""
