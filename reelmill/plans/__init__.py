"""Batch jobs.

Every job is a function ``job(spark, data_dir, work_dir=None, **options)`` that returns a DataFrame.
``data_dir`` holds the read-only source tables. ``work_dir`` stores output tables, models and
reports for downstream jobs to read. If it is omitted, the job uses a new directory under
``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with equivalent DuckDB queries used by the tests.
"""
