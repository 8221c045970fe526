"""Jobs: each reads the ticket tables from a folder and returns (and where needed writes) a result.

Every job takes ``(spark, tables_dir)`` plus optional parameters, where ``tables_dir`` holds the
tables as ``<name>.parquet``. Jobs that write tables write below the shared folder named by
``spark.checkpoint.dir``, in a fresh location per run.
"""
