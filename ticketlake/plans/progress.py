"""A progress log: which run or micro-batch completed, and where its outputs are.

Stored as a small Parquet folder of (run_id, payload JSON) rows in the shared folder, appended
once per completed run. A job that restarts reads the newest entry before the run it is about to
(re)do, so repeating a run never builds on its own partial output.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

PROGRESS_SCHEMA = "run_id long, payload string"


def record(spark: SparkSession, path: str, run_id: int, payload: dict) -> None:
    row = [(int(run_id), json.dumps(payload, default=str))]
    spark.createDataFrame(row, PROGRESS_SCHEMA).write.mode("append").parquet(path)


def entries(spark: SparkSession, path: str) -> list[tuple[int, dict]]:
    """All entries in order of their run_id; none if there is no log yet."""
    if latest(spark, path) is None:
        return []
    rows = spark.read.schema(PROGRESS_SCHEMA).parquet(path).orderBy("run_id").collect()
    return [(r["run_id"], json.loads(r["payload"])) for r in rows]


def latest(spark: SparkSession, path: str, before: int | None = None):
    """(run_id, payload) of the newest entry (with run_id < ``before`` if given), or None."""
    try:
        log = spark.read.schema(PROGRESS_SCHEMA).parquet(path)
        if before is not None:
            log = log.where(F.col("run_id") < before)
        row = log.orderBy(F.col("run_id").desc()).limit(1).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc).lower():
            return None
        raise
    if row is None:
        return None
    return row["run_id"], json.loads(row["payload"])
