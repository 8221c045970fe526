"""Session settings and the shared work area for jobs that write tables."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans shuffles at run time, splits
# skewed join partitions and coalesces small ones; the session time zone is UTC because all
# ticket times are naive UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # per-key streaming state (lines seen, day/ticket pairs) can grow large: keep it off-heap
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "ticketlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings (callers may override any)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Jobs write their tables and checkpoints below it, so every executor can read them and a lost
    executor loses nothing. Whoever starts the session must point it at shared storage.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable target (the shared folder)."""
    shared_dir(spark)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/ticketlake-work/{job}/{uuid.uuid4().hex}"


@contextmanager
def held_results() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that persists a result which is read several times; all are released at the end."""
    held = []

    def hold(df: DataFrame) -> DataFrame:
        held.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return held[-1]

    try:
        yield hold
    finally:
        for df in held:
            df.unpersist()


def ship_library(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once, so that they need no installation."""
    sc = spark.sparkContext
    if getattr(sc, "_ticketlake_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="ticketlake-lib-"), "ticketlake"),
        "zip",
        root_dir=os.path.dirname(package),
        base_dir=os.path.basename(package),
    )
    sc.addPyFile(archive)
    sc._ticketlake_shipped = True
