"""Reading only those files of a source that can hold a range of versions.

A source that grows by new files holds a day's versions in few of them, but its files do not say which. The
index does: one row per data file with its oldest and newest version. Each call looks at the list of files
and reads one column of those that are new or changed. Rows of files that are gone or changed stop to count.

The index is exact. A file that got late rows covers a wider range, and is read whenever that range is asked for.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.functions.expressions import ntz_literal
from ticketlake.operators.windows import in_window
from ticketlake.schema import TICKET_SCHEMA, VERSION
from ticketlake.session import shared_dir

INDEX_SCHEMA = "path string, size bigint, modified timestamp, row_count bigint, oldest timestamp_ntz, newest timestamp_ntz"
_FILE = ["path", "size", "modified"]


def index_path(spark: SparkSession, source: str) -> str:
    """Where the index of ``source`` is kept: in the shared folder, so that later jobs find it."""
    return f"{shared_dir(spark)}/ticketlake-index/{hashlib.sha256(source.encode()).hexdigest()[:32]}"


def data_files(spark: SparkSession, source: str) -> DataFrame:
    """``path``, ``size`` and time of change of each Parquet file below ``source``. Reads no file."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(source)
    return listed.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))


def file_index(spark: SparkSession, source: str, index: str | None = None) -> DataFrame:
    """Oldest and newest version of each file of ``source``, brought up to date first."""
    index = index or index_path(spark, source)
    spark.createDataFrame([], INDEX_SCHEMA).write.mode("ignore").parquet(index)
    known = spark.read.schema(INDEX_SCHEMA).parquet(index).dropDuplicates(_FILE)
    files = data_files(spark, source)
    new = files.join(known, _FILE, "left_anti").persist()
    paths = [r["path"] for r in new.select("path").collect()]
    if paths:
        versions = spark.read.schema(T.StructType([TICKET_SCHEMA[VERSION]])).parquet(*paths)
        # rows name their file as a URL, where a plus sign stands for itself
        read = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        ranges = versions.groupBy(read.alias("path")).agg(
            F.count(F.lit(1)).alias("row_count"), F.min(VERSION).alias("oldest"), F.max(VERSION).alias("newest")
        )
        found = new.join(ranges, "path", "left").fillna(0, "row_count")
        found.select(*_FILE, "row_count", "oldest", "newest").coalesce(1).write.mode("append").parquet(index)
        known = spark.read.schema(INDEX_SCHEMA).parquet(index).dropDuplicates(_FILE)
    new.unpersist()
    return known.join(files, _FILE, "left_semi")


def files_between(spark: SparkSession, source: str, lo, hi, index: str | None = None) -> list[str]:
    """The files of ``source`` that can hold versions from ``lo`` up to ``hi``, the latter not included.

    A source of a single file is not indexed.
    """
    first = data_files(spark, source).select("path").take(2)
    if len(first) < 2:
        return [r["path"] for r in first]
    ranges = file_index(spark, source, index)
    some = ranges.where((F.col("newest") >= ntz_literal(lo)) & (F.col("oldest") < ntz_literal(hi)))
    return sorted(r["path"] for r in some.select("path").collect())


def read_between(spark: SparkSession, source: str, lo, hi, index: str | None = None) -> DataFrame:
    """Ticket rows with ``lo <= version < hi`` of the source stored at ``source``, from those files only."""
    paths = files_between(spark, source, lo, hi, index)
    rows = spark.read.schema(TICKET_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], TICKET_SCHEMA)
    return in_window(rows, lo, hi)
