"""Reading and writing the ticket tables.

Tables are Parquet folders. Readers always pass the fixed schema (no inference), so a scan
reads only the footer columns it needs and predicates reach the Parquet reader. Writers never
overwrite a folder that is being read in the same job: each run writes new locations and hands
them to the next run, which stands in for the transactions of a database load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.schema import COLUMN_WIDTHS, HISTORY_SCHEMA, KEY, TABLE_SCHEMAS, TICKET_COLUMNS, TICKET_SCHEMA, TIME_COLUMNS, VERSION

# How text formats are read unless the caller says otherwise: blanks and line breaks in values stay, and
# damaged records fail the job.
TEXT_FORMATS = {
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # quoted empty text, which the reader would take for NULL
        "emptyValue": "\0",
    },
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (e.g. ``request_current``) from a folder of ``<name>.parquet`` tables."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def _strict_time(name: str) -> Column:
    """Text as ``TIMESTAMP_NTZ``; text that is no time fails the job."""
    time = F.col(name).try_cast("timestamp_ntz")
    wrong = F.raise_error(F.concat(F.lit(f"{name} is not a time: "), F.col(name)))
    return F.when(F.col(name).isNotNull() & time.isNull(), wrong).otherwise(time).alias(name)


def read_source(spark: SparkSession, location: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The ten ticket columns of a source stored in any format Spark reads, bound by name.

    ``location`` is a path, or the name of a table or view where ``fmt`` is ``table`` (for databases see
    :func:`read_database`). ``options`` go to the
    reader. Types are given in advance; a value that does not fit its column's type fails the job.
    """
    if fmt == "table":
        stored = spark.table(location).select(*TICKET_COLUMNS)
        return stored.to(TICKET_SCHEMA)
    if fmt not in TEXT_FORMATS:
        return spark.read.format(fmt).options(**options).schema(TICKET_SCHEMA).load(location)
    reader = spark.read.format(fmt).options(**(TEXT_FORMATS[fmt] | options))
    if fmt == "json":
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in TICKET_COLUMNS]))
    texts = reader.load(location)
    texts = texts.select(*[F.when(F.col(c) == "\0", "").otherwise(F.col(c)).alias(c) for c in TICKET_COLUMNS])
    return texts.select(*[_strict_time(c) if c in TIME_COLUMNS else F.col(c) for c in TICKET_COLUMNS])


def version_ranges(lo: dt.datetime, hi: dt.datetime, parts: int) -> list[str]:
    """SQL conditions that deal a table's rows to ``parts`` readers: equal spans of versions from ``lo`` to ``hi``.

    Each row fits exactly one of them, also if its version is NULL or outside that time.
    """
    cuts = [lo + (hi - lo) * i / parts for i in range(1, parts)]
    times = [f"TIMESTAMP '{cut.isoformat(sep=' ', timespec='seconds')}'" for cut in cuts]
    if not times:
        return ["1 = 1"]
    middle = [f"{VERSION} >= {a} AND {VERSION} < {b}" for a, b in zip(times, times[1:], strict=False)]
    return [f"{VERSION} < {times[0]} OR {VERSION} IS NULL", *middle, f"{VERSION} >= {times[-1]}"]


def read_database(
    spark: SparkSession, url: str, table: str, lo: dt.datetime, hi: dt.datetime, parts: int = 16, **properties: str
) -> DataFrame:
    """The ten ticket columns of a database table, read over ``parts`` connections at once.

    ``lo`` and ``hi`` are about its oldest and newest version; they only balance the readers. The table's own types
    are converted: times without a zone stay as they are, and padded text keeps its padding. A value that
    does not fit fails the job. ``properties`` go to the driver (user, password, fetchsize, ...).
    """
    reader = spark.read.option("preferTimestampNTZ", "true")
    stored = reader.jdbc(url, table, predicates=version_ranges(lo, hi, parts), properties=properties)
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TICKET_SCHEMA])


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Read a ticket table (current, staging, settled, source) stored at ``path``."""
    return spark.read.schema(TICKET_SCHEMA).parquet(path)


def read_history(spark: SparkSession, paths) -> DataFrame:
    """Read history stored in one or more folders (a path or a list of paths)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    # some folders are partitioned by run, others not
    return spark.read.schema(HISTORY_SCHEMA).option("recursiveFileLookup", "true").parquet(*paths).select(*HISTORY_SCHEMA.names)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write (replace) a Parquet table at ``path``; an empty input still leaves an empty table.

    A partitioned write is first rebalanced on its partition columns, so each folder gets few
    files instead of one per task, while adaptive execution still splits an oversized folder's
    rows over several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_bucketed(df: DataFrame, name: str, buckets: int) -> None:
    """Write (replace) table ``name`` with its rows in ``buckets`` by ticket, so that joins on the ticket need not shuffle it."""
    df.write.mode("overwrite").format("parquet").bucketBy(buckets, KEY).sortBy(KEY).saveAsTable(name)


class RecentFolders:
    """Folders that a job writes one after another, each replacing the one before.

    Only the newest ``keep`` remain; older ones are removed. It knows only what the same job
    reported with :meth:`add`, so it never removes anything else.
    """

    def __init__(self, spark: SparkSession, keep: int = 2):
        self.spark, self.keep, self.made = spark, keep, []

    def add(self, path: str) -> None:
        if path in self.made:
            return
        self.made.append(path)
        while len(self.made) > self.keep:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(self.made.pop(0))
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None) -> None:
    """Create a Parquet table if it does not exist, with its text columns limited to their widths.

    Rows already stored at ``location`` belong to the table at once.
    """
    types = {c: f"varchar({width})" for c, width in COLUMN_WIDTHS.items()}
    columns = ", ".join(f"{f.name} {types.get(f.name, f.dataType.simpleString())}" for f in schema.fields)
    place = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{place}")


def create_tables(spark: SparkSession, namespace: str, location: str | None = None) -> list[str]:
    """Create the schema and the four ticket tables of a load, if they do not exist yet.

    current, staging and settled share the ticket schema; history adds ``id`` and
    ``backlog_ts``. Returns the qualified table names.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    created = []
    for name in ["request_current", "request_backlog", "request_staging", "request_settled"]:
        place = f"{location.rstrip('/')}/{name}" if location else None
        create_table(spark, f"{namespace}.{name}", TABLE_SCHEMAS[name], place)
        created.append(f"{namespace}.{name}")
    return created
