"""Named tables for a database of tickets, created and filled from a folder of tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.expressions import trimmed_key
from ticketlake.operators.upsert import upsert_newer
from ticketlake.operators.versions import split_by_batch_keys
from ticketlake.plans.daily import width_reason
from ticketlake.schema import HISTORY_SCHEMA, KEY, TICKET_SCHEMA
from ticketlake.session import ensure_checkpoint_dir, new_work_dir
from ticketlake.sources.tables import create_table, read_table, write_bucketed, write_table

# Table name, the given table that fills it, and its key where it has one.
TICKET_TABLES = [
    ("current", "request_current", None),
    ("history", "request_backlog", "id"),
    ("staging", "request_staging", None),
    ("settled", "request_settled", KEY),
]


def with_rejection(rows: DataFrame, key: str | None) -> DataFrame:
    """Add ``reason``: a value too wide for its column, or a key that is NULL or repeated; else NULL."""
    if key is None:
        return rows.withColumn("reason", width_reason())
    ensure_checkpoint_dir(rows.sparkSession)
    keyed = rows.withColumn("_key", trimmed_key() if key == KEY else F.col(key))
    # only keys are shuffled to find the repeated ones, and only once; the rows stay where they are
    repeated = keyed.where(F.col("_key").isNotNull()).groupBy("_key").count().where("count > 1").select("_key").checkpoint()
    once, again = split_by_batch_keys(keyed, repeated, "_key")
    missing = F.when(F.col("_key").isNull(), F.lit(f"null:{key}"))
    once = once.withColumn("reason", F.coalesce(width_reason(), missing))
    again = again.withColumn("reason", F.coalesce(width_reason(), F.lit(f"repeated:{key}")))
    return once.unionByName(again).drop("_key")


def create_ticket_tables(spark: SparkSession, tables_dir: str, schema: str | None = None) -> DataFrame:
    """Create current, history, staging and settled in ``schema`` (by default a new one) and fill them.

    Rows that break a column width or a key are set aside with a reason in ``<table>_rejected``. A table
    that exists already stays as it is. A table appears only with all its rows, so a run that was interrupted
    can be repeated. Returns each table's number of rows and of rejected rows.
    """
    schema = schema or f"tickets_{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    folder = new_work_dir(spark, "ticket-tables")
    for name, given, key in TICKET_TABLES:
        if spark.catalog.tableExists(f"{schema}.{name}"):
            continue
        checked = with_rejection(read_table(spark, tables_dir, given), key)
        rejected = checked.where(F.col("reason").isNotNull())
        rejected.write.mode("overwrite").saveAsTable(f"{schema}.{name}_rejected")
        write_table(checked.where(F.col("reason").isNull()).drop("reason"), f"{folder}/{name}")
        columns = HISTORY_SCHEMA if name == "history" else TICKET_SCHEMA
        create_table(spark, f"{schema}.{name}", columns, f"{folder}/{name}")
    counts = [
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {schema}.{name}) AS row_count, "
        f"(SELECT count(*) FROM {schema}.{name}_rejected) AS rejected_rows"
        for name, _, _ in TICKET_TABLES
    ]
    return spark.sql(" UNION ALL ".join(counts))


def upsert_into_buckets(spark: SparkSession, settled: str, staged: DataFrame, result: str, buckets: int = 512) -> None:
    """Apply staged tickets (one row per key) to table ``settled``, and write the outcome as table ``result``.

    ``settled`` is a result of this function or of ``write_bucketed``, with trimmed keys. Whatever the size of the
    batch, only the batch is shuffled: each bucket is read, merged and written by one task.
    """
    if settled == result:
        raise ValueError("an upsert cannot replace the table that it reads")
    merged = upsert_newer(spark.table(settled), staged, keys_trimmed=True)
    write_bucketed(merged, result, buckets)
