"""Streaming loads and streaming statistics over landing files and source versions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.operators import metrics as M
from ticketlake.operators.versions import keep_latest, merge_latest
from ticketlake.plans import progress
from ticketlake.plans.daily import (
    Layout,
    TableState,
    last_progress,
    load_lines,
    read_tickets,
    record_progress,
    state_from_payload,
    state_payload,
)
from ticketlake.plans.daily_catchup import TRANSFER_TABLES, write_transfer_windows, write_transfers
from ticketlake.schema import KEY, LANDING_LINES_SCHEMA, TICKET_COLUMNS, TICKET_SCHEMA, VERSION
from ticketlake.session import held_results
from ticketlake.sources.landing import run_date_of_file
from ticketlake.sources.tables import RecentFolders, write_table


def arriving_files(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The rows of files arriving under ``path``, oldest first, as a stream.

    All files that wait make up one micro-batch, unless ``files_per_batch`` limits it. A batch has costs of its
    own, such as a look at all of current. Many small ones would cost far more than the rows that they bring.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def run_file_stream(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> None:
    """Process every file now under ``source_path`` (oldest first) in micro-batches, then stop.

    ``availableNow`` drains what has arrived and ends; started again later, the same query picks
    up only files it has not seen (the checkpoint records processed files and batches).
    """
    query = (
        arriving_files(spark, source_path, schema, files_per_batch, fmt)
        .writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------------------------ landing files into current


def continuous_ingest(
    spark: SparkSession,
    landing_path: str,
    initial: TableState,
    root: str,
    files_per_batch: int | None = None,
    on_changes: Callable[[int, dict], None] | None = None,
) -> TableState:
    """Load landing files as they arrive: bad lines quarantined, good rows appended to current and
    superseded rows archived to history (ids continue).

    A batch writes only what it changes: the rows of its tickets become a layer on top of current, which
    ``read_current`` puts together. Current itself is written by the first batch, and when it has many
    layers. So storage grows with what arrives, not with the number of batches and restarts.

    Every good line reaches current, late ones included. ``on_changes(batch_id, info)`` sees the
    rows that entered and left current in each batch.
    """
    layout = Layout(root)
    # a repeated batch needs the tables before it, so the two newest copies of current stay
    copies = RecentFolders(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = last_progress(spark, layout, before=batch_id)
        state = before[1] if before else initial
        new_state, info = load_lines(spark, batch, state, layout, f"b{batch_id}", whole=False)
        if on_changes is not None and "entered" in info:
            on_changes(batch_id, info)
        record_progress(spark, layout, batch_id, new_state)
        if new_state.current == layout.current(f"b{batch_id}"):
            copies.add(new_state.current)

    run_file_stream(spark, landing_path, LANDING_LINES_SCHEMA, f"{root}/_stream", handle, files_per_batch)
    done = last_progress(spark, layout)
    return done[1] if done else initial


def continuous_load_and_transfer(
    spark: SparkSession,
    landing_path: str,
    initial: TableState,
    root: str,
    files_per_batch: int | None = None,
    hold_last_date: bool = False,
) -> TableState:
    """The daily cycle over landing files as they arrive: load each run date's files, then transfer.

    A stream takes every new file into an inbox, once. All waiting run dates are then loaded and
    transferred as one catch-up, with the result of doing them in turn, earliest first; a date without
    files has no run. The runs take effect when they are recorded, so a call that stopped is simply
    repeated.

    A date's files make up one run, however they arrive. While the newest date's files still come in,
    ``hold_last_date`` leaves it for a later call. Files of a date whose run is done are an error.
    """
    inbox, log, layout = f"{root}/inbox", f"{root}/_runs", Layout(root)
    query = (
        arriving_files(spark, landing_path, LANDING_LINES_SCHEMA, files_per_batch)
        .withColumn("run_date", run_date_of_file(F.col("file_name")))
        # by date, so that a date's lines come into few files, however many brought them; large dates are split
        .hint("rebalance", "run_date")
        .writeStream.format("parquet")
        .partitionBy("run_date")
        .option("path", inbox)
        .option("checkpointLocation", f"{root}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    found = progress.latest(spark, log)
    last_day, done = found or (None, {"lines": 0})
    state = state_from_payload(done["state"]) if found else initial
    lines = spark.read.schema(T.StructType([*LANDING_LINES_SCHEMA, T.StructField("run_date", T.DateType())])).parquet(inbox)
    day = F.unix_date("run_date").cast("long")
    loaded = F.lit(False) if last_day is None else F.coalesce(day <= last_day, F.lit(False))
    if lines.where(loaded).count() != done["lines"]:
        raise ValueError(f"files arrived for a run date that is done (up to {dt.date(1970, 1, 1) + dt.timedelta(last_day)})")
    waiting = lines.where(~loaded)
    if hold_last_date:
        waiting = waiting.where(F.col("run_date").isNull() | (F.col("run_date") < waiting.agg(F.max("run_date")).scalar()))
    sizes = waiting.groupBy(day.alias("run_id"), "run_date").agg(F.count(F.lit(1)).alias("n")).orderBy("run_id").collect()
    if not sizes:
        return state

    last_run = sizes[-1]["run_id"]
    tag = str(sizes[-1]["run_date"])
    # the transfers look at all of current, so the load has to give the lifetimes of all its rows
    after, _ = load_lines(spark, waiting.drop("run_date"), replace(state, clean=False), layout, tag)
    number = lambda c: F.unix_date(F.col(c).cast("date")).cast("long").alias(c)
    lives = spark.read.parquet(layout.changes(tag)).select(*TICKET_COLUMNS, number("enter"), number("leave"))
    paths = {name: f"{root}/transfers/to={tag}/{name}" for name in TRANSFER_TABLES}
    runs = [(r["run_id"], r["run_date"]) for r in sizes]
    write_transfer_windows(
        spark, read_tickets(spark, state.current), lives, read_tickets(spark, state.staging), runs, paths["transfer_windows"]
    )
    write_transfers(spark, lives, read_tickets(spark, state.settled), last_run, paths)
    state = replace(after, staging=paths["last_staging"], settled=paths["settled"])
    total = done["lines"] + sum(r["n"] for r in sizes)
    progress.record(spark, log, last_run, {"state": state_payload(state), "lines": total})
    return state


def streaming_metrics_by_day(
    spark: SparkSession,
    landing_path: str,
    initial: TableState,
    root: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the by-creation-day metrics current while landing files stream into current.

    The view is kept as additive per-day state, updated from the rows entering and leaving
    current in each batch (a ticket's newer version replaces its older one in the counts).
    """
    log = f"{root}/_metric_progress"

    def state_path(batch_id: int) -> str:
        return f"{root}/metric_state/batch={batch_id}"

    def update(batch_id: int, info: dict) -> None:
        prev = progress.latest(spark, log, before=batch_id)
        if prev is None:
            state = M.metric_state(read_tickets(spark, initial.current), M.day_key())
        else:
            state = spark.read.parquet(prev[1]["path"])
        new = M.merge_metric_state(
            state, M.metric_state(info["entered"], M.day_key()), M.metric_state(info["left"], M.day_key(), -1)
        )
        write_table(new, state_path(batch_id))
        progress.record(spark, log, batch_id, {"path": state_path(batch_id)})

    continuous_ingest(spark, landing_path, initial, root, files_per_batch, on_changes=update)
    last = progress.latest(spark, log)
    state = spark.read.parquet(last[1]["path"]) if last else M.metric_state(read_tickets(spark, initial.current), M.day_key())
    return M.day_view_from_state(state)


# ------------------------------------------------------------------ source versions as a stream


def streaming_keep_latest(
    spark: SparkSession, versions_path: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """The newest version(s) of every ticket, maintained from source rows arriving as a stream.

    The per-ticket state is a table: each batch merges its rows into the previous state and keeps
    the rows no strictly newer version supersedes. Late rows are never dropped.
    """
    log = f"{root}/_progress"
    copies = RecentFolders(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = progress.latest(spark, log, before=batch_id)
        path = f"{root}/state/batch={batch_id}"
        with held_results() as hold:
            rows = hold(batch.select(*TICKET_COLUMNS))
            if prev is None:
                kept = keep_latest(rows)
            else:
                # the state holds no superseded row, so only the batch's tickets can change
                state = spark.read.schema(TICKET_SCHEMA).parquet(prev[1]["path"])
                kept = merge_latest(state, rows, table_is_clean=True, hold=hold)
            write_table(kept, path)
        progress.record(spark, log, batch_id, {"path": path})
        copies.add(path)

    run_file_stream(spark, versions_path, TICKET_SCHEMA, f"{root}/_stream", handle, files_per_batch)
    last = progress.latest(spark, log)
    if last is None:
        return spark.createDataFrame([], TICKET_SCHEMA)
    return spark.read.schema(TICKET_SCHEMA).parquet(last[1]["path"])


def _complete_aggregate(
    spark: SparkSession, result: DataFrame, root: str, name: str
) -> DataFrame | None:
    """Run a streaming aggregate (complete mode) to the end of the available files.

    Each trigger writes the whole (small) result to its own folder and records it; the state of the
    aggregation lives in the state store under the query's checkpoint, so a restart resumes it.
    """
    log = f"{root}/{name}/_progress"

    def sink(df: DataFrame, batch_id: int) -> None:
        path = f"{root}/{name}/result/batch={batch_id}"
        write_table(df, path)
        progress.record(spark, log, batch_id, {"path": path})

    query = (
        result.writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{root}/{name}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last = progress.latest(spark, log)
    return spark.read.parquet(last[1]["path"]) if last else None


def streaming_updates_per_day(
    spark: SparkSession, versions_path: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Versions and distinct tickets per update day, from source rows arriving as a stream.

    Two stateful streaming queries over the same files: rows per day, and (day, ticket) pairs
    de-duplicated in the state store and then counted per day. There is no watermark, so a late
    row always counts; the state stores and checkpoints make a restart resume without loss or
    repeats.
    """

    def source() -> DataFrame:
        rows = arriving_files(spark, versions_path, TICKET_SCHEMA, files_per_batch)
        return rows.where(F.col(VERSION).isNotNull()).select(F.col(VERSION).cast("date").alias("date"), KEY)

    versions = _complete_aggregate(
        spark, source().groupBy("date").agg(F.count(F.lit(1)).alias("versions")), root, "versions"
    )
    pairs = source().where(F.col(KEY).isNotNull()).dropDuplicates(["date", KEY])
    tickets = _complete_aggregate(spark, pairs.groupBy("date").agg(F.count(F.lit(1)).alias("tickets")), root, "tickets")
    if versions is None:
        return spark.createDataFrame([], "date date, versions long, tickets long")
    if tickets is None:
        tickets = spark.createDataFrame([], "date date, tickets long")
    return versions.join(tickets, "date", "left").select(
        "date", F.col("versions").cast("long").alias("versions"), F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets")
    )


# ------------------------------------------------------------------ landing lines, deduplicated


def streaming_dedup_lines(
    spark: SparkSession, landing_path: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Pass each distinct landing line downstream once, with its first file and line number.

    A streaming aggregate keyed by the line text keeps each line's first occurrence and the trigger
    times that saw it first and last. A trigger gives all lines it met; those it saw for the first time
    are new, and pass. So a later copy (in any later file, after any restart) is dropped. Files
    arrive oldest first. A repeated trigger replaces its own output folder.
    """
    lines = arriving_files(spark, landing_path, LANDING_LINES_SCHEMA, files_per_batch).select(
        "line", F.struct("file_name", "line_number").alias("place"), F.current_timestamp().alias("trigger_time")
    )
    seen = lines.groupBy("line").agg(
        F.min("place").alias("place"), F.min("trigger_time").alias("first_seen"), F.max("trigger_time").alias("last_seen")
    )
    out = f"{root}/lines"

    def sink(met: DataFrame, batch_id: int) -> None:
        new = met.where(F.col("first_seen") == F.col("last_seen"))
        write_table(new.select("line", "place.file_name", "place.line_number"), f"{out}/batch={batch_id}")

    query = (
        seen.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    passed = spark.read.schema("line string, file_name string, line_number long").parquet(out)
    return passed.select("line", "file_name", "line_number")
