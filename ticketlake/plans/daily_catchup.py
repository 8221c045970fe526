"""Catching up on many scheduled days of the daily load and transfer at once.

Running a load and a transfer per missed day means hundreds of small jobs, each rewriting
current and settled. Because the source does not change while catching up, the same tables
follow from a handful of data-parallel steps:

1. **Extract windows.** Run k reads ``[mark + 1 s, run_ts)``; the new mark is the newest loadable
   (within width) version it read. One job finds, per run, the newest loadable version below its
   ``run_ts``; a recurrence over the schedule turns that into every window.
2. **Current and history.** Each loaded row enters current at its run and leaves at the first run
   that loads a strictly newer version of its ticket. That interval says what current holds after
   any run (stored as the current table's row lifetimes). A row leaves for history at its leaving
   run, or at its own run when it is superseded on arrival, with ids that grow run by run.
3. **Settling lag per run.** The by-day metric state is additive, so per-day changes at each run
   give the sum and count of the days' rounded means after every run. That makes one lag per run.
4. **Transfer windows.** ``hi`` is the run date minus that run's lag. ``lo`` is the previous
   staging's newest version, or current's oldest plus one second after an empty staging. The
   newest and oldest versions then in current come from the rows reduced to one per day and
   lifetime. A recurrence gives every window.
5. **Staging and settled.** Every run's staging is the rows in current at that run inside its
   window. Per ticket, a staged pick changes settled when strictly newer than all applied before
   (see :mod:`ticketlake.plans.catchup`).

Every step writes its table in the shared folder and is recorded in a progress log, so a restart
continues with the first step not yet recorded.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.functions.expressions import trimmed_key
from ticketlake.operators import metrics as M
from ticketlake.operators.versions import assign_ids, max_id
from ticketlake.operators.windows import ONE_SECOND, extract_lower_bound, max_version_below, transfer_hi
from ticketlake.plans import catchup as C
from ticketlake.plans import progress
from ticketlake.plans.daily import TableState, clean_extract, read_current, state_from_payload, state_payload, width_reason
from ticketlake.schema import KEY, TICKET_COLUMNS, TICKET_SCHEMA, VERSION
from ticketlake.sources.landing import legacy_line
from ticketlake.sources.tables import read_history, read_tickets, write_table

# What a series of transfers writes.
TRANSFER_TABLES = ["transfer_windows", "staging", "last_staging", "transfer_quarantine", "settled_changes", "settled"]


class _Steps:
    """Runs each named step once; a restart skips the steps already recorded."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.log = spark, f"{root}/_progress"
        found = progress.latest(spark, self.log)
        self.done = set(found[1]["steps"]) if found else set()

    def run(self, name: str, fn) -> None:
        if name in self.done:
            return
        fn()
        self.done.add(name)
        progress.record(self.spark, self.log, len(self.done), {"steps": sorted(self.done)})


def _rows_in_windows(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """(run_id, lo, hi, row columns) for rows with lo <= version < hi, joined on the version's day."""
    days = windows.where(F.col("lo") < F.col("hi")).select(
        "run_id", "lo", "hi", F.explode(F.sequence(F.col("lo").cast("date"), F.col("hi").cast("date"))).alias("_day")
    )
    dated = rows.where(F.col(VERSION).isNotNull()).withColumn("_vd", F.col(VERSION).cast("date"))
    hits = dated.join(F.broadcast(days), dated["_vd"] == days["_day"], "inner")
    return hits.where((F.col(VERSION) >= F.col("lo")) & (F.col(VERSION) < F.col("hi"))).drop("_vd", "_day")


def _alive_at(run_col):
    return (F.col("enter").isNull() | (F.col("enter") <= run_col)) & (F.col("leave").isNull() | (F.col("leave") > run_col))


def _lags(spark: SparkSession, initial: DataFrame, lives: DataFrame, run_ids: list[int]) -> dict[int, int]:
    """The settling lag after each run's load, from per-day metric changes."""
    changes = C.metric_changes(lives.where(C.entered()), M.day_key())
    by_run = C.metric_state_by_run(M.metric_state(initial, M.day_key()), changes)
    cents = (M.rounded_mean(F.col("_days_sum"), F.col("_days_n")) * 100).cast("long")
    present = F.col("_rows") > 0
    s = by_run.select("run", "k", F.when(present, cents).otherwise(F.lit(0)).alias("f"), present.cast("long").alias("n"))
    from pyspark.sql import Window

    w = Window.partitionBy("k").orderBy(F.col("run").asc_nulls_first())
    deltas = s.select(
        "run",
        (F.col("f") - F.coalesce(F.lag("f").over(w), F.lit(0))).alias("df"),
        (F.col("n") - F.coalesce(F.lag("n").over(w), F.lit(0))).alias("dn"),
    ).groupBy("run").agg(F.sum("df").alias("df"), F.sum("dn").alias("dn"))
    per_run = {r["run"]: (r["df"], r["dn"]) for r in deltas.collect()}
    total, days = per_run.get(None, (0, 0))
    lags = {}
    for k in run_ids:
        df_, dn_ = per_run.get(k, (0, 0))
        total, days = total + df_, days + dn_
        if days == 0:
            raise ValueError(f"settling lag of an empty current table (run {k})")
        q = abs(total) // (days * 100)
        lags[k] = int(q if total >= 0 else -q)
    return lags


def _alive_range(spark: SparkSession, lives: DataFrame, his: list[tuple[int, dt.datetime]]) -> dict:
    """Per run (run_id, hi): the newest version before the day ``hi`` and the oldest version in current at that run.

    Rows are first reduced to one per day, entering run and leaving run. Each version is loaded by one run, so
    calendar and schedule bound what is then spread over the runs.
    """
    first, last = his[0][0], his[-1][0]
    spans = (
        lives.where(F.col(VERSION).isNotNull())
        .groupBy(F.col(VERSION).cast("date").alias("day"), "enter", "leave")
        .agg(F.max(VERSION).alias("newest"), F.min(VERSION).alias("oldest"))
        .withColumn("from", F.coalesce("enter", F.lit(first)))
        .withColumn("to", F.coalesce(F.col("leave") - 1, F.lit(last)))
        .where(F.col("from") <= F.col("to"))
    )
    runs = spark.createDataFrame([(k, hi.date()) for k, hi in his], "run_id long, hi_day date")
    at_runs = spans.select("day", "newest", "oldest", F.explode(F.sequence("from", "to")).alias("run_id"))
    found = at_runs.join(F.broadcast(runs), "run_id").groupBy("run_id").agg(
        F.max(F.when(F.col("day") < F.col("hi_day"), F.col("newest"))).alias("newest"), F.min("oldest").alias("oldest")
    )
    return {r["run_id"]: (r["newest"], r["oldest"]) for r in found.collect()}


def write_transfer_windows(
    spark: SparkSession, current: DataFrame, lives: DataFrame, staging: DataFrame, runs: list[tuple[int, dt.date]], path: str
) -> None:
    """Write lag and window (run_id, lag_days, lo, hi) of the transfer after each run's load.

    ``runs`` holds run ids and run dates in order, ``current`` the table before the first of them, and
    ``lives`` when each of its rows and of the loaded ones enters and leaves it, by run id.
    """
    initial = current.select(*TICKET_COLUMNS).withColumn(KEY, trimmed_key())
    lags = _lags(spark, initial, lives, [k for k, _ in runs])
    his = [(k, transfer_hi(run_date, lags[k])) for k, run_date in runs]
    in_current = _alive_range(spark, lives, his)
    lo = staging.agg(F.max(VERSION)).first()[0]
    out = []
    for k, hi in his:
        top, oldest = in_current.get(k, (None, None))
        if lo is None:
            if oldest is None:
                raise ValueError(f"cannot start a transfer from an empty current table (run {k})")
            lo = oldest + ONE_SECOND
        out.append((k, lags[k], lo, hi))
        lo = top if top is not None and top >= lo else None
    write_table(spark.createDataFrame(out, "run_id long, lag_days int, lo timestamp_ntz, hi timestamp_ntz"), path)


def write_transfers(spark: SparkSession, lives: DataFrame, settled: DataFrame, last_run: int, paths: dict[str, str]) -> None:
    """Write what the transfers of ``paths["transfer_windows"]`` give: every run's staging, the last one's
    on its own, staged rows without a key, every run's changes to settled, and the final settled table."""
    windows = spark.read.parquet(paths["transfer_windows"]).select("run_id", "lo", "hi")
    staged = _rows_in_windows(lives, windows).where(_alive_at(F.col("run_id"))).select("run_id", *TICKET_COLUMNS)
    write_table(staged, paths["staging"], partition_by=["run_id"])
    staged = spark.read.parquet(paths["staging"]).select("run_id", *TICKET_COLUMNS)
    write_table(staged.where(F.col("run_id") == last_run).select(*TICKET_COLUMNS), paths["last_staging"])
    write_table(staged.where(F.col(KEY).isNull()), paths["transfer_quarantine"])
    write_table(C.settled_changes(staged, settled), paths["settled_changes"], partition_by=["run_id"])
    changes = spark.read.parquet(paths["settled_changes"]).select("run_id", *TICKET_COLUMNS)
    write_table(C.settled_after(settled, changes), paths["settled"])


def resume_daily_runs(
    spark: SparkSession, source: DataFrame, given: TableState, schedule: list, root: str
) -> TableState:
    """Load and transfer for every scheduled run, after the last of them that is already done in ``root``.

    A call that ends with some run leaves the tables after it; a later call whose schedule begins with
    the same runs goes on from there. The result is the same as doing all runs at once.
    """
    ids = [r["run_id"] for r in schedule]
    log = f"{root}/_completed"
    state, done = given, 0
    found = progress.latest(spark, log, before=len(ids) + 1)
    while found:
        if found[1]["runs"] == ids[: found[0]]:
            state, done = state_from_payload(found[1]["state"]), found[0]
            break
        found = progress.latest(spark, log, before=found[0])
    if done == len(ids):
        return state
    series = hashlib.sha256(repr(ids).encode()).hexdigest()[:16]
    paths = daily_catch_up(
        spark,
        source,
        read_current(spark, state),
        read_history(spark, state.history),
        read_tickets(spark, state.staging),
        read_tickets(spark, state.settled),
        schedule[done:],
        f"{root}/after-{done}-{series}",
    )
    state = TableState(
        paths["current"], (*state.history, paths["history"]), paths["last_staging"], paths["settled"], clean=True
    )
    progress.record(spark, log, len(ids), {"runs": ids, "state": state_payload(state)})
    return state


def daily_catch_up(
    spark: SparkSession,
    source: DataFrame,
    current: DataFrame,
    history: DataFrame,
    staging: DataFrame,
    settled: DataFrame,
    schedule: list,
    root: str,
    transfers: bool = True,
) -> dict[str, str]:
    """The daily load then transfer for every scheduled run, as one catch-up. Returns the paths
    of what it wrote: windows, landing text, quarantine, current (lifetimes and final), history
    (partitioned by run), lags, transfer windows, staging (by run), settled changes (by run) and
    the final settled table. Without ``transfers`` it stops after current and history.
    """
    run_ids = [r["run_id"] for r in schedule]
    steps = _Steps(spark, root)
    loads = ["extract_windows", "extracts", "landing", "quarantine", "lifetimes", "current", "history"]
    paths = {name: f"{root}/{name}" for name in [*loads, *TRANSFER_TABLES]}
    run_ts = {r["run_id"]: r["run_ts"] for r in schedule}

    rows = clean_extract(source.select(*TICKET_COLUMNS)).withColumn("_wide", width_reason())

    def extract_windows():
        good = rows.where(F.col("_wide").isNull())
        runs = spark.createDataFrame([(k, run_ts[k]) for k in run_ids], "run_id long, hi timestamp_ntz")
        newest = {r["run_id"]: r["newest_below"] for r in max_version_below(good, runs).collect()}
        mark = current.agg(F.max(VERSION)).first()[0]
        out = []
        for r in schedule:
            lo = extract_lower_bound(mark, r["start_date"])
            top = newest.get(r["run_id"])
            if top is not None and top >= lo:
                mark = top
            out.append((r["run_id"], lo, r["run_ts"]))
        write_table(spark.createDataFrame(out, "run_id long, lo timestamp_ntz, hi timestamp_ntz"), paths["extract_windows"])

    steps.run("extract_windows", extract_windows)

    def extracts():
        # every run's extract, written once: the landing text, the quarantine and the load read it
        windows = spark.read.parquet(paths["extract_windows"])
        found = _rows_in_windows(rows, windows).select("run_id", "hi", *TICKET_COLUMNS, "_wide")
        write_table(found, paths["extracts"], partition_by=["run_id"])

    steps.run("extracts", extracts)
    # no run may have extracted anything, so the columns are given
    kept = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("hi", T.TimestampNTZType()), *TICKET_SCHEMA, T.StructField("_wide", T.StringType())])
    extracted = spark.read.schema(kept).parquet(paths["extracts"]).where("run_id is not null")

    def landing():
        text = extracted.select(F.col("hi").cast("date").cast("string").alias("ds"), legacy_line(extracted).alias("line"))
        text.hint("rebalance", "ds").write.mode("overwrite").partitionBy("ds").text(paths["landing"])
        wide = extracted.where(F.col("_wide").isNotNull()).select("run_id", *TICKET_COLUMNS, F.col("_wide").alias("reason"))
        write_table(wide, paths["quarantine"], partition_by=["run_id"])

    steps.run("landing", landing)

    def lifetimes():
        loaded = extracted.where(F.col("_wide").isNull()).select(F.col("run_id").alias("run"), *TICKET_COLUMNS)
        lives = C.current_lifetimes(current, loaded, run_ids[0], keep_archived_on_arrival=True)
        write_table(lives, paths["lifetimes"])

    steps.run("lifetimes", lifetimes)
    lives = spark.read.parquet(paths["lifetimes"])
    alive = lives.where(C.entered())

    def current_and_history():
        write_table(alive.where(F.col("leave").isNull()).select(*TICKET_COLUMNS), paths["current"])
        archived = lives.where(F.col("leave").isNotNull()).withColumn(
            "run_id", F.when(F.col("enter").isNull(), F.col("leave")).otherwise(F.greatest("enter", "leave"))
        )
        stamps = spark.createDataFrame([(k, run_ts[k]) for k in run_ids], "run_id long, backlog_ts timestamp_ntz")
        ordered = archived.select("run_id", *TICKET_COLUMNS).repartitionByRange(
            "run_id", F.xxhash64(*TICKET_COLUMNS)
        )
        numbered = assign_ids(ordered, max_id(history))
        out = numbered.join(F.broadcast(stamps), "run_id", "inner").select("id", "backlog_ts", *TICKET_COLUMNS, "run_id")
        write_table(out, paths["history"], partition_by=["run_id"])

    steps.run("current_and_history", current_and_history)
    if not transfers:
        return paths

    runs = [(r["run_id"], r["run_date"]) for r in schedule]
    steps.run("transfer_windows", lambda: write_transfer_windows(spark, current, lives, staging, runs, paths["transfer_windows"]))
    steps.run("staging_and_settled", lambda: write_transfers(spark, lives, settled, run_ids[-1], paths))
    return paths
