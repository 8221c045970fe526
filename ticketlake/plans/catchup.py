"""Catching up on many scheduled transfers at once, with the same result as running them in turn.

Running the daily transfer for each of hundreds of missed days would be hundreds of small Spark
jobs, each rewriting settled. When current does not change between those transfers, all of them
follow from a few data-parallel steps:

1. the settling lag is one number; each run's window is ``[lo, hi)`` with ``hi`` = run date
   minus the lag and ``lo`` = the previous window's newest staged version (or the oldest current
   version plus one second after an empty window). The newest current version below each
   ``hi`` comes from one job; the recurrence runs over the schedule (its length bounds it);
2. every run's staging is the current rows in its window: one broadcast join on the day
   (windows are schedule-sized), written once, partitioned by run;
3. per ticket, each run's staged pick updates settled when strictly newer than everything
   applied before it. A ticket has at most one pick per run, so the ordered window per ticket is
   bounded by the schedule length, not by the data. Each change is written to a change log
   partitioned by run; settled after any run is the given table overlaid with the last change of
   each ticket up to that run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions.expressions import trimmed_key
from ticketlake.operators.metrics import settling_lag
from ticketlake.operators.windows import (
    ONE_SECOND,
    max_version_below,
    newest_version,
    oldest_version,
    transfer_hi,
    transfer_lower_bound,
)
from ticketlake.schema import KEY, TICKET_COLUMNS, UPSERT_UPDATE_COLUMNS, VERSION
from ticketlake.sources.tables import write_table

FROZEN = [c for c in TICKET_COLUMNS if c not in UPSERT_UPDATE_COLUMNS and c != KEY]


def transfer_windows(spark: SparkSession, current: DataFrame, staging: DataFrame, schedule: list) -> DataFrame:
    """(run_id, lo, hi) of every scheduled transfer against a fixed current table."""
    lag = settling_lag(current).first()["lag_days"]
    his = [(r["run_id"], transfer_hi(r["run_date"], lag)) for r in schedule]
    runs = spark.createDataFrame(his, "run_id long, hi timestamp_ntz")
    newest = {r["run_id"]: r["newest_below"] for r in max_version_below(current, runs).collect()}
    oldest = oldest_version(current)
    lo = transfer_lower_bound(newest_version(staging), oldest)
    rows = []
    for run_id, hi in his:
        rows.append((run_id, lo, hi))
        top = newest.get(run_id)
        lo = top if top is not None and top >= lo else oldest + ONE_SECOND
    return spark.createDataFrame(rows, "run_id long, lo timestamp_ntz, hi timestamp_ntz")


def staged_per_run(current: DataFrame, windows: DataFrame) -> DataFrame:
    """Every run's staging rows (``run_id`` plus the ten columns, keys as stored)."""
    days = windows.where(F.col("lo") < F.col("hi")).select(
        "run_id", "lo", "hi", F.explode(F.sequence(F.col("lo").cast("date"), F.col("hi").cast("date"))).alias("_day")
    )
    rows = current.select(*TICKET_COLUMNS).where(F.col(VERSION).isNotNull())
    rows = rows.withColumn("_vd", F.col(VERSION).cast("date"))
    hits = rows.join(F.broadcast(days), rows["_vd"] == days["_day"], "inner").where(
        (F.col(VERSION) >= F.col("lo")) & (F.col(VERSION) < F.col("hi"))
    )
    return hits.select("run_id", *TICKET_COLUMNS)


def settled_changes(staged: DataFrame, settled: DataFrame) -> DataFrame:
    """The change each run makes to settled (one row per changed ticket and run).

    Inserts carry the staged row; updates carry the ticket's frozen columns with the staged
    status, version and close time.
    """
    picks = (
        staged.where(F.col(KEY).isNotNull())
        .groupBy("run_id", trimmed_key().alias("_k"))
        .agg(F.max(F.struct(*TICKET_COLUMNS)).alias("p"))
    )
    base = settled.select(trimmed_key().alias("_k"), F.struct(*TICKET_COLUMNS).alias("t"))
    joined = picks.join(base, "_k", "left")
    w = Window.partitionBy("_k").orderBy("run_id")
    before = F.max(F.col("p")[VERSION]).over(w.rowsBetween(Window.unboundedPreceding, -1))
    state_v = F.greatest(F.col("t")[VERSION], before)
    first_run = F.min("run_id").over(Window.partitionBy("_k"))
    first_pick = F.first("p").over(w)
    inserted = F.col("t").isNull() & (F.col("run_id") == first_run)
    changed = inserted | F.coalesce(F.col("p")[VERSION] > state_v, F.lit(False))
    frozen_src = F.when(F.col("t").isNotNull(), F.col("t")).otherwise(first_pick)
    out = joined.select(
        "run_id",
        F.col("_k").alias(KEY),
        *[frozen_src[c].alias(c) for c in FROZEN],
        *[F.col("p")[c].alias(c) for c in UPSERT_UPDATE_COLUMNS],
        changed.alias("_changed"),
    )
    return out.where("_changed").select("run_id", *TICKET_COLUMNS)


def settled_after(settled: DataFrame, changes: DataFrame, last_run: int | None = None) -> DataFrame:
    """Settled after ``last_run`` (all runs if None): the given table overlaid with each ticket's
    latest change up to that run. Keys trimmed."""
    if last_run is not None:
        changes = changes.where(F.col("run_id") <= last_run)
    latest = changes.groupBy(KEY).agg(F.max(F.struct("run_id", *TICKET_COLUMNS)).alias("c"))
    latest = latest.select(*[F.col("c")[c].alias(c) for c in TICKET_COLUMNS])
    base = settled.select(*TICKET_COLUMNS).withColumn(KEY, trimmed_key())
    untouched = base.join(latest.select(F.col(KEY).alias("_ck")), F.col(KEY) == F.col("_ck"), "left_anti")
    return untouched.unionByName(latest)


def transfer_catch_up(
    spark: SparkSession, current: DataFrame, staging: DataFrame, settled: DataFrame, schedule: list, root: str
) -> DataFrame:
    """All scheduled transfers against a fixed current table; writes each run's staging and the
    settled changes (both partitioned by run) and the final settled table, which it returns."""
    windows = transfer_windows(spark, current, staging, schedule)
    write_table(windows, f"{root}/windows")
    staged = staged_per_run(current, spark.read.parquet(f"{root}/windows"))
    write_table(staged, f"{root}/staging", partition_by=["run_id"])
    staged = spark.read.parquet(f"{root}/staging")
    write_table(staged.where(F.col(KEY).isNull()), f"{root}/quarantine")
    write_table(settled_changes(staged, settled), f"{root}/settled_changes", partition_by=["run_id"])
    changes = spark.read.parquet(f"{root}/settled_changes")
    write_table(settled_after(settled, changes), f"{root}/settled")
    return spark.read.parquet(f"{root}/settled").select(*TICKET_COLUMNS)


# ------------------------------------------------------------------ metrics over a series of loads


def current_lifetimes(initial: DataFrame, batches: DataFrame, first_run, keep_archived_on_arrival: bool = False) -> DataFrame:
    """When each row enters and leaves current over a series of loads.

    ``initial`` is current before the first load; ``batches`` holds the loaded rows with ``run``
    (the order of the load that brings them, e.g. its run date). A row leaves current at the first
    load that brings a strictly newer version of its ticket; a loaded row superseded within its
    own load (or earlier) never enters. Rows of ``initial`` that are already superseded leave at
    ``first_run``. Returns the entering rows with ``enter`` and ``leave`` (NULL while current);
    with ``keep_archived_on_arrival`` also the rows superseded on arrival (``leave <= enter``).
    """
    start = F.lit(None).cast(batches.schema["run"].dataType)
    rows = (
        initial.select(*TICKET_COLUMNS).withColumn(KEY, trimmed_key()).withColumn("run", start)
        .unionByName(batches.select("run", *TICKET_COLUMNS).withColumn(KEY, trimmed_key()))
    )
    order_run = F.coalesce(F.col("run"), F.lit(first_run).cast(batches.schema["run"].dataType))
    versions = (
        rows.where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull())
        .groupBy(KEY, VERSION)
        .agg(F.min(order_run).alias("_arrives"))
    )
    from ticketlake.operators.sequence import later_min

    leaves = later_min(versions, KEY, VERSION, "_arrives", F.col(VERSION).cast("date"), "_leave")
    joined = rows.join(leaves.drop("_arrives"), [KEY, VERSION], "left")
    run_type = batches.schema["run"].dataType
    leave = F.when(
        F.col("run").isNull() & F.col("_leave").isNotNull(),
        F.greatest(F.col("_leave"), F.lit(first_run).cast(run_type)),
    ).otherwise(F.col("_leave"))
    out = joined.withColumn("leave", leave).withColumnRenamed("run", "enter").drop("_leave")
    if keep_archived_on_arrival:
        return out
    return out.where(entered())


def entered():
    """Rows of a lifetimes table that really entered current (not superseded on arrival)."""
    return F.col("enter").isNull() | F.col("leave").isNull() | (F.col("leave") > F.col("enter"))


def metric_changes(lifetimes: DataFrame, key) -> DataFrame:
    """Additive metric deltas per (run, group): + for rows entering, - for rows leaving."""
    from ticketlake.operators import metrics as M

    # a row counts once where it enters and once, negatively, where it leaves
    moves = [
        F.when(F.col(at).isNotNull(), F.struct(F.col(at).alias("run"), F.lit(sign).alias("sign")))
        for at, sign in (("enter", 1), ("leave", -1))
    ]
    moved = lifetimes.withColumn("_move", F.explode(F.array_compact(F.array(*moves))))
    counted = moved.groupBy(F.col("_move.run").alias("run"), F.col("_move.sign").alias("_sign"), key.alias("k")).agg(
        *M.lifecycle_aggregates()
    )
    signed = counted.select(
        "run", "k", *[(F.col("_sign") * F.coalesce(F.col(c), F.lit(0)).cast("long")).alias(c) for c in M.STATE_COLUMNS]
    )
    return signed.groupBy("run", "k").agg(*[F.sum(c).cast("long").alias(c) for c in M.STATE_COLUMNS])


def metric_state_by_run(initial_state: DataFrame, changes: DataFrame) -> DataFrame:
    """The additive state of each group after every run where it changed (run, k, columns).

    State after run r for a group is its row with the largest run <= r (the initial state for
    groups unchanged so far). The running sum is per group over its change runs, so its window is
    bounded by the number of runs.
    """
    from ticketlake.operators import metrics as M

    base = initial_state.withColumn("run", F.lit(None).cast(changes.schema["run"].dataType))
    both = base.unionByName(changes)
    w = Window.partitionBy("k").orderBy(F.col("run").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return both.select("run", "k", *[F.sum(c).over(w).cast("long").alias(c) for c in M.STATE_COLUMNS])


def latest_state(state_by_run: DataFrame, run=None) -> DataFrame:
    """Each group's state after run ``run`` (the last run if None); emptied groups dropped."""
    from ticketlake.operators import metrics as M

    if run is not None:
        state_by_run = state_by_run.where(F.col("run").isNull() | (F.col("run") <= F.lit(run)))
    last = state_by_run.groupBy("k").agg(F.max(F.struct("run", *M.STATE_COLUMNS)).alias("s"))
    return last.select("k", *[F.col("s")[c].alias(c) for c in M.STATE_COLUMNS]).where(F.col("_rows") != 0)
