"""The daily load and the transfer, as Spark jobs over table locations.

Parquet tables are not updated in place, and overwriting a folder that the same job reads would
destroy its input. So every run reads the previous state's locations and writes a new state:

* ``current``, ``staging`` and ``settled`` - a new folder per run (a stream writes layers of changes to current);
* ``history`` - append-only, one partition folder per run, which that run overwrites when it is
  repeated (so a replay after a failure never duplicates rows);
* the landing text and quarantined rows - one folder per run date.

A run that fails is repeated from the same inputs; the caller moves on to the new state only once
a run returns. A small progress table records each completed run so a replay can resume.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.expressions import empty_to_null, ntz_literal, too_wide, trimmed_key
from ticketlake.operators.audits import stored_version_keys
from ticketlake.operators.metrics import settling_lag
from ticketlake.operators.upsert import pick_one_per_key, upsert_newer
from ticketlake.operators.versions import assign_ids_counted, max_id, split_by_batch_keys
from ticketlake.plans import progress
from ticketlake.plans.catchup import current_lifetimes
from ticketlake.operators.windows import (
    extract_lower_bound,
    in_window,
    newest_version,
    oldest_version,
    transfer_hi,
    transfer_lower_bound,
)
from ticketlake.schema import COLUMN_WIDTHS, KEY, TEXT_COLUMNS, TICKET_COLUMNS, TICKET_SCHEMA, VERSION
from ticketlake.sources import landing as L
from ticketlake.sources.file_index import read_between
from ticketlake.sources.landing import write_legacy_file
from ticketlake.sources.tables import read_history, read_tickets, write_table


@dataclass(frozen=True)
class TableState:
    """Locations of one state of the four tables (history may span several folders)."""

    current: str
    history: tuple[str, ...]
    staging: str
    settled: str
    max_history_id: int | None = None
    # True once a load wrote current: it then holds no superseded row
    clean: bool = False
    # folders of changes on top of current, oldest first: each has all rows of the tickets that it touches
    layers: tuple[str, ...] = ()


@dataclass
class Layout:
    """Folder layout of a series of runs below ``root``."""

    root: str
    extras: dict = field(default_factory=dict)

    def current(self, tag: str) -> str:
        return f"{self.root}/current/run={tag}"

    def staging(self, tag: str) -> str:
        return f"{self.root}/staging/run={tag}"

    def settled(self, tag: str) -> str:
        return f"{self.root}/settled/run={tag}"

    def history(self, tag: str) -> str:
        return f"{self.root}/history/run={tag}"

    def landing(self, run_date) -> str:
        return f"{self.root}/landing/ds={run_date}"

    def changes(self, tag: str) -> str:
        return f"{self.root}/changes/run={tag}"

    def quarantine(self, kind: str, tag: str) -> str:
        return f"{self.root}/quarantine/{kind}/run={tag}"

    def progress(self) -> str:
        return f"{self.root}/_progress"


MOST_LAYERS = 16


def read_current(spark: SparkSession, state: TableState) -> DataFrame:
    """The current table of ``state``: the stored one, with the tickets that later layers touch taken from the last of them."""
    base = read_tickets(spark, state.current)
    if not state.layers:
        return base
    layers = None
    for number, path in enumerate(state.layers, 1):
        rows = spark.read.parquet(path).withColumn("_layer", F.lit(number))
        layers = rows if layers is None else layers.unionByName(rows)
    # everything that a layer has of a ticket replaces what is below; rows without a key only add up
    last = layers.where(F.col(KEY).isNotNull()).groupBy(F.col(KEY).alias("_touched")).agg(F.max("_layer").alias("_last"))
    untouched, _ = split_by_batch_keys(base.withColumn(KEY, trimmed_key()), last.withColumnRenamed("_touched", KEY))
    newest = layers.where(F.col("leave").isNull()).join(last, F.col(KEY) == F.col("_touched"), "left")
    return untouched.unionByName(newest.where(F.col("_last").isNull() | (F.col("_layer") == F.col("_last"))).select(*TICKET_COLUMNS))


def clean_extract(extract: DataFrame, legacy_nulls: bool = False) -> DataFrame:
    """Empty text becomes NULL, as the bulk loader reads an empty field.

    With ``legacy_nulls`` a NULL in the first six columns becomes the text 'None', as it does
    after a pass through the legacy landing file; the views then count it as an ordinary value.
    """
    from ticketlake.schema import NONE_TOKEN_COLUMNS

    def one(c):
        if c not in TEXT_COLUMNS:
            return F.col(c)
        value = empty_to_null(c)
        if legacy_nulls and c in NONE_TOKEN_COLUMNS:
            value = F.when(F.col(c).isNull(), F.lit("None")).otherwise(value)
        return value.alias(c)

    return extract.select(*[one(c) for c in TICKET_COLUMNS])


def width_reason():
    """'too_wide:<column>' for the first column over its width, else NULL."""
    reason = None
    for c in COLUMN_WIDTHS:
        e = F.when(too_wide(c), F.lit(f"too_wide:{c}"))
        reason = e if reason is None else F.coalesce(reason, e)
    return reason


def split_by_width(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows within widths, rows over a width with ``reason``)."""
    tagged = rows.withColumn("reason", width_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


@dataclass
class BatchResult:
    """What appending one batch to current produces."""

    current: DataFrame
    history: DataFrame
    archived: int
    entered: DataFrame
    left: DataFrame


def apply_batch(
    current: DataFrame, batch: DataFrame, first_run: dt.datetime, start_id: int, changes: str, clean: bool = False
) -> BatchResult:
    """Append ``batch``, whose ``run`` is the time of the run that loads each row, to ``current``.

    Gives the new current, the history rows with new ids, stamped with the run that archives them, and
    the rows that entered and left current. One batch may hold many runs: the result is what
    loading them in turn gives. Rows that current held although superseded leave at ``first_run``. Keys are compared and kept without trailing blanks.

    A ``clean`` current holds no superseded row, as after any load. Then only the batch's tickets can
    change, and rows of other tickets pass through without a shuffle. The rows that can change are
    written to the folder ``changes`` with the runs at which they enter and leave; all results read it.
    """
    spark = current.sparkSession
    cur = current.select(*TICKET_COLUMNS).withColumn(KEY, trimmed_key())
    new = batch.select("run", *TICKET_COLUMNS).withColumn(KEY, trimmed_key())
    untouched = None
    if clean:
        untouched, cur = split_by_batch_keys(cur, new)
    write_table(current_lifetimes(cur, new, ntz_literal(first_run), keep_archived_on_arrival=True), changes)
    rows = spark.read.parquet(changes)
    stays, arrives = F.col("leave").isNull(), F.col("enter").isNotNull()
    new_current = rows.where(stays).select(*TICKET_COLUMNS)
    if untouched is not None:
        new_current = untouched.unionByName(new_current)
    stale = rows.where(~stays).select(F.greatest("enter", "leave").alias("backlog_ts"), *TICKET_COLUMNS)
    # ids grow run by run; the hash spreads a run that archives much over many tasks
    in_order = stale.repartitionByRange("backlog_ts", F.xxhash64(*TICKET_COLUMNS))
    numbered, archived = assign_ids_counted(in_order, start_id)
    return BatchResult(
        new_current,
        numbered,
        archived,
        entered=rows.where(stays & arrives).select(*TICKET_COLUMNS),
        left=rows.where(~stays & ~arrives).select(*TICKET_COLUMNS),
    )


def _history_max(spark: SparkSession, state: TableState) -> int:
    if state.max_history_id is not None:
        return state.max_history_id
    return max_id(read_history(spark, state.history)) if state.history else 0


def ingest_run(
    spark: SparkSession,
    source: DataFrame | str,
    state: TableState,
    run_ts: dt.datetime,
    start_date: dt.date,
    layout: Layout,
    tag: str,
    write_landing: bool = True,
    legacy_nulls: bool = False,
) -> tuple[TableState, dict]:
    """One daily load: extract above current's mark, land the file, append, archive, keep latest.

    Of a source given by its location, only the files that can hold the run's window are read.
    Where ``state`` already holds what the run ``tag`` loaded, even before later runs, it is returned as it is.
    """
    if layout.history(tag) in state.history:
        return state, {"lo": None, "hi": run_ts, "archived": 0}
    current = read_current(spark, state)
    mark = newest_version(current)
    lo, hi = extract_lower_bound(mark, start_date), run_ts
    # one run's extract feeds the landing file, the quarantine and the load: read the source once
    found = read_between(spark, source, lo, hi) if isinstance(source, str) else in_window(source, lo, hi)
    extract = found.select(*TICKET_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    if write_landing:
        write_legacy_file(extract, layout.landing(run_ts.date().isoformat()))
    good, wide = split_by_width(clean_extract(extract, legacy_nulls))
    write_table(wide, layout.quarantine("ingest", tag))

    new_state, applied = append_batch(spark, state, good.withColumn("run", ntz_literal(run_ts)), run_ts, layout, tag)
    extract.unpersist()
    return new_state, {"lo": lo, "hi": hi, "archived": applied.archived}


def append_batch(
    spark: SparkSession, state: TableState, batch: DataFrame, first_run: dt.datetime, layout: Layout, tag: str, whole: bool = True
) -> tuple[TableState, BatchResult]:
    """:func:`apply_batch` to the tables of ``state``; writes the new history and current.

    Unless ``whole``, only the changes to current are written, as a layer on top of it. Current is written
    anew when it has many layers, and when it may still hold superseded rows.
    """
    start_id = _history_max(spark, state)
    applied = apply_batch(read_current(spark, state), batch, first_run, start_id, layout.changes(tag), state.clean)
    hist_path = layout.history(tag)
    write_table(applied.history, hist_path)
    if whole or not state.clean or len(state.layers) == MOST_LAYERS:
        write_table(applied.current, layout.current(tag))
        current, layers = layout.current(tag), ()
    else:
        current, layers = state.current, (*state.layers, layout.changes(tag))
    new_state = replace(
        state,
        current=current,
        layers=layers,
        history=(*[h for h in state.history if h != hist_path], hist_path),
        max_history_id=start_id + applied.archived,
        clean=True,
    )
    return new_state, applied


def repair_late(
    spark: SparkSession, source: DataFrame, state: TableState, run_ts: dt.datetime, layout: Layout, tag: str
) -> TableState:
    """Load the versions at or before current's mark that neither current nor history holds.

    Where ``state`` already holds what the run ``tag`` loaded, it is returned as it is.
    """
    if layout.history(tag) in state.history:
        return state
    current = read_current(spark, state)
    held = stored_version_keys(current, read_history(spark, state.history))
    passed = source.where((F.col(KEY) != "") & (F.col(VERSION) <= current.agg(F.max(VERSION)).scalar()))
    late = passed.join(held, (trimmed_key() == F.col("_sk")) & (F.col(VERSION) == F.col("_sv")), "left_anti")
    good, wide = split_by_width(clean_extract(late))
    write_table(wide, layout.quarantine("late", tag))
    return append_batch(spark, state, good.withColumn("run", ntz_literal(run_ts)), run_ts, layout, tag)[0]


def remove_deleted(
    spark: SparkSession, source: DataFrame, state: TableState, run_ts: dt.datetime, layout: Layout, tag: str
) -> tuple[TableState, DataFrame]:
    """Take tickets that the source no longer has out of current, staging and settled.

    Their rows in current go to history, stamped ``run_ts``; rows without a key stay. Returns the new tables and
    one row per deleted ticket, with the rows it had in each table. Where ``state`` already holds what the
    run ``tag`` did, nothing is deleted.
    """
    names = ["current", "staging", "settled"]
    stored = [read_current(spark, state), read_tickets(spark, state.staging), read_tickets(spark, state.settled)]
    tables = {name: table.withColumn(KEY, trimmed_key()) for name, table in zip(names, stored, strict=True)}
    held = None
    for name, table in tables.items():
        keys = table.where(F.col(KEY).isNotNull()).select(KEY, F.lit(name).alias("_table"))
        held = keys if held is None else held.unionByName(keys)
    counts = held.groupBy(KEY).agg(*[F.count_if(F.col("_table") == name).alias(f"{name}_rows") for name in names])
    known = source.where(F.col(KEY).isNotNull()).select(trimmed_key().alias(KEY)).distinct()
    gone = counts.join(known, KEY, "left_anti")
    if layout.history(tag) in state.history:
        return state, gone.where(F.lit(False))
    write_table(gone, layout.changes(tag))
    gone = spark.read.parquet(layout.changes(tag))

    paths = {"current": layout.current(tag), "staging": layout.staging(tag), "settled": layout.settled(tag)}
    start_id = _history_max(spark, state)
    for name, table in tables.items():
        kept, removed = split_by_batch_keys(table, gone)
        if name == "current":
            stamped = removed.select(ntz_literal(run_ts).alias("backlog_ts"), *TICKET_COLUMNS)
            numbered, archived = assign_ids_counted(stamped, start_id)
            write_table(numbered, layout.history(tag))
        write_table(kept, paths[name])
    after = replace(state, **paths, layers=(), history=(*state.history, layout.history(tag)), max_history_id=start_id + archived)
    return after, gone


def stage_window(
    spark: SparkSession, current: DataFrame, staging: DataFrame, run_date, include_earliest: bool = False
) -> tuple[DataFrame, dict]:
    """The new staging rows: current rows in [lo, hi) of the settling window, and the bounds."""
    lag = settling_lag(current).first()["lag_days"]
    lo = transfer_lower_bound(newest_version(staging), oldest_version(current), include_earliest)
    hi = transfer_hi(run_date, lag)
    return in_window(current, lo, hi).select(*TICKET_COLUMNS), {"lag_days": lag, "lo": lo, "hi": hi}


def transfer_run(
    spark: SparkSession, state: TableState, run_date, layout: Layout, tag: str, include_earliest: bool = False
) -> tuple[TableState, dict]:
    """One transfer: settling lag, replace staging, then newer-wins upsert into settled.

    Where ``state`` already is the result of this transfer, it is returned as it is.
    """
    if state.settled == layout.settled(tag):
        return state, {"lag_days": None, "lo": None, "hi": None, "staged_keys": 0}
    current = read_current(spark, state)
    staged, info = stage_window(spark, current, read_tickets(spark, state.staging), run_date, include_earliest)
    staging_path = layout.staging(tag)
    write_table(staged, staging_path)
    staged = read_tickets(spark, staging_path)
    write_table(staged.where(F.col(KEY).isNull()), layout.quarantine("transfer", tag))
    picked = pick_one_per_key(staged.where(F.col(KEY).isNotNull()))
    rows = picked.count()
    settled = upsert_newer(read_tickets(spark, state.settled), picked, rows)
    settled_path = layout.settled(tag)
    write_table(settled, settled_path)
    info["staged_keys"] = rows
    return replace(state, staging=staging_path, settled=settled_path), info


# ------------------------------------------------------------------ progress of a series of runs


def state_payload(state: TableState) -> dict:
    return {
        "current": state.current,
        "history": list(state.history),
        "staging": state.staging,
        "settled": state.settled,
        "max_history_id": state.max_history_id,
        "clean": state.clean,
        "layers": list(state.layers),
    }


def state_from_payload(p: dict) -> TableState:
    layers = tuple(p.get("layers", ()))
    return TableState(
        p["current"], tuple(p["history"]), p["staging"], p["settled"], p["max_history_id"], p.get("clean", False), layers
    )


def record_progress(spark: SparkSession, layout: Layout, run_id: int, state: TableState) -> None:
    progress.record(spark, layout.progress(), run_id, state_payload(state))


def last_progress(spark: SparkSession, layout: Layout, before: int | None = None):
    """The newest completed run (run_id, state) - before ``before`` if given - or None."""
    found = progress.latest(spark, layout.progress(), before)
    return None if found is None else (found[0], state_from_payload(found[1]))


def replay_runs(
    spark: SparkSession,
    source: DataFrame,
    initial: TableState,
    schedule: list,
    layout: Layout,
    ingest: bool = True,
    transfer: bool = True,
) -> TableState:
    """Run the load (and/or the transfer) for each scheduled run in order, resuming after the last
    recorded run. ``schedule`` rows carry run_id, run_ts, run_date and start_date.
    """
    done = last_progress(spark, layout)
    state, after = (done[1], done[0]) if done else (initial, None)
    for run in schedule:
        if after is not None and run["run_id"] <= after:
            continue
        tag = str(run["run_id"])
        if ingest:
            state, _ = ingest_run(spark, source, state, run["run_ts"], run["start_date"], layout, tag)
        if transfer:
            state, _ = transfer_run(spark, state, run["run_date"], layout, tag)
        record_progress(spark, layout, run["run_id"], state)
    return state


def load_lines(
    spark: SparkSession, lines: DataFrame, state: TableState, layout: Layout, tag: str, whole: bool = True
) -> tuple[TableState, dict]:
    """Load a batch of landing lines: quarantine bad lines, append good rows, archive superseded.

    Each run date in the file names is one load, earliest first, and stamps the history rows that it
    archives. An empty batch changes nothing; a file name without a run date is an error. Unless ``whole``, only
    the changes to current are written (see :func:`append_batch`). The returned info holds the rows that ``entered`` and ``left`` current, unless the batch was empty.
    """
    # read and parsed once: the check, the quarantine and the load all use it. Only bad lines are needed as text
    parsed = L.parse_lines(lines).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    parsed = parsed.withColumn("run", L.run_date_of_file(F.col("file_name"))).persist(StorageLevel.MEMORY_AND_DISK)
    size, undated, first_date = parsed.agg(F.count(F.lit(1)), F.count_if(F.col("run").isNull()), F.min("run")).first()
    if not size or undated:
        parsed.unpersist()
    if not size:
        return state, {}
    if undated:
        raise ValueError(f"{undated} of {size} lines come from files without a run date (ds=YYYY-MM-DD) in their name")
    write_table(L.bad_lines(parsed), layout.quarantine("lines", tag))
    good = L.good_rows(parsed, ["run"]).withColumn("run", F.col("run").cast("timestamp_ntz"))
    new_state, applied = append_batch(spark, state, good, first_date, layout, tag, whole)
    parsed.unpersist()
    return new_state, {"entered": applied.entered, "left": applied.left}


def empty_tickets(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TICKET_SCHEMA)

