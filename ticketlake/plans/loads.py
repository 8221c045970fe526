"""Load, transfer and landing-file jobs over a folder of ticket tables.

Jobs that change tables write a new state below the shared folder (``spark.checkpoint.dir``)
and return the resulting table read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import windows as W
from ticketlake.operators.upsert import StagedKeyError, upsert_pick, upsert_strict
from ticketlake.plans.daily import (
    Layout,
    TableState,
    empty_tickets,
    ingest_run,
    load_lines,
    read_tickets,
    repair_late,
    replay_runs,
    stage_window,
    transfer_run,
)
from ticketlake.schema import TEXT_COLUMNS, TICKET_COLUMNS
from ticketlake.session import new_work_dir
from ticketlake.sources import landing as L
from ticketlake.sources.file_index import read_between
from ticketlake.sources.tables import read_table, table_path, write_table

DEFAULT_LOOKBACK = dt.timedelta(days=30)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _schedule(spark: SparkSession, tables_dir: str) -> list:
    """The run schedule (a calendar of runs, small by nature) in run order."""
    return _t(spark, tables_dir, "run_schedule").orderBy("run_id").collect()


def given_state(tables_dir: str) -> TableState:
    """The four tables of a folder as the starting state of a load."""
    return TableState(
        current=table_path(tables_dir, "request_current"),
        history=(table_path(tables_dir, "request_backlog"),),
        staging=table_path(tables_dir, "request_staging"),
        settled=table_path(tables_dir, "request_settled"),
    )


# ------------------------------------------------------------------ windows


def extract_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scheduled run's extract window from current's high-water mark."""
    return W.extract_bounds(_t(spark, tables_dir, "request_current"), _t(spark, tables_dir, "run_schedule"))


def incremental_extract(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """The source versions one run extracts: its half-open window above the mark."""
    first = _schedule(spark, tables_dir)[0]
    mark = W.newest_version(_t(spark, tables_dir, "request_current"))
    lo = W.extract_lower_bound(mark, first["start_date"])
    return read_between(spark, table_path(tables_dir, "request_versions"), lo, run_ts or first["run_ts"])


def incremental_extract_lookback(
    spark: SparkSession, tables_dir: str, run_ts=None, lookback: dt.timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Extract with a look-back overlap before the mark, dropping versions already stored."""
    first = _schedule(spark, tables_dir)[0]
    current = _t(spark, tables_dir, "request_current")
    mark = W.newest_version(current)
    return W.extract_with_lookback(
        _t(spark, tables_dir, "request_versions"),
        current,
        _t(spark, tables_dir, "request_backlog"),
        mark,
        run_ts or first["run_ts"],
        lookback,
    )


def transfer_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scheduled transfer's staging window (staging's mark to run date minus lag)."""
    from ticketlake.operators.metrics import settling_lag

    current = _t(spark, tables_dir, "request_current")
    lag = settling_lag(current).first()["lag_days"]
    return W.transfer_bounds(current, _t(spark, tables_dir, "request_staging"), _t(spark, tables_dir, "run_schedule"), lag)


def run_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mark advancing over all scheduled runs, with what each run extracts."""
    source = _t(spark, tables_dir, "request_versions")
    mark = W.newest_version(_t(spark, tables_dir, "request_current"))
    windows = W.simulate_marks(spark, source, _t(spark, tables_dir, "run_schedule"), mark)
    return W.rows_per_window(source, windows)


# ------------------------------------------------------------------ daily load and transfer


def ingest_run_job(spark: SparkSession, tables_dir: str, run_ts=None, root: str | None = None) -> DataFrame:
    """One daily load on the given tables; returns the new current table."""
    run = _schedule(spark, tables_dir)[0]
    layout = Layout(root or new_work_dir(spark, "ingest_run"))
    state, _ = ingest_run(
        spark, table_path(tables_dir, "request_versions"), given_state(tables_dir),
        run_ts or run["run_ts"], run["start_date"], layout, "1",
    )
    return read_tickets(spark, state.current)


def repair_late_rows(
    spark: SparkSession, tables_dir: str, run_ts=None, root: str | None = None, state: TableState | None = None
) -> DataFrame:
    """Load the source versions that the daily loads skipped, because they arrived after the mark had
    passed them; returns the new current table.

    ``state`` holds the tables to repair, by default those of the folder. Once repaired, they have no late
    rows, so running the job again on its own output changes nothing.
    """
    layout = Layout(root or new_work_dir(spark, "repair_late_rows"))
    state = state or given_state(tables_dir)
    # every repair writes folders of its own, never those that ``state`` consists of
    state = repair_late(
        spark, _t(spark, tables_dir, "request_versions"), state,
        run_ts or _schedule(spark, tables_dir)[0]["run_ts"], layout, f"repair-{len(state.history)}",
    )
    return read_tickets(spark, state.current)


def extract_to_landing(spark: SparkSession, tables_dir: str, run_ts=None, root: str | None = None) -> DataFrame:
    """Write the run's extract as a legacy landing file; returns the lines read back."""
    run = _schedule(spark, tables_dir)[0]
    run_ts = run_ts or run["run_ts"]
    mark = W.newest_version(_t(spark, tables_dir, "request_current"))
    lo = W.extract_lower_bound(mark, run["start_date"])
    extract = read_between(spark, table_path(tables_dir, "request_versions"), lo, run_ts)
    path = Layout(root or new_work_dir(spark, "extract_to_landing")).landing(run_ts.date().isoformat())
    L.write_legacy_file(extract, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def initial_backfill(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """First load into empty tables: all versions from start date - 1 day up to the first run."""
    run = _schedule(spark, tables_dir)[0]
    layout = Layout(root or new_work_dir(spark, "initial_backfill"))
    empty = empty_tickets(spark)
    for path in (layout.current("0"), layout.staging("0"), layout.settled("0")):
        write_table(empty, path)
    state = TableState(layout.current("0"), (), layout.staging("0"), layout.settled("0"), 0)
    state, _ = ingest_run(
        spark, _t(spark, tables_dir, "request_versions"), state, run["run_ts"], run["start_date"], layout, "1"
    )
    return read_tickets(spark, state.current)


def stage_transfer_window(spark: SparkSession, tables_dir: str, run_date=None, root: str | None = None) -> DataFrame:
    """Replace staging with the settling window of current; returns the new staging table."""
    run_date = run_date or _schedule(spark, tables_dir)[0]["run_date"]
    staged, _ = stage_window(spark, _t(spark, tables_dir, "request_current"), _t(spark, tables_dir, "request_staging"), run_date)
    path = Layout(root or new_work_dir(spark, "stage_transfer_window")).staging("1")
    write_table(staged, path)
    return read_tickets(spark, path)


def transfer_run_job(spark: SparkSession, tables_dir: str, run_date=None, root: str | None = None) -> DataFrame:
    """One transfer on the given tables (lag, new staging, newer-wins upsert); returns settled."""
    run_date = run_date or _schedule(spark, tables_dir)[0]["run_date"]
    layout = Layout(root or new_work_dir(spark, "transfer_run"))
    state, _ = transfer_run(spark, given_state(tables_dir), run_date, layout, "1")
    return read_tickets(spark, state.settled)


def upsert_settled(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Strict upsert of staging into settled: a NULL or repeated staged key fails the job before
    anything is written, and the job then returns no rows."""
    staged = _t(spark, tables_dir, "request_staging")
    try:
        settled = upsert_strict(_t(spark, tables_dir, "request_settled"), staged)
    except StagedKeyError:
        return empty_tickets(spark)
    path = Layout(root or new_work_dir(spark, "upsert_settled")).settled("1")
    write_table(settled, path)
    return read_tickets(spark, path)


def upsert_settled_pick(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Upsert of staging into settled that quarantines NULL keys and keeps one row per key."""
    layout = Layout(root or new_work_dir(spark, "upsert_settled_pick"))
    settled, quarantined = upsert_pick(_t(spark, tables_dir, "request_settled"), _t(spark, tables_dir, "request_staging"))
    write_table(quarantined, layout.quarantine("transfer", "1"))
    write_table(settled, layout.settled("1"))
    return read_tickets(spark, layout.settled("1"))


def transfer_replay(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The transfer once per scheduled run date against the given (fixed) current table.

    Computed as one catch-up (see :mod:`ticketlake.plans.catchup`), which gives the same settled
    table as running the transfers one after another.
    """
    from ticketlake.plans.catchup import transfer_catch_up

    return transfer_catch_up(
        spark,
        _t(spark, tables_dir, "request_current"),
        _t(spark, tables_dir, "request_staging"),
        _t(spark, tables_dir, "request_settled"),
        _schedule(spark, tables_dir),
        root or new_work_dir(spark, "transfer_replay"),
    )


def transfer_replay_in_turn(spark: SparkSession, tables_dir: str, root: str | None = None, schedule: list | None = None) -> DataFrame:
    """The same transfers run one after another, each writing staging and settled (resumable).

    ``schedule`` holds the runs to do; by default all of ``run_schedule``."""
    layout = Layout(root or new_work_dir(spark, "transfer_replay_in_turn"))
    schedule = schedule or _schedule(spark, tables_dir)
    state = replay_runs(spark, None, given_state(tables_dir), schedule, layout, ingest=False)
    return read_tickets(spark, state.settled)


def replay_daily_tables(spark: SparkSession, tables_dir: str, root: str, schedule: list | None = None) -> TableState:
    """Daily load then transfer for every scheduled run, each on the previous run's outputs; returns the
    tables after the last run.

    Computed as one catch-up (see :mod:`ticketlake.plans.daily_catchup`), which gives the same
    tables as running the loads and transfers one after another. Runs already done in ``root`` are not repeated.
    """
    from ticketlake.plans.daily_catchup import resume_daily_runs

    source = _t(spark, tables_dir, "request_versions")
    return resume_daily_runs(spark, source, given_state(tables_dir), schedule or _schedule(spark, tables_dir), root)


def replay_daily_runs(spark: SparkSession, tables_dir: str, root: str | None = None, schedule: list | None = None) -> DataFrame:
    """The settled table after the daily load and transfer of every scheduled run."""
    state = replay_daily_tables(spark, tables_dir, root or new_work_dir(spark, "replay_daily_runs"), schedule)
    return read_tickets(spark, state.settled)


def replay_daily_runs_in_turn(spark: SparkSession, tables_dir: str, root: str | None = None, schedule: list | None = None):
    """The same daily loads and transfers run one after another (resumable); returns the final
    state's table locations."""
    layout = Layout(root or new_work_dir(spark, "replay_daily_runs_in_turn"))
    schedule = schedule or _schedule(spark, tables_dir)
    return replay_runs(spark, _t(spark, tables_dir, "request_versions"), given_state(tables_dir), schedule, layout)


def load_journal(spark: SparkSession, tables_dir: str, run_ids: list[int] | None = None, root: str | None = None) -> DataFrame:
    """Attempt daily loads in the given order and return the journal: one row per run, with what it did.

    Each run takes effect once and whole, however often it is attempted. By default all scheduled runs are
    attempted, and then all once more. With ``root``, the loads go on from what earlier calls did there.
    """
    from ticketlake.plans.journal import journal, load_once

    runs = {r["run_id"]: r for r in _schedule(spark, tables_dir)}
    attempts = [runs[k] for k in (run_ids if run_ids is not None else [*runs, *runs])]
    root = root or new_work_dir(spark, "load_journal")
    load_once(spark, table_path(tables_dir, "request_versions"), given_state(tables_dir), attempts, root)
    return journal(spark, root)


# ------------------------------------------------------------------ landing files


def parse_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed landing lines as typed ticket rows."""
    parsed = L.parse_lines(_t(spark, tables_dir, "landing_lines"))
    return L.good_rows(parsed, ["file_name", "line_number"])


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Set malformed lines aside (written where a load can be re-run from them) with a reason."""
    bad = L.bad_lines(L.parse_lines(_t(spark, tables_dir, "landing_lines")))
    path = Layout(root or new_work_dir(spark, "quarantine_bad_lines")).quarantine("lines", "all")
    write_table(bad, path)
    return spark.read.parquet(path)


def recover_quarantined_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Tickets of quarantined lines that only broke because the description holds the separator.

    Writes them as a batch that a load can take, and the other bad lines as the remaining quarantine.
    """
    layout = Layout(root or new_work_dir(spark, "recover_quarantined_lines"))
    read = L.recover_split_descriptions(L.bad_lines(L.parse_lines(_t(spark, tables_dir, "landing_lines"))))
    rest = read.where(~F.col("recovered")).select("file_name", "line_number", "line", "reason")
    write_table(rest, layout.quarantine("lines", "rest"))
    path = f"{layout.root}/recovered"
    write_table(read.where("recovered").select("file_name", "line_number", *TICKET_COLUMNS), path)
    return spark.read.parquet(path)


def load_landing_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load all landing lines as one batch: quarantine bad lines, append good rows, archive superseded."""
    layout = Layout(root or new_work_dir(spark, "load_landing_files"))
    state, _ = load_lines(spark, _t(spark, tables_dir, "landing_lines"), given_state(tables_dir), layout, "1")
    return read_tickets(spark, state.current)


def dedupe_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts occurring more than once, with how often, in how many files, first and last file."""
    lines = _t(spark, tables_dir, "landing_lines")
    return (
        lines.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("file_name").alias("files"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .where(F.col("occurrences") > 1)
    )


def landing_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, bad lines, version range of good rows and late rows."""
    parsed = L.parse_lines(_t(spark, tables_dir, "landing_lines"))
    run_date = L.run_date_of_file(F.col("file_name"))
    good = F.col("reason").isNull()
    late = good & (F.col("last_update_date") < F.date_sub(run_date, 1).cast("timestamp_ntz"))
    return parsed.groupBy("file_name").agg(
        F.first(run_date).alias("run_date"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(~good).alias("bad_lines"),
        F.min(F.when(good, F.col("last_update_date"))).alias("oldest_update_date"),
        F.max(F.when(good, F.col("last_update_date"))).alias("newest_update_date"),
        F.count_if(late).alias("late_rows"),
    )


def landing_round_trip(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write current rows as legacy lines, read the text back and parse it, showing the losses.

    Rows with a line break in a text column would come back in pieces, so they are left out.
    """
    path = f"{root or new_work_dir(spark, 'landing_round_trip')}/lines"
    texts = F.concat_ws("", *[F.col(c) for c in TEXT_COLUMNS])
    whole = _t(spark, tables_dir, "request_current").where(~texts.rlike(r"[\r\n]"))
    L.legacy_lines(whole).write.mode("overwrite").text(path)
    back = spark.read.text(path).select(F.col("value").alias("line"))
    parsed = L.parse_lines(back)
    return parsed.where(F.size(F.split(F.col("line"), r"\|", -1)) == len(TICKET_COLUMNS)).select(*TICKET_COLUMNS)


def export_settled_quoted(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Export settled as quoted pipe-delimited text and return the rows read back from it."""
    path = f"{root or new_work_dir(spark, 'export_settled_quoted')}/settled_text"
    L.write_quoted(_t(spark, tables_dir, "request_settled"), path)
    return L.read_quoted(spark, path)


def copy_text_format_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines read as the bulk text format reads them: escaped delimiters, decoded escapes.

    Returns file_name, line_number, the ten columns and ``reason`` for lines such a load rejects.
    """
    lines = _t(spark, tables_dir, "landing_lines")
    return L.parse_copy_text(lines).select("file_name", "line_number", *TICKET_COLUMNS, "reason")


def incremental_metrics_by_city(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """City metrics kept up to date from each daily load's changes to current.

    Landing files load one run date at a time. Instead of a Spark job per run, each row's entry
    into and exit from current is found for all runs at once; the metric state then moves by the
    rows entering (+) and leaving (-) at each run. The state after every run is stored (one row
    per city and run where it changed); the result is the state after the last run.
    """
    from ticketlake.operators import metrics as M
    from ticketlake.plans import catchup as C

    root = root or new_work_dir(spark, "incremental_metrics_by_city")
    initial = _t(spark, tables_dir, "request_current")
    parsed = L.parse_lines(_t(spark, tables_dir, "landing_lines"))
    loaded = L.good_rows(parsed, ["file_name"]).withColumn("run", L.run_date_of_file(F.col("file_name")))
    first_run = loaded.agg(F.min("run")).first()[0]
    if first_run is None:
        return M.metrics_by_city(initial)
    lives = C.current_lifetimes(initial, loaded.drop("file_name"), first_run)
    changes = C.metric_changes(lives, M.city_key())
    by_run = C.metric_state_by_run(M.metric_state(initial, M.city_key()), changes)
    write_table(by_run, f"{root}/city_metric_state")
    stored = spark.read.parquet(f"{root}/city_metric_state")
    return M.city_view_from_state(C.latest_state(stored))


def settled_after_run(spark: SparkSession, tables_dir: str, run_id: int | None = None, root: str | None = None) -> DataFrame:
    """Settled as it stood after one scheduled transfer (default the middle of the schedule), from a
    catch-up on the transfers up to that run."""
    from ticketlake.plans.catchup import transfer_catch_up

    schedule = _schedule(spark, tables_dir)
    run_id = run_id if run_id is not None else schedule[len(schedule) // 2]["run_id"]
    return transfer_catch_up(
        spark,
        *[_t(spark, tables_dir, name) for name in ("request_current", "request_staging", "request_settled")],
        [r for r in schedule if r["run_id"] <= run_id],
        root or new_work_dir(spark, "settled_after_run"),
    )


def current_after_run(spark: SparkSession, tables_dir: str, run_id: int | None = None, root: str | None = None) -> DataFrame:
    """Current as it stood after one scheduled daily load (default the middle of the schedule), from a
    catch-up on the loads up to that run. Keys trimmed."""
    from ticketlake.plans.daily_catchup import daily_catch_up

    schedule = _schedule(spark, tables_dir)
    run_id = run_id if run_id is not None else schedule[len(schedule) // 2]["run_id"]
    names = ["request_versions", "request_current", "request_backlog", "request_staging", "request_settled"]
    paths = daily_catch_up(
        spark,
        *[_t(spark, tables_dir, name) for name in names],
        [r for r in schedule if r["run_id"] <= run_id],
        root or new_work_dir(spark, "current_after_run"),
        transfers=False,
    )
    return read_tickets(spark, paths["current"])
