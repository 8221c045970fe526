"""Daily loads that take effect once and whole, with a journal of what each did.

A load writes its tables to folders that nothing refers to yet. One entry in a log then makes all of it visible:
the folders that current, history and the rejected rows now consist of, and the journal rows of the runs
that the entry adds. Whatever stops a load before that entry leaves the tables as they were, and the next
attempt goes on with the steps that were finished. A run that the log has is never loaded again.

Runs attempted in ascending order are loaded together (see :mod:`ticketlake.plans.daily_catchup`), with the result
of loading them in turn.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.operators.windows import extract_lower_bound, newest_version
from ticketlake.plans import progress
from ticketlake.plans.daily import TableState, read_current, state_from_payload, state_payload
from ticketlake.plans.daily_catchup import daily_catch_up
from ticketlake.schema import TICKET_SCHEMA
from ticketlake.sources.file_index import read_between
from ticketlake.sources.tables import read_history

JOURNAL_SCHEMA = (
    "run_id bigint, lower_bound timestamp_ntz, upper_bound timestamp_ntz, extracted_rows bigint, "
    "rejected_rows bigint, archived_rows bigint, current_rows bigint, history_rows bigint"
)


def load_once(spark: SparkSession, source: str, given: TableState, attempts: list, root: str) -> TableState:
    """Attempt runs (rows of the schedule) in order, and return the tables after them.

    ``given`` holds the tables before the first run ever loaded in ``root``. ``source`` is the location of the
    external source; only its files that can hold the runs' windows are read.
    """
    entries = progress.entries(spark, f"{root}/_commits")
    loaded = {row["run_id"] for _, entry in entries for row in entry["runs"]}
    waiting = {run["run_id"]: run for run in attempts if run["run_id"] not in loaded}
    state = state_from_payload(entries[-1][1]["state"]) if entries else given
    number, together = len(entries), []
    for run in [*waiting.values(), None]:
        if together and (run is None or run["run_id"] < together[-1]["run_id"]):
            number += 1
            state = _load(spark, source, state, together, root, number)
            together = []
        together.append(run)
    return state


def _load(spark: SparkSession, source: str, state: TableState, runs: list, root: str, number: int) -> TableState:
    """Load runs with ascending ids and enter them in the log."""
    ids = [r["run_id"] for r in runs]
    folder = f"{root}/{number}-{hashlib.sha256(repr(ids).encode()).hexdigest()[:16]}"
    current, history = read_current(spark, state), read_history(spark, state.history)
    lo = extract_lower_bound(newest_version(current), min(r["start_date"] for r in runs))
    rows = read_between(spark, source, lo, max(r["run_ts"] for r in runs))
    paths = daily_catch_up(spark, rows, current, history, None, None, runs, folder, transfers=False)

    per_run = lambda name, *sums: {
        r["run_id"]: r for r in spark.read.schema("run_id bigint, _wide string").parquet(paths[name]).groupBy("run_id").agg(*sums).collect()
    }
    extracted = per_run("extracts", F.count(F.lit(1)).alias("rows"), F.count("_wide").alias("rejected"))
    archived = per_run("history", F.count(F.lit(1)).alias("rows"))
    windows = {r["run_id"]: r for r in spark.read.parquet(paths["extract_windows"]).collect()}
    in_current, in_history, journal_rows = current.count(), history.count(), []
    for run_id in ids:
        n, rejected = (extracted[run_id]["rows"], extracted[run_id]["rejected"]) if run_id in extracted else (0, 0)
        left = archived[run_id]["rows"] if run_id in archived else 0
        in_current, in_history = in_current + n - rejected - left, in_history + left
        journal_rows.append({
            "run_id": run_id, "lower_bound": windows[run_id]["lo"], "upper_bound": windows[run_id]["hi"], "extracted_rows": n,
            "rejected_rows": rejected, "archived_rows": left, "current_rows": in_current, "history_rows": in_history,
        })
    after = TableState(paths["current"], (*state.history, paths["history"]), state.staging, state.settled, clean=True)
    entry = {"state": state_payload(after), "rejected": paths["quarantine"], "runs": journal_rows}
    progress.record(spark, f"{root}/_commits", number, entry)
    return after


def journal(spark: SparkSession, root: str) -> DataFrame:
    """What each run loaded in ``root`` did, one row per run."""
    log = spark.read.schema(progress.PROGRESS_SCHEMA).parquet(f"{root}/_commits")
    runs = F.from_json("payload", f"runs array<struct<{JOURNAL_SCHEMA.replace(' ', ':').replace(',:', ',')}>>")["runs"]
    return log.select(F.inline(runs))


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the runs loaded in ``root`` refused, with ``run_id`` and ``reason``."""
    paths = [entry["rejected"] for _, entry in progress.entries(spark, f"{root}/_commits")]
    schema = T.StructType([T.StructField("run_id", T.LongType()), *TICKET_SCHEMA, T.StructField("reason", T.StringType())])
    tables = [spark.read.schema(schema).parquet(path).where("run_id is not null") for path in paths]
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out
