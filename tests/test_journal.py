"""Loads take effect once and whole, in whatever order and however often they are attempted."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ticketlake.operators.windows import in_window
from ticketlake.plans import journal as J
from ticketlake.plans import loads, progress
from ticketlake.plans.daily import Layout, ingest_run, read_history, read_tickets, repair_late
from ticketlake.sources.tables import read_table, table_path
from tests.helpers import assert_same_bag


def tables(spark, state):
    """All rows of current and history; keys without padding, ids left out."""
    plain = lambda df: sorted(map(str, df.withColumn("unique_key", F.rtrim("unique_key")).collect()))
    return plain(read_tickets(spark, state.current)), plain(read_history(spark, state.history).drop("id"))


def in_turn(spark, tables_dir, run_ids):
    """The same loads one after another, and what each did."""
    source = read_table(spark, tables_dir, "request_versions")
    runs = {r["run_id"]: r for r in loads._schedule(spark, tables_dir)}
    state, layout, rows = loads.given_state(tables_dir), Layout(tempfile.mkdtemp(prefix="turn-")), []
    for k in run_ids:
        state, info = ingest_run(spark, source, state, runs[k]["run_ts"], runs[k]["start_date"], layout, str(k))
        n = in_window(source, info["lo"], info["hi"]).count()
        rejected = spark.read.parquet(layout.quarantine("ingest", str(k))).count()
        sizes = read_tickets(spark, state.current).count(), read_history(spark, state.history).count()
        rows.append((k, info["lo"], info["hi"], n, rejected, info["archived"], *sizes))
    return state, rows


def test_each_run_counts_once_in_any_order(spark, odd):
    root, order = tempfile.mkdtemp(prefix="journal-"), [2, 3, 40, 5, 41]
    first = loads.load_journal(spark, odd, [2, 3], root)
    expected, rows = in_turn(spark, odd, order)
    assert_same_bag(first, rows[:2])
    assert_same_bag(loads.load_journal(spark, odd, [3, 40, 2, 5, 41, 40], root), rows)
    state = J.load_once(spark, table_path(odd, "request_versions"), loads.given_state(odd), [], root)
    assert tables(spark, state) == tables(spark, expected)
    ids = read_history(spark, state.history).select("id")
    assert ids.distinct().count() == ids.count()
    assert J.rejected_rows(spark, root).where("reason is not null").count() == sum(r[4] for r in rows)


@pytest.mark.parametrize("stop", ["current_and_history", "commit"])
def test_a_stopped_load_changes_nothing_and_goes_on(spark, odd, monkeypatch, stop):
    root = tempfile.mkdtemp(prefix="stopped-")
    before = loads.load_journal(spark, odd, [1], root).collect()
    record = progress.record

    def fail(session, path, number, payload):
        if (stop == "commit") == path.endswith("_commits") and (stop == "commit" or stop in payload["steps"]):
            raise RuntimeError("stopped")
        record(session, path, number, payload)

    monkeypatch.setattr(progress, "record", fail)
    with pytest.raises(RuntimeError, match="stopped"):
        loads.load_journal(spark, odd, [2, 9], root)
    assert_same_bag(J.journal(spark, root), before)
    monkeypatch.setattr(progress, "record", record)
    after = loads.load_journal(spark, odd, [2, 9], root)
    assert_same_bag(after, loads.load_journal(spark, odd, [1, 2, 9], tempfile.mkdtemp(prefix="whole-")).collect())


def test_an_older_run_repeated_after_a_newer_one(spark, odd):
    source, runs = read_table(spark, odd, "request_versions"), loads._schedule(spark, odd)
    layout, state = Layout(tempfile.mkdtemp(prefix="older-")), loads.given_state(odd)
    for run in (runs[0], runs[60]):
        state, _ = ingest_run(spark, source, state, run["run_ts"], run["start_date"], layout, str(run["run_id"]))
    before = tables(spark, state)
    again, info = ingest_run(spark, source, state, runs[0]["run_ts"], runs[0]["start_date"], layout, str(runs[0]["run_id"]))
    assert again == state and info["archived"] == 0 and tables(spark, again) == before


def test_repair_of_its_own_output_in_the_same_folder(spark, odd):
    root, source = tempfile.mkdtemp(prefix="repaired-"), read_table(spark, odd, "request_versions")
    repaired = repair_late(spark, source, loads.given_state(odd), dt.datetime(2019, 7, 2), Layout(root), "repair-1")
    before = tables(spark, repaired)
    again = loads.repair_late_rows(spark, odd, root=root, state=repaired)
    assert tables(spark, repaired) == before
    assert sorted(map(str, again.collect())) == before[0]
