"""Catching up on many transfers at once equals running them one after another."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ticketlake.plans import catchup
from ticketlake.plans.daily import Layout, TableState, replay_runs, read_tickets
from ticketlake.schema import TICKET_SCHEMA
from ticketlake.sources.tables import write_table
from tests.helpers import assert_same_bag


def first_runs(spark, tables, n):
    return spark.read.parquet(f"{tables}/run_schedule.parquet").orderBy("run_id").limit(n).collect()


def _t(d, h=0):
    return dt.datetime(2019, 6, d, h)


def test_catch_up_equals_runs_in_turn_with_an_empty_window(spark):
    # Made-up tickets for the test: staging's mark lies past the first window, so the first run
    # stages nothing and the next one starts again from the oldest current version.
    current = [
        ("K1 ", "T", "d", "Dept", "Phone", "Open", _t(1), _t(1), None, "X"),
        ("K1 ", "T", "d", "Dept", "Phone", "Closed", _t(1), _t(2), _t(3), "X"),
        ("K2 ", "T", "d", "Dept", "Web", "New", _t(2), _t(4), None, "Y"),
        ("K3 ", "T", "d", "Dept", "Web", "New", _t(5), _t(6), None, "Y"),
        (None, "T", "d", "Dept", "Web", "New", _t(5), _t(6), None, "Y"),
        ("K4 ", "T", "d", "Dept", "Web", "New", _t(9), _t(12), None, "Y"),
    ]
    staging = [("K9 ", "T", "d", "Dept", "Web", "New", _t(1), _t(20), None, "Y")]
    settled = [
        ("K1 ", "T", "frozen", "Dept0", "Phone", "Open", _t(1), _t(1), None, "X"),
        ("K2 ", "T", "frozen", "Dept0", "Web", "New", _t(2), _t(9), None, "Y"),
    ]
    root = tempfile.mkdtemp(prefix="catchup-")
    paths = {}
    for name, rows in [("current", current), ("staging", staging), ("settled", settled)]:
        paths[name] = f"{root}/{name}"
        write_table(spark.createDataFrame(rows, TICKET_SCHEMA), paths[name])
    schedule = [
        {"run_id": i, "run_date": dt.date(2019, 6, 8 + 3 * i), "run_ts": None, "start_date": dt.date(2014, 1, 1)}
        for i in range(1, 6)
    ]
    cur = read_tickets(spark, paths["current"])
    fast = catchup.transfer_catch_up(
        spark, cur, read_tickets(spark, paths["staging"]), read_tickets(spark, paths["settled"]), schedule, f"{root}/fast"
    )
    state = TableState(paths["current"], (), paths["staging"], paths["settled"])
    slow = replay_runs(spark, None, state, schedule, Layout(f"{root}/slow"), ingest=False)
    assert_same_bag(fast, read_tickets(spark, slow.settled).collect())
    windows = spark.read.parquet(f"{root}/fast/windows").orderBy("run_id").collect()
    assert windows[0]["lo"] >= windows[0]["hi"]


def test_city_metric_state_after_each_run_equals_a_recount(spark, odd):
    from pyspark.sql import functions as F

    from ticketlake.operators import metrics as M
    from ticketlake.plans import loads
    from ticketlake.plans.daily import load_lines
    from ticketlake.sources import landing as L

    root = tempfile.mkdtemp(prefix="citystate-")
    final = loads.incremental_metrics_by_city(spark, odd, root=root)
    stored = spark.read.parquet(f"{root}/city_metric_state")
    lines = spark.read.parquet(f"{odd}/landing_lines.parquet")
    dates = sorted(r[0] for r in lines.select(L.run_date_of_file(F.col("file_name"))).distinct().collect())
    for run in (dates[0], dates[len(dates) // 2]):
        upto = lines.where(L.run_date_of_file(F.col("file_name")) <= F.lit(run))
        state, _ = load_lines(spark, upto, loads.given_state(odd), Layout(f"{root}/recount-{run}"), "1")
        expected = M.metrics_by_city(read_tickets(spark, state.current)).collect()
        assert_same_bag(M.city_view_from_state(catchup.latest_state(stored, run)), expected)
    assert final.count() > 0


def test_transfer_catch_up_equals_runs_in_turn_on_odd_tables(spark, odd):
    from ticketlake.plans import loads

    schedule = loads._schedule(spark, odd)[:10]
    root = tempfile.mkdtemp(prefix="catchup-odd-")
    fast = catchup.transfer_catch_up(
        spark,
        loads._t(spark, odd, "request_current"),
        loads._t(spark, odd, "request_staging"),
        loads._t(spark, odd, "request_settled"),
        schedule,
        f"{root}/fast",
    )
    slow = loads.transfer_replay_in_turn(spark, odd, f"{root}/slow", schedule=first_runs(spark, odd, 10))
    assert_same_bag(fast, slow.collect())


def test_daily_catch_up_equals_runs_in_turn(spark, odd):
    from pyspark.sql import functions as F

    from ticketlake.plans import loads
    from ticketlake.plans.daily import read_history

    root = tempfile.mkdtemp(prefix="daily-catchup-")
    loads.replay_daily_tables(spark, odd, f"{root}/fast", first_runs(spark, odd, 2))
    fast = loads.replay_daily_tables(spark, odd, f"{root}/fast", first_runs(spark, odd, 6))
    slow = loads.replay_daily_runs_in_turn(spark, odd, root=f"{root}/slow", schedule=first_runs(spark, odd, 6))
    for table in ["current", "staging", "settled"]:
        expected = read_tickets(spark, getattr(slow, table)).withColumn("unique_key", F.rtrim("unique_key"))
        got = read_tickets(spark, getattr(fast, table)).withColumn("unique_key", F.rtrim("unique_key"))
        assert_same_bag(got, expected.collect())
    history = read_history(spark, fast.history)
    assert_same_bag(history.drop("id"), read_history(spark, slow.history).drop("id").collect())
    ids = [r["id"] for r in history.where(F.col("backlog_ts") > "2019-07-01").select("id").collect()]
    start = spark.read.parquet(f"{odd}/request_backlog.parquet").agg(F.max("id")).first()[0]
    assert sorted(ids) == list(range(start + 1, start + 1 + len(ids)))
    # a restart repeats no run
    assert loads.replay_daily_tables(spark, odd, f"{root}/fast", first_runs(spark, odd, 6)) == fast


def test_tables_after_a_given_run_equal_the_runs_in_turn(spark, odd):
    from ticketlake.plans import loads

    root = tempfile.mkdtemp(prefix="after-run-")
    slow = loads.replay_daily_runs_in_turn(spark, odd, root=f"{root}/slow", schedule=first_runs(spark, odd, 3))
    current = loads.current_after_run(spark, odd, run_id=3, root=f"{root}/fast")
    assert_same_bag(current, read_tickets(spark, slow.current).collect())
    settled_slow = loads.transfer_replay_in_turn(spark, odd, f"{root}/tslow", schedule=first_runs(spark, odd, 4))
    settled_fast = loads.settled_after_run(spark, odd, run_id=4, root=f"{root}/tfast")
    assert_same_bag(settled_fast, settled_slow.collect())


def test_more_runs_in_the_same_folder_give_what_they_give_at_once(spark, odd):
    from ticketlake.plans import loads

    root = tempfile.mkdtemp(prefix="more-runs-")
    loads.replay_daily_runs(spark, odd, root=f"{root}/a", schedule=first_runs(spark, odd, 2))
    more = loads.replay_daily_runs(spark, odd, root=f"{root}/a", schedule=first_runs(spark, odd, 5))
    once = loads.replay_daily_runs(spark, odd, root=f"{root}/b", schedule=first_runs(spark, odd, 5))
    assert_same_bag(more, once.collect())


def test_repeating_a_finished_run_changes_nothing(spark, odd):
    from ticketlake.plans import loads
    from ticketlake.plans.daily import ingest_run, read_history, transfer_run

    layout = Layout(tempfile.mkdtemp(prefix="repeat-"))
    source = spark.read.parquet(f"{odd}/request_versions.parquet")
    run = first_runs(spark, odd, 1)[0]
    state, _ = ingest_run(spark, source, loads.given_state(odd), run["run_ts"], run["start_date"], layout, "1")
    rows = read_tickets(spark, state.current).count(), read_history(spark, state.history).count()
    again, _ = ingest_run(spark, source, state, run["run_ts"], run["start_date"], layout, "1")
    assert again == state
    assert rows == (read_tickets(spark, again.current).count(), read_history(spark, again.history).count())
    state, _ = transfer_run(spark, state, run["run_date"], layout, "1")
    settled = read_tickets(spark, state.settled).count()
    again, _ = transfer_run(spark, state, run["run_date"], layout, "1")
    assert again == state and settled == read_tickets(spark, again.settled).count() > 0


def test_lines_without_a_run_date_are_an_error(spark, odd):
    import pytest

    from ticketlake.plans import loads
    from ticketlake.plans.daily import load_lines

    lines = spark.read.parquet(f"{odd}/landing_lines.parquet").limit(20)
    undated = lines.selectExpr("'extract.txt' as file_name", "line_number", "line")
    layout = Layout(tempfile.mkdtemp(prefix="undated-"))
    with pytest.raises(ValueError, match="run date"):
        load_lines(spark, undated, loads.given_state(odd), layout, "1")
    state = loads.given_state(odd)
    assert load_lines(spark, undated.where("false"), state, layout, "1")[0] == state


def test_metric_changes_read_the_lifetimes_once(spark, tmp_path):
    # made-up tickets: one is there all along, one leaves, one comes twice, one comes and leaves, one has no city
    lives = "city string, created_date timestamp_ntz, last_update_date timestamp_ntz, close_date timestamp_ntz, status string, enter long, leave long"
    rows = [("A", None, 9), ("A", None, 2), ("A", 1, None), ("A", 1, None), ("B", 1, 2), (None, 2, None), ("B", None, None)]
    at = dt.datetime(2020, 1, 1)
    spark.createDataFrame([(c, at, at, None, "Open", e, x) for c, e, x in rows], lives).write.parquet(f"{tmp_path}/lives")
    changes = catchup.metric_changes(spark.read.parquet(f"{tmp_path}/lives"), F.col("city"))
    assert changes._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    found = {(r["run"], r["k"]): (r["_rows"], r["_days_n"]) for r in changes.collect()}
    assert found == {(1, "A"): (2, 0), (1, "B"): (1, 0), (2, "A"): (-1, 0), (2, "B"): (-1, 0), (2, None): (1, 0), (9, "A"): (-1, 0)}
