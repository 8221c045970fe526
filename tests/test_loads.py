"""Load, transfer and landing jobs: against SQL statements, and their laws."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ticketlake.operators import versions as V
from ticketlake.operators.upsert import StagedKeyError, pick_one_per_key, upsert_newer, upsert_strict
from ticketlake.plans import loads
from ticketlake.schema import TICKET_COLUMNS, TICKET_SCHEMA
from ticketlake.session import held_results
from ticketlake.sources.tables import read_table, read_tickets
from tests.helpers import assert_same_bag

JOBS = {
    "extract_bounds": loads.extract_bounds,
    "incremental_extract": loads.incremental_extract,
    "incremental_extract_lookback": loads.incremental_extract_lookback,
    "transfer_bounds": loads.transfer_bounds,
    "run_window_counts": loads.run_window_counts,
    "ingest_run": loads.ingest_run_job,
    "initial_backfill": loads.initial_backfill,
    "stage_transfer_window": loads.stage_transfer_window,
    "transfer_run": loads.transfer_run_job,
    "upsert_settled": loads.upsert_settled,
    "upsert_settled_pick": loads.upsert_settled_pick,
    "parse_landing_lines": loads.parse_landing_lines,
    "quarantine_bad_lines": loads.quarantine_bad_lines,
    "load_landing_files": loads.load_landing_files,
    "dedupe_landing_lines": loads.dedupe_landing_lines,
    "landing_file_summary": loads.landing_file_summary,
    "export_settled_quoted": loads.export_settled_quoted,
    "landing_round_trip": loads.landing_round_trip,
    "extract_to_landing": loads.extract_to_landing,
    "recover_quarantined_lines": loads.recover_quarantined_lines,
    "repair_late_rows": loads.repair_late_rows,
}


def test_keep_latest_and_archive_split_the_input(spark, odd):
    versions = read_table(spark, odd, "request_versions").select(*TICKET_COLUMNS)
    kept = V.keep_latest(versions)
    archived = V.archive_superseded(versions, dt.datetime(2019, 7, 2)).drop("backlog_ts")
    assert_same_bag(kept.unionByName(archived), versions.collect())


def test_keep_latest_is_batch_independent_and_idempotent(spark, odd):
    versions = read_table(spark, odd, "request_versions").select(*TICKET_COLUMNS)
    a = versions.where(F.xxhash64(*TICKET_COLUMNS) % 3 == 0)
    b = versions.where(F.xxhash64(*TICKET_COLUMNS) % 3 != 0)
    whole = V.keep_latest(versions).collect()
    assert_same_bag(V.keep_latest(V.keep_latest(a).unionByName(b)), whole)
    assert_same_bag(V.keep_latest(V.keep_latest(versions)), whole)


def test_assign_ids_continue_after_history(spark, odd):
    rows = read_table(spark, odd, "request_versions").select(*TICKET_COLUMNS)
    first = V.assign_ids(rows.where(F.col("status") == "Closed"), 100).collect()
    ids = [r["id"] for r in first]
    assert sorted(ids) == list(range(101, 101 + len(ids)))
    second = V.assign_ids(rows.where(F.col("status") != "Closed"), max(ids)).collect()
    ids2 = [r["id"] for r in second]
    assert sorted(ids2) == list(range(max(ids) + 1, max(ids) + 1 + len(ids2)))


def _t(y, m, d, h=0):
    return dt.datetime(y, m, d, h)


def test_upsert_rules_on_small_rows(spark):
    # Made-up tickets for the test.
    settled = spark.createDataFrame(
        [
            ("A1 ", "T", "d", "Dept", "Phone", "Open", _t(2019, 1, 1), _t(2019, 1, 2), None, "X"),
            ("B2 ", "T", "d", "Dept", "Phone", "Closed", _t(2019, 1, 1), _t(2019, 1, 5), _t(2019, 1, 5), "X"),
            ("C3 ", "T", "d", "Dept", "Phone", "Open", _t(2019, 1, 1), _t(2019, 1, 9), None, "X"),
        ],
        TICKET_SCHEMA,
    )
    staged = spark.createDataFrame(
        [
            # newer: status, version and close time replaced; department stays
            ("A1", "T2", "d2", "Other", "Web", "Closed", _t(2019, 1, 1), _t(2019, 1, 3), _t(2019, 1, 3), "Y"),
            # newer with NULL close: reopens
            ("B2", "T", "d", "Dept", "Phone", "Reopened", _t(2019, 1, 1), _t(2019, 1, 6), None, "X"),
            # older: nothing changes
            ("C3", "T", "d", "Dept", "Phone", "New", _t(2019, 1, 1), _t(2019, 1, 8), None, "X"),
            # unseen: inserted whole
            ("D4", "T", "d", "Dept", "Phone", "New", _t(2019, 1, 1), _t(2019, 1, 1), None, "Z"),
        ],
        TICKET_SCHEMA,
    )
    for rows in (None, 0, 10):
        out = {r["unique_key"]: r for r in upsert_newer(settled, staged, rows).collect()}
        assert out["A1"]["status"] == "Closed" and out["A1"]["owning_department"] == "Dept"
        assert out["A1"]["close_date"] == _t(2019, 1, 3) and out["A1"]["city"] == "X"
        assert out["B2"]["status"] == "Reopened" and out["B2"]["close_date"] is None
        assert out["C3"]["status"] == "Open" and out["C3"]["last_update_date"] == _t(2019, 1, 9)
        assert out["D4"]["city"] == "Z"
        assert len(out) == 4
    again = upsert_newer(upsert_newer(settled, staged, 4), staged, 4).collect()
    assert_same_bag(upsert_newer(settled, staged, 4), again)


def test_strict_upsert_refuses_bad_keys_and_pick_takes_greatest(spark):
    # Made-up tickets for the test.
    staged = spark.createDataFrame(
        [
            ("A1", "T", None, "Dept", "Phone", "Open", _t(2019, 1, 1), _t(2019, 1, 2), None, "X"),
            ("A1 ", "T", None, "Dept", "Phone", "Open", _t(2019, 1, 1), _t(2019, 1, 2), None, "X"),
            (None, "T", None, "Dept", "Phone", "Open", _t(2019, 1, 1), _t(2019, 1, 2), None, "X"),
        ],
        TICKET_SCHEMA,
    )
    settled = spark.createDataFrame([], TICKET_SCHEMA)
    with pytest.raises(StagedKeyError):
        upsert_strict(settled, staged)
    picked = pick_one_per_key(staged.where(F.col("unique_key").isNotNull())).collect()
    assert [r["unique_key"] for r in picked] == ["A1 "]


def test_ingest_rerun_changes_nothing(spark, odd):
    from ticketlake.plans.daily import Layout, ingest_run, read_history, read_tickets

    run = loads._schedule(spark, odd)[0]
    source = read_table(spark, odd, "request_versions")
    layout = Layout(tempfile.mkdtemp(prefix="ingest-"))
    first, _ = ingest_run(spark, source, loads.given_state(odd), run["run_ts"], run["start_date"], layout, "1")
    second, info = ingest_run(spark, source, first, run["run_ts"], run["start_date"], layout, "2")
    assert info["archived"] == 0
    assert_same_bag(read_tickets(spark, second.current), read_tickets(spark, first.current).collect())
    hist = read_history(spark, second.history)
    assert hist.count() == read_history(spark, first.history).count()
    assert hist.select("id").distinct().count() == hist.count()


def test_create_tables_is_idempotent(spark):
    from ticketlake.sources.tables import create_tables

    location = tempfile.mkdtemp(prefix="tables-")
    names = create_tables(spark, "ticketlake_test", location)
    again = create_tables(spark, "ticketlake_test", location)
    assert names == again and len(names) == 4
    assert [f.name for f in spark.table("ticketlake_test.request_backlog").schema.fields][:2] == ["id", "backlog_ts"]
    assert spark.table("ticketlake_test.request_settled").count() == 0


def test_merge_into_clean_table_equals_keep_latest_of_all(spark, odd):
    versions = read_table(spark, odd, "request_versions").select(*TICKET_COLUMNS)
    first = versions.where(F.col("last_update_date") < "2018-01-01")
    later = versions.where(~(F.col("last_update_date") < "2018-01-01") | F.col("last_update_date").isNull())
    clean = V.keep_latest(first)
    merged = V.merge_latest(clean, later, table_is_clean=True)
    assert_same_bag(merged, V.keep_latest(versions).collect())


@pytest.mark.parametrize("broadcast_keys", [V.BROADCAST_BATCH_KEYS, 0])
def test_merging_reads_the_table_once_besides_the_held_rows(spark, odd, monkeypatch, tmp_path, broadcast_keys):
    monkeypatch.setattr(V, "BROADCAST_BATCH_KEYS", broadcast_keys)
    versions = read_table(spark, odd, "request_versions").select(*TICKET_COLUMNS)
    # made-up rows without a key or a version, each of them twice
    blank = versions.limit(40).withColumns({"unique_key": F.lit(None).cast("string"), "city": F.lit("X")})
    undated = versions.limit(40).withColumn("last_update_date", F.lit(None).cast("timestamp_ntz"))
    odd_rows = blank.unionByName(undated)
    versions.unionByName(odd_rows).unionByName(odd_rows).write.parquet(f"{tmp_path}/all")
    versions = read_tickets(spark, f"{tmp_path}/all")
    early = F.coalesce(F.xxhash64("unique_key", "last_update_date") % 3 == 0, F.lit(False))
    V.keep_latest(versions.where(early)).write.parquet(f"{tmp_path}/clean")
    with held_results() as hold:
        batch = hold(versions.where(~early))
        merged = V.merge_latest(read_tickets(spark, f"{tmp_path}/clean"), batch, table_is_clean=True, hold=hold)
        assert merged._jdf.queryExecution().optimizedPlan().toString().count("] parquet") == 1
        assert_same_bag(merged, V.keep_latest(versions).collect())
    assert not batch.is_cached


def test_a_batch_of_any_size_leaves_other_tickets_unshuffled(spark, odd, monkeypatch):
    table = read_table(spark, odd, "request_current").withColumn("unique_key", F.rtrim("unique_key"))
    batch = table.where(F.xxhash64("unique_key") % 10 == 0)
    expected = [part.collect() for part in V.split_by_batch_keys(table, batch)]
    monkeypatch.setattr(V, "BROADCAST_BATCH_KEYS", 0)
    for part, rows in zip(V.split_by_batch_keys(table, batch), expected, strict=True):
        assert part.columns == table.columns
        assert_same_bag(part, rows)
    keys = batch.where("unique_key is not null").select(F.col("unique_key").alias("_bk")).distinct()
    untouched, rest = V.split_by_bitmap(table, keys, "unique_key", 1 << 17)
    assert len(expected[1]) <= rest.count() <= 1.3 * len(expected[1]) and untouched.count() + rest.count() == table.count()
    joins = untouched._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in joins and "SortMergeJoin" not in joins


def test_large_batches_do_not_pass_their_tickets_through_the_driver(spark):
    table = spark.range(10).select(F.col("id").cast("string").alias("unique_key"))
    batch = spark.range(5, 400_005).select(F.col("id").cast("string").alias("unique_key"))
    others, touched = V.split_by_batch_keys(table, batch)
    assert "bitmap_construct_agg" in touched._jdf.queryExecution().optimizedPlan().toString()
    assert {r[0] for r in others.collect()} == set("01234") and {r[0] for r in touched.collect()} == set("56789")


def test_upsert_into_buckets_does_not_shuffle_settled(spark, odd):
    from ticketlake.plans.tables import upsert_into_buckets
    from ticketlake.sources.tables import write_bucketed

    settled = read_table(spark, odd, "request_settled").withColumn("unique_key", F.rtrim("unique_key"))
    current = read_table(spark, odd, "request_current").where("unique_key is not null")
    staged = pick_one_per_key(current)
    write_bucketed(settled, "settled_before", 16)
    expected = upsert_newer(settled, staged).collect()
    upsert_into_buckets(spark, "settled_before", staged, "settled_after", 16)
    assert_same_bag(spark.table("settled_after"), expected)
    # the outcome is stored in the same way, and applying the batch again changes nothing
    upsert_into_buckets(spark, "settled_after", staged, "settled_again", 16)
    assert_same_bag(spark.table("settled_again"), expected)
    plan = upsert_newer(spark.table("settled_after"), settled, keys_trimmed=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(_n_unique_key" in plan


def test_database_ranges_hold_each_row_once(odd):
    from ticketlake.sources.tables import version_ranges
    from tests.helpers import duck

    count = lambda where: duck(odd, f"SELECT count(*) FROM request_versions WHERE {where}")[1][0][0]
    for parts in (1, 2, 7):
        ranges = version_ranges(dt.datetime(2015, 1, 1), dt.datetime(2019, 5, 17), parts)
        assert len(ranges) == parts and sum(map(count, ranges)) == count("true")
        assert count(" AND ".join(f"({r})" for r in ranges[:2])) == (count("true") if parts == 1 else 0)


def test_saved_query_as_a_table_function(spark, odd):
    from ticketlake.plans.views import EXTRACT_TEXT, parameterized_query, save_query

    expected = parameterized_query(spark, odd, lower=_t(2018, 3, 1), upper=_t(2018, 3, 9)).collect()
    save_query(spark, "extract_between", EXTRACT_TEXT, lower="timestamp_ntz", upper="timestamp_ntz")
    called = spark.sql("SELECT * FROM extract_between(TIMESTAMP_NTZ'2018-03-01', upper => TIMESTAMP_NTZ'2018-03-09')")
    assert len(expected) > 0
    assert_same_bag(called, expected)
    with pytest.raises(ValueError, match="upper"):
        save_query(spark, "extract_between", EXTRACT_TEXT, lower="timestamp_ntz")


def test_loading_all_files_at_once_equals_one_run_date_after_another(spark, odd):
    from ticketlake.plans.daily import Layout, load_lines, read_history, read_tickets
    from ticketlake.sources import landing as L

    date = L.run_date_of_file(F.col("file_name"))
    lines = read_table(spark, odd, "landing_lines")
    dates = sorted(r[0] for r in lines.select(date).distinct().collect())[:3]
    lines = lines.where(date <= F.lit(dates[-1]))
    layout = Layout(tempfile.mkdtemp(prefix="dates-"))
    once, _ = load_lines(spark, lines, loads.given_state(odd), layout, "all")
    state = loads.given_state(odd)
    for day in dates:
        state, _ = load_lines(spark, lines.where(date == F.lit(day)), state, layout, str(day))
    assert_same_bag(read_tickets(spark, once.current), read_tickets(spark, state.current).collect())
    history, in_turn = (read_history(spark, s.history).drop("id") for s in (once, state))
    assert_same_bag(history, in_turn.collect())
    stamps = read_history(spark, once.history[-1]).select("backlog_ts").distinct().count()
    assert stamps == len(dates)


def test_a_load_reads_its_lines_once(spark, odd):
    from ticketlake.plans.daily import Layout, load_lines

    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    lines = read_table(spark, odd, "landing_lines")
    load_lines(spark, lines.mapInPandas(counted, lines.schema), loads.given_state(odd), Layout(tempfile.mkdtemp(prefix="once-")), "1")
    assert read.value == lines.count()


def test_repaired_tables_have_nothing_left_to_repair(spark, odd):
    from ticketlake.plans.daily import Layout, read_history, read_tickets, repair_late

    layout = Layout(tempfile.mkdtemp(prefix="repair-"))
    source = read_table(spark, odd, "request_versions")
    first = repair_late(spark, source, loads.given_state(odd), dt.datetime(2019, 7, 2), layout, "1")
    second = repair_late(spark, source, first, dt.datetime(2019, 7, 3), layout, "2")
    assert_same_bag(read_tickets(spark, second.current), read_tickets(spark, first.current).collect())
    history = read_history(spark, first.history)
    assert read_history(spark, second.history).count() == history.count() == history.select("id").distinct().count()


def test_existing_tables_are_not_filled_again(spark, odd, sf0001):
    from ticketlake.plans.tables import create_ticket_tables

    first = create_ticket_tables(spark, odd, "ticketlake_fill_test").collect()
    assert_same_bag(create_ticket_tables(spark, sf0001, "ticketlake_fill_test"), first)


def test_run_time_values_only_act_as_values(spark, odd):
    from ticketlake.plans.views import parameterized_query

    text = "SELECT * FROM request_versions WHERE status = :status"
    assert parameterized_query(spark, odd, text, status="Open").count() > 0
    assert parameterized_query(spark, odd, text, status="x' OR '1' = '1").count() == 0
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        parameterized_query(spark, odd, text)


def test_repeated_keys_are_found_without_shuffling_the_rows(spark, odd):
    from ticketlake.plans.tables import with_rejection

    rows = read_table(spark, odd, "request_settled")
    rows = rows.unionByName(rows.limit(3)).unionByName(rows.limit(2).withColumn("unique_key", F.lit(None).cast("string")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = with_rejection(rows, "unique_key")
        plan = checked._jdf.queryExecution().executedPlan().toString()
        reasons = {r["reason"]: r["count"] for r in checked.where("reason is not null").groupBy("reason").count().collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan
    assert reasons["repeated:unique_key"] >= 6 and reasons["null:unique_key"] == 2
