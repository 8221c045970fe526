"""Plan checks: one scan and no join per view, no Python evaluation, no window over ticket rows,
and results that do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F

from ticketlake.operators import metrics as M
from ticketlake.operators import states
from ticketlake.operators import versions as V
from ticketlake.plans import audits, views
from ticketlake.sources.tables import read_table
from ticketlake.sqlfiles import query_sql
from tests.helpers import assert_matches_sql


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "view", [M.metrics_by_city, M.metrics_by_day, M.metrics_by_department, M.metrics_by_type, M.metrics_by_source]
)
def test_view_is_one_scan_without_join(spark, sf0001, view):
    plan = _plan(view(read_table(spark, sf0001, "request_current")))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "EvalPython" not in plan


def test_kpi_snapshot_scans_once(spark, sf0001):
    plan = _plan(M.kpi_snapshot(read_table(spark, sf0001, "request_current")))
    assert plan.count("FileScan parquet") == 1 or "ReusedExchange" in plan


def test_newest_version_split_uses_no_window_over_tickets(spark, sf0001):
    versions = read_table(spark, sf0001, "request_versions")
    plan = _plan(V.keep_latest(versions))
    assert "Window" not in plan
    assert "EvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = M.metrics_by_city(read_table(spark, sf0001, "request_current"))
    plan = _plan(df)
    assert "complaint_description" not in plan and "owning_department" not in plan


@pytest.mark.parametrize("name,job", [
    ("metrics_by_day", views.metrics_by_day),
    ("days_open_per_ticket", audits.days_open_per_ticket),
    ("closed_before_created", audits.closed_before_created),
    ("late_row_audit", audits.late_row_audit),
])
def test_results_do_not_depend_on_session_time_zone(spark, odd, name, job):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_matches_sql(job(spark, odd), odd, query_sql(name))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_time_in_status_shuffles_versions_once_to_order_them(spark, sf0001):
    result = states.time_in_status(read_table(spark, sf0001, "request_versions"))
    result.collect()
    # by ticket: to find tickets with many versions, and to order the versions
    plan = _plan(result).partition("Initial Plan")[0]
    by_ticket = [x for x in plan.splitlines() if "Exchange hashpartitioning(unique_key" in x or "Exchange hashpartitioning(_hot_key" in x]
    assert len([x for x in by_ticket if "ReusedExchange" not in x]) <= 2
    assert plan.count("Window [") == 2 and "SortMergeJoin" not in plan


@pytest.mark.parametrize("few_rows", [1, 3, 1000])
def test_time_in_status_is_the_same_however_many_tickets_are_spread(spark, odd, few_rows):
    versions = read_table(spark, odd, "request_versions")
    # made-up rows that have no place in the order, and every row twice
    unplaced = versions.limit(30).withColumn("unique_key", F.lit(None).cast("string"))
    undated = versions.limit(30).withColumn("last_update_date", F.lit(None).cast("timestamp_ntz"))
    rows = versions.unionByName(versions).unionByName(unplaced).unionByName(undated)
    assert_matches_sql(states.time_in_status(rows, few_rows), odd, query_sql("time_in_status"))
    assert states.time_in_status(rows.limit(0), few_rows).count() == 0
