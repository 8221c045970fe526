"""Audit, profiling and version-history jobs over the ticket tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import approx as A
from ticketlake.operators import audits as Q
from ticketlake.operators import outlook as O
from ticketlake.operators import states as S
from ticketlake.operators import versions as V
from ticketlake.session import ensure_checkpoint_dir, new_work_dir
from ticketlake.sources.tables import read_table, write_table
from ticketlake.schema import TICKET_COLUMNS, VERSION

TICKET_TABLES = ["request_versions", "request_current", "request_backlog", "request_staging", "request_settled"]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def first_run(spark: SparkSession, tables_dir: str):
    """The first scheduled run (smallest run_id) as a Row."""
    return _t(spark, tables_dir, "run_schedule").orderBy("run_id").limit(1).first()


def current_mark(current: DataFrame):
    """Newest non-NULL version of a table (the high-water mark), or None."""
    return current.agg(F.max(VERSION)).first()[0]


# -- current-table facts


def lifecycle_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, closed and never-opened flags of every current row."""
    return Q.lifecycle_flags(_t(spark, tables_dir, "request_current"))


def days_open_per_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days each closed current row stayed open (negative when closed first)."""
    return Q.days_open_per_ticket(_t(spark, tables_dir, "request_current"))


def closed_before_created(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality list: current rows closed before they were created."""
    return Q.closed_before_created(_t(spark, tables_dir, "request_current"))


def city_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City spellings equal up to case and edge blanks, to see what the city view merges."""
    return Q.city_spelling_variants(_t(spark, tables_dir, "request_current"))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets in more than one current row: what archiving resolves and the strict upsert refuses."""
    return V.duplicate_keys(_t(spark, tables_dir, "request_current"))


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys breaking a unique non-NULL key in staging and current, checked before an upsert."""
    staging = V.primary_key_violations(_t(spark, tables_dir, "request_staging"), "request_staging")
    current = V.primary_key_violations(_t(spark, tables_dir, "request_current"), "request_current")
    return staging.unionByName(current)


def approx_days_open_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days open per department."""
    return A.approx_days_open_quantiles(_t(spark, tables_dir, "request_current"))


# -- source history


def keep_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows no strictly newer version of the same ticket supersedes."""
    return V.keep_latest(_t(spark, tables_dir, "request_versions").select(*TICKET_COLUMNS))


def archive_superseded(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Source rows a strictly newer version supersedes, stamped with the run time."""
    run_ts = run_ts or first_run(spark, tables_dir)["run_ts"]
    return V.archive_superseded(_t(spark, tables_dir, "request_versions").select(*TICKET_COLUMNS), run_ts)


def version_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version and row count per ticket of the source."""
    return V.version_summary(_t(spark, tables_dir, "request_versions"))


def assign_backlog_ids(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Number the rows archiving the source would add, after every id already in history."""
    run_ts = run_ts or first_run(spark, tables_dir)["run_ts"]
    stale = V.archive_superseded(_t(spark, tables_dir, "request_versions").select(*TICKET_COLUMNS), run_ts)
    start = V.max_id(_t(spark, tables_dir, "request_backlog"))
    return V.assign_ids(stale.select(*TICKET_COLUMNS), start)


def source_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw intake channel with its reporting bucket and source row count."""
    return Q.source_buckets(_t(spark, tables_dir, "request_versions"))


def versions_per_ticket_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tickets have 1, 2, ... distinct versions: sizes per-ticket state."""
    return Q.versions_per_ticket_histogram(_t(spark, tables_dir, "request_versions"))


def most_updated_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tickets with most source rows and their share: the skew per-ticket work meets."""
    return Q.most_updated_tickets(_t(spark, tables_dir, "request_versions"))


def department_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets handed between departments across their versions."""
    return Q.department_changes(_t(spark, tables_dir, "request_versions"))


def ticket_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticket: creation, first and last update, versions and days to first close."""
    return Q.ticket_timeline(_t(spark, tables_dir, "request_versions"))


def reopened_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets closed in one version and active again in a later one."""
    return Q.reopened_tickets(_t(spark, tables_dir, "request_versions"))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often tickets move from one status to the next between versions."""
    return Q.status_transitions(_t(spark, tables_dir, "request_versions"))


def open_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets open at the end of each day, rebuilt from the full version history."""
    return Q.open_backlog_by_day(_t(spark, tables_dir, "request_versions"))


def enforce_column_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source values longer than their column width, to reject rather than truncate."""
    return Q.width_violations(_t(spark, tables_dir, "request_versions"))


def approx_distinct_tickets_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tickets updated per day (small days exact)."""
    return A.approx_distinct_tickets_by_day(_t(spark, tables_dir, "request_versions"))


def approx_heavy_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets holding at least 1% of source rows, with approximate counts."""
    return A.approx_heavy_tickets(_t(spark, tables_dir, "request_versions"))


# -- history


def backlog_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History per archiving run: rows, tickets, id range and oldest version."""
    return Q.backlog_runs(_t(spark, tables_dir, "request_backlog"))


def history_by_update_month(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite history partitioned by version month and report each month read back from it.

    Month-partitioned history lets a windowed read (``update_month >= ...``) skip old folders.
    """
    path = out_dir or f"{new_work_dir(spark, 'history_by_update_month')}/request_backlog"
    hist = _t(spark, tables_dir, "request_backlog")
    write_table(hist.withColumn("update_month", Q.update_month()), path, partition_by=["update_month"])
    return Q.history_month_report(spark.read.parquet(path))


def version_validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored version with the time it became and stopped being newest."""
    return V.version_validity_intervals(_t(spark, tables_dir, "request_current"), _t(spark, tables_dir, "request_backlog"))


def superseded_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each history row paired with its ticket's newest current version."""
    return V.superseded_versions(_t(spark, tables_dir, "request_backlog"), _t(spark, tables_dir, "request_current"))


# -- cross-table


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oldest and newest version and row count of each ticket table."""
    return Q.high_water_marks({n: _t(spark, tables_dir, n) for n in TICKET_TABLES})


def late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source versions the mark-based extract will never pick up."""
    current = _t(spark, tables_dir, "request_current")
    return Q.late_row_audit(
        _t(spark, tables_dir, "request_versions"), current, _t(spark, tables_dir, "request_backlog"), current_mark(current)
    )


def current_source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current rows equal some source version (keys without padding)."""
    return Q.current_source_reconciliation(_t(spark, tables_dir, "request_current"), _t(spark, tables_dir, "request_versions"))


def settled_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled tickets whose frozen attributes or state match no current row."""
    return Q.settled_drift(_t(spark, tables_dir, "request_settled"), _t(spark, tables_dir, "request_current"))


def column_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and column: NULLs, empty strings, distinct values, longest text."""
    out = None
    for name in TICKET_TABLES:
        one = Q.column_profile(_t(spark, tables_dir, name), name)
        out = one if out is None else out.unionByName(one)
    return out


def active_backlog_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active current tickets per department by age bucket, aged at current's newest version time.

    Ageing at the data's own high-water mark (not the wall clock) keeps the report repeatable.
    """
    current = _t(spark, tables_dir, "request_current")
    return Q.active_backlog_aging(current, current_mark(current))


# -- states of tickets over time


def ticket_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change feed of the source: which columns changed at each update, from what to what."""
    return S.ticket_change_log(_t(spark, tables_dir, "request_versions"))


def time_in_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long tickets stay in each department and status, to find where requests get stuck."""
    return S.time_in_status(_t(spark, tables_dir, "request_versions"))


def settling_lag_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a ticket taken as settled after 0 to 90 days changed later, to choose the holding time."""
    return S.settling_lag_backtest(_t(spark, tables_dir, "request_versions"))


# -- outlook


def close_time_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of tickets still open after each number of days per department, open tickets included."""
    return O.close_time_survival(_t(spark, tables_dir, "request_current"))


def forecast_new_reports(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2020, 5, 4)) -> DataFrame:
    """Forecast of new tickets per department and day for four weeks, beside what came, for staffing."""
    ensure_checkpoint_dir(spark)
    return O.forecast_new_reports(_t(spark, tables_dir, "request_versions"), first_day)
