"""Extract and transfer windows: high-water marks, bounds, and the mark advancing over runs.

Bounds are one-row scalars. They are computed by Spark, brought to the driver as single values
and passed back as literals, so the range filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions.expressions import ntz_literal, one_second
from ticketlake.operators.audits import stored_version_keys
from ticketlake.schema import KEY, TICKET_COLUMNS, VERSION

ONE_SECOND = dt.timedelta(seconds=1)


def newest_version(table: DataFrame):
    return table.agg(F.max(VERSION)).first()[0]


def oldest_version(table: DataFrame):
    return table.agg(F.min(VERSION)).first()[0]


def extract_lower_bound(mark, start_date) -> dt.datetime:
    """The mark plus one second; for an empty table, midnight of ``start_date`` minus one day."""
    if mark is not None:
        return mark + ONE_SECOND
    start = start_date if isinstance(start_date, dt.date) else dt.date.fromisoformat(str(start_date))
    return dt.datetime.combine(start - dt.timedelta(days=1), dt.time())


def extract_bounds(current: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per scheduled run: ``lo`` = newest current version + 1 s (or start date - 1 day), ``hi`` = run_ts."""
    mark = current.agg(F.max(VERSION).alias("m")).scalar()
    fallback = F.date_sub(F.col("start_date"), 1).cast("timestamp_ntz")
    return schedule.select(
        "run_id",
        F.coalesce(mark + one_second(), fallback).alias("lo"),
        F.col("run_ts").alias("hi"),
    )


def in_window(df: DataFrame, lo, hi, version: str = VERSION) -> DataFrame:
    """Rows with ``lo <= version < hi`` (half-open; NULL versions never qualify)."""
    return df.where((F.col(version) >= ntz_literal(lo)) & (F.col(version) < ntz_literal(hi)))


def incremental_extract(source: DataFrame, lo, hi) -> DataFrame:
    return in_window(source, lo, hi).select(*TICKET_COLUMNS)


def extract_with_lookback(
    source: DataFrame, current: DataFrame, history: DataFrame, mark, run_ts, lookback: dt.timedelta
) -> DataFrame:
    """Re-read ``lookback`` before the mark and drop versions already stored (by key and version)."""
    cand = in_window(source, mark - lookback, run_ts).select(*TICKET_COLUMNS)
    held = stored_version_keys(current, history)
    return cand.join(
        held, (F.col(KEY) == F.col("_sk")) & (F.col(VERSION) == F.col("_sv")), "left_anti"
    )


def transfer_hi(run_date, lag_days: int) -> dt.datetime:
    d = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    return dt.datetime.combine(d - dt.timedelta(days=int(lag_days)), dt.time())


def transfer_lower_bound(staging_mark, current_oldest, include_earliest: bool = False):
    """Staging's newest version; if staging is empty, current's oldest version plus one second.

    The extra second skips the oldest second of data on a first transfer; ``include_earliest``
    starts at the oldest version instead.
    """
    if staging_mark is not None:
        return staging_mark
    if current_oldest is None:
        raise ValueError("cannot start a transfer from an empty current table")
    return current_oldest if include_earliest else current_oldest + ONE_SECOND


def transfer_bounds(current: DataFrame, staging: DataFrame, schedule: DataFrame, lag_days: int) -> DataFrame:
    """Per scheduled run: ``lo`` from staging (or current), ``hi`` = run_date midnight - lag days."""
    staged_mark = staging.agg(F.max(VERSION)).scalar()
    oldest = current.agg(F.min(VERSION)).scalar()
    lo = F.coalesce(staged_mark, oldest + one_second())
    hi = F.date_sub(F.col("run_date"), int(lag_days)).cast("timestamp_ntz")
    return schedule.select("run_id", lo.alias("lo"), hi.alias("hi"))


def max_version_below(source: DataFrame, runs: DataFrame) -> DataFrame:
    """For each run (``run_id``, ``hi``), the newest source version strictly before ``hi``.

    Whole days before ``hi``'s day come from one maximum per day: the per-day maxima and the runs
    are put in one calendar-sized table and a running maximum in day order is read at each run
    (an as-of lookup, no range join). ``hi``'s own day is scanned through a broadcast equi-join
    on the day with the runs (schedule-sized).
    """
    dated = source.where(F.col(VERSION).isNotNull()).select(VERSION, F.col(VERSION).cast("date").alias("day"))
    per_day = dated.groupBy("day").agg(F.max(VERSION).alias("_m"))
    r = runs.select("run_id", "hi", F.col("hi").cast("date").alias("_hd"))
    calendar = per_day.select("day", F.lit(1).alias("_order"), "_m", F.lit(None).cast("long").alias("run_id")).unionByName(
        r.select(F.col("_hd").alias("day"), F.lit(0).alias("_order"), F.lit(None).cast("timestamp_ntz").alias("_m"), "run_id")
    )
    before = Window.orderBy("day", "_order").rowsBetween(Window.unboundedPreceding, -1)
    whole = calendar.withColumn("_a", F.max("_m").over(before)).where(F.col("run_id").isNotNull()).select("run_id", "_a")
    partial = (
        dated.join(F.broadcast(r), dated["day"] == r["_hd"], "inner")
        .where(F.col(VERSION) < F.col("hi"))
        .groupBy("run_id")
        .agg(F.max(VERSION).alias("_b"))
    )
    return (
        r.join(whole, "run_id", "left")
        .join(partial, "run_id", "left")
        .select("run_id", "hi", F.greatest("_a", "_b").alias("newest_below"))
    )


def simulate_marks(spark: SparkSession, source: DataFrame, schedule: DataFrame, mark0) -> DataFrame:
    """The extract window of every scheduled run when each run advances the mark.

    Run k extracts ``[mark + 1 s, run_ts)`` and its new mark is the newest version it extracted,
    which is the newest source version before ``run_ts`` when that lies in the window. So the
    windows follow from one "newest version before hi" per run and a short recurrence over the
    schedule (bounded by its length), computed on the driver.
    """
    runs = schedule.select("run_id", F.col("run_ts").alias("hi"))
    newest = {r["run_id"]: r["newest_below"] for r in max_version_below(source, runs).collect()}
    rows = []
    mark = mark0
    for run in schedule.select("run_id", "run_ts").orderBy("run_id").collect():
        lo = mark + ONE_SECOND
        top = newest.get(run["run_id"])
        if top is not None and top >= lo:
            mark = top
        rows.append((run["run_id"], lo, run["run_ts"]))
    return spark.createDataFrame(rows, "run_id long, lo timestamp_ntz, hi timestamp_ntz")


def rows_per_window(source: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows and distinct non-NULL keys of ``source`` inside each window (``run_id``, ``lo``, ``hi``).

    Each window is expanded to the days it covers and joined to the rows by day (a broadcast
    equi-join over the schedule), so a row meets only the windows of its own day.
    """
    days = windows.select(
        "run_id", "lo", "hi",
        F.explode(F.sequence(F.col("lo").cast("date"), F.col("hi").cast("date"))).alias("_day"),
    )
    dated = source.where(F.col(VERSION).isNotNull()).select(KEY, VERSION, F.col(VERSION).cast("date").alias("_vd"))
    hits = dated.join(F.broadcast(days), dated["_vd"] == days["_day"], "inner").where(
        (F.col(VERSION) >= F.col("lo")) & (F.col(VERSION) < F.col("hi"))
    )
    counts = hits.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("extracted_rows"), F.count_distinct(KEY).alias("extracted_tickets")
    )
    return windows.join(counts, "run_id", "left").select(
        "run_id",
        "lo",
        "hi",
        F.coalesce(F.col("extracted_rows"), F.lit(0)).cast("long").alias("extracted_rows"),
        F.coalesce(F.col("extracted_tickets"), F.lit(0)).cast("long").alias("extracted_tickets"),
    )

