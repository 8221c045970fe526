"""Looking ahead from the ticket tables: how long tickets stay open, and how many will come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.expressions import ntz_literal, whole_days
from ticketlake.schema import KEY, TICKET_COLUMNS, VERSION

FORECAST_DAYS = 28
WEEKS = 8  # that a forecast looks back on


def close_time_survival(current: DataFrame) -> DataFrame:
    """Per department, the share of tickets still open after each number of days (Kaplan and Meier's estimate).

    A ticket that is still open counts as at risk up to the table's newest version. So departments with a large
    backlog do not look fast, as they do in a mean over closed tickets. Rows that end before they begin
    are left out; repeated rows each count.
    """
    as_of = current.agg(F.max(VERSION)).scalar()
    end = F.coalesce(F.col("close_date"), as_of)
    lives = current.where(end >= F.col("created_date")).select(
        F.col("owning_department").alias("department"), whole_days(end, F.col("created_date")).alias("days"), F.col("close_date").isNotNull().alias("_closed")
    )
    # one row per department and number of days: from here on the calendar bounds every group
    per_day = lives.groupBy("department", "days").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_closed").alias("closed_reports"))
    by_days = Window.partitionBy("department").orderBy("days")
    at_risk = F.sum("_n").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    still_open = F.product("_stay").over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return (
        per_day.withColumn("at_risk", at_risk)
        .withColumn("_stay", 1 - F.col("closed_reports") / F.col("at_risk"))
        .withColumn("share_still_open", still_open)
        .where("closed_reports > 0")
        .select("department", "days", "at_risk", "closed_reports", "share_still_open")
    )


def first_reports(versions: DataFrame) -> DataFrame:
    """Each ticket as first reported: its earliest version, of several the greatest (columns in table order)."""
    known = versions.where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull())
    one_each = known.groupBy(KEY, VERSION).agg(F.max(F.struct(*TICKET_COLUMNS)).alias("_r"))
    return one_each.groupBy(KEY).agg(F.min_by("_r", VERSION).alias("_r")).select("_r.*")


def forecast_new_reports(versions: DataFrame, first_day: dt.date) -> DataFrame:
    """New tickets that each department will get on each of 28 days from ``first_day``, and those that came.

    The forecast for a day is the mean of the same weekday over the last eight weeks, in which each week counts
    more than the one before. It uses only versions from before ``first_day``.
    """
    reported = first_reports(versions).select(
        F.col("owning_department").alias("department"), F.col("created_date").cast("date").alias("date"), (F.col(VERSION) < ntz_literal(first_day)).alias("_known")
    )
    daily = reported.groupBy("department", "date").agg(F.count(F.lit(1)).alias("_all"), F.count_if("_known").alias("_before")).checkpoint()
    start = F.lit(first_day)
    calendar = daily.groupBy("department").agg(F.sum("_before").alias("_n")).where("_n > 0").select(
        "department", F.explode(F.sequence(start, F.date_add(start, FORECAST_DAYS - 1))).alias("date")
    )
    weeks_ago = F.floor(F.datediff(F.date_sub(start, 1), "date") / 7)
    weight = WEEKS - weeks_ago
    weekdays = daily.where((F.col("date") < start) & (weeks_ago < WEEKS)).groupBy(F.col("department").alias("_d"), F.weekday("date").alias("_w")).agg(
        (F.sum(F.col("_before") * weight) / (WEEKS * (WEEKS + 1) / 2)).alias("_mean")
    )
    actual = daily.select(F.col("department").alias("_ad"), F.col("date").alias("_date"), "_all")
    return (
        calendar.join(F.broadcast(weekdays), F.col("department").eqNullSafe(F.col("_d")) & (F.weekday("date") == F.col("_w")), "left")
        .join(actual, F.col("department").eqNullSafe(F.col("_ad")) & (F.col("date") == F.col("_date")), "left")
        .select("department", "date", F.coalesce("_mean", F.lit(0.0)).alias("predicted_reports"), F.coalesce("_all", F.lit(0)).cast("long").alias("actual_reports"))
    )
