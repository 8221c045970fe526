"""Approximate statistics for monitoring: cheap over the whole source, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.expressions import whole_days
from ticketlake.schema import KEY, VERSION


def approx_distinct_tickets_by_day(
    versions: DataFrame, rsd: float = 0.01, exact_below: int = 200
) -> DataFrame:
    """Estimated distinct tickets updated per day.

    A HyperLogLog++ estimate (relative standard deviation ``rsd``) per day, so large days cost one
    small sketch each. Days whose estimate is at most ``exact_below`` are counted exactly from
    their (day, ticket) pairs, which are few by definition, so small days are exact.
    """
    rows = versions.where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull()).select(
        F.col(VERSION).cast("date").alias("date"), KEY
    )
    est = rows.groupBy("date").agg(F.approx_count_distinct(KEY, rsd).alias("_est"))
    small_days = est.where(F.col("_est") <= exact_below).select("date")
    exact = (
        rows.join(F.broadcast(small_days), "date", "left_semi")
        .groupBy("date")
        .agg(F.count_distinct(KEY).alias("_exact"))
    )
    out = est.join(exact, "date", "left")
    return out.select(
        "date", F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias("approx_tickets")
    )


def approx_days_open_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of whole days open per department (rank error 1/``accuracy``)."""
    closed = current.where(F.col("close_date").isNotNull()).select(
        F.col("owning_department").alias("department"),
        whole_days("close_date", "created_date").alias("d"),
    )
    return closed.groupBy("department").agg(
        F.count(F.lit(1)).alias("closed_rows"),
        F.percentile_approx("d", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("_q"),
    ).select(
        "department",
        "closed_rows",
        F.col("_q")[0].cast("long").alias("p50_days"),
        F.col("_q")[1].cast("long").alias("p90_days"),
    )


def approx_heavy_tickets(versions: DataFrame, min_share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Tickets holding at least ``min_share`` of all source rows, with approximate row counts.

    A frequent-items sketch tracks ``tracked`` keys per task; only sketches are shuffled. Its counts
    are off by at most about ``4 / tracked`` of all rows. Keys count from ``min_share`` less that error,
    so every key at ``min_share`` is reported. NULL keys are ignored but count among all rows.
    """
    most = int(2 / min_share)
    summary = versions.agg(
        F.count(F.lit(1)).alias("_total"), F.expr(f"approx_top_k({KEY}, {most}, {tracked})").alias("_top")
    )
    found = summary.select("_total", F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias(KEY), F.col("_t.count").cast("double").alias("approx_rows"), "_total"
    )
    heavy = found.where(F.col(KEY).isNotNull() & (F.col("approx_rows") >= (min_share - 4 / tracked) * F.col("_total")))
    return heavy.select(KEY, "approx_rows", (F.col("approx_rows") / F.col("_total")).alias("share"))
