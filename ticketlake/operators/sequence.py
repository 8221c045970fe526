"""Neighbours within a ticket's ordered versions, without one window per ticket.

``Window.partitionBy(ticket)`` sends all versions of a ticket to one task. A hot ticket can hold a
large share of all rows, so the order is split in two levels instead:

1. rows are ordered inside (ticket, bucket) partitions, the bucket being the version's day, and
   ``lag``/``lead`` finds neighbours inside a bucket;
2. the first (last) row of each bucket takes its neighbour from the last (first) row of the
   previous (next) non-empty bucket of the same ticket. That comes from one aggregate row per
   (ticket, bucket), ordered per ticket, so that window sees one row per day of activity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(
    df: DataFrame,
    key: str,
    order_cols: list[str],
    value_cols: list[str],
    bucket: Column | None,
    direction: str = "previous",
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``value_cols`` from the neighbouring row in (``order_cols``) order,
    and ``prefix + "exists"``, true when there is such a row.

    Rows are ordered per ``key`` by ``order_cols`` ascending with NULLs first (the order of
    ``struct`` comparison); ``bucket`` must be non-decreasing in that order (e.g. the day of the
    first order column). Neighbour values are NULL for the first (last) row of a key.

    Where no key has many rows and ``order_cols`` tell its rows apart, ``bucket`` can be None: one window per key then
    needs a single shuffle, and neither shuffle nor sort if ``df`` is already partitioned and ordered that way.
    """
    if direction not in {"previous", "next"}:
        raise ValueError(direction)
    carried = list(dict.fromkeys([*order_cols, *value_cols]))
    pick = F.lag if direction == "previous" else F.lead

    def with_values(rows: DataFrame, neighbour: Column) -> DataFrame:
        return rows.select(
            *df.columns,
            *[neighbour[c].alias(prefix + c) for c in value_cols],
            neighbour.isNotNull().alias(prefix + "exists"),
        )

    if bucket is None:
        found = pick(F.struct(*carried)).over(Window.partitionBy(key).orderBy(*order_cols))
        return with_values(df.withColumn("_neighbour", found), F.col("_neighbour"))

    b = df.withColumn("_bucket", bucket).withColumn("_ord", F.struct(*[F.col(c) for c in carried]))
    w = Window.partitionBy(key, "_bucket").orderBy("_ord")
    b = b.withColumn("_in_bucket", pick("_ord").over(w))

    edge = F.max("_ord") if direction == "previous" else F.min("_ord")
    edges = b.groupBy(key, "_bucket").agg(edge.alias("_edge"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    edges = edges.select(
        F.col(key).alias("_ek"), F.col("_bucket").alias("_eb"), pick("_edge").over(wb).alias("_across")
    )
    joined = b.join(
        edges, (F.col(key).eqNullSafe(F.col("_ek"))) & (F.col("_bucket").eqNullSafe(F.col("_eb"))), "left"
    )
    return with_values(joined, F.coalesce(F.col("_in_bucket"), F.col("_across")))


def later_min(df: DataFrame, key: str, order_col: str, value_col: str, bucket: Column, out: str) -> DataFrame:
    """Add ``out`` = the smallest ``value_col`` among rows of the same ``key`` whose ``order_col``
    is strictly greater (NULL when there is none).

    ``df`` must hold one row per (key, order) value and ``bucket`` must be non-decreasing in
    ``order_col`` (e.g. its day). Same two levels as :func:`with_neighbour`: a running minimum
    inside each (key, bucket), and one across the buckets of a key.
    """
    b = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(key, "_bucket").orderBy(F.col(order_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    b = b.withColumn("_in", F.min(value_col).over(inside))
    per_bucket = b.groupBy(key, "_bucket").agg(F.min(value_col).alias("_bm"))
    across = Window.partitionBy(key).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        F.col(key).alias("_lk"), F.col("_bucket").alias("_lb"), F.min("_bm").over(across).alias("_later")
    )
    joined = b.join(per_bucket, (F.col(key) == F.col("_lk")) & (F.col("_bucket") == F.col("_lb")), "left")
    return joined.select(*df.columns, F.least(F.col("_in"), F.col("_later")).alias(out))
