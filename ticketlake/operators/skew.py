"""Joining per-key aggregates back onto rows without letting a hot key overload one task.

A recurring maintenance ticket can hold a large share of all versions. A window partitioned by
ticket, or a plain shuffle join on the ticket key, would send all of its rows to one task. The
per-key aggregates themselves are safe (partial aggregation combines map-side), so the split
happens on the way back:

* keys holding at least ``hot_share`` of all rows are *hot*. There are at most ``1 / hot_share`` of
  them, so their aggregates have a proven size bound and are broadcast: hot rows never shuffle.
* all other keys join through a shuffle on one computed key. For ordinary rows it is the key itself.
  Hot rows and NULL-key rows, which must not match there, have a marker with a hash of the row instead, so
  they spread over all tasks. (A separate salt column would not do: where one side's salt is constant, the
  optimizer folds it into a filter and shuffles on the key alone.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 1e-4
# A key with fewer rows than this is no burden for a task, however small the table.
FEW_ROWS = 1000


def split_hot_keys(
    rows: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE, few_rows: int = FEW_ROWS
) -> tuple[DataFrame, DataFrame]:
    """(rows of ordinary keys, rows of hot keys); rows without a key are ordinary.

    A window over an ordinary key's rows is safe. A hot key has at least ``hot_share`` of all rows and ``few_rows``,
    so at most ``1 / hot_share`` keys are broadcast.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    hot = counts.where(F.col("_n") >= F.greatest(F.lit(few_rows), F.ceil(total * F.lit(hot_share)))).select("_hot_key")
    is_hot = F.col(key) == F.col("_hot_key")
    return rows.join(F.broadcast(hot), is_hot, "left_anti"), rows.join(F.broadcast(hot), is_hot, "left_semi")


def join_key_aggregates(
    rows: DataFrame,
    aggregates: DataFrame,
    key: str,
    count_col: str,
    hot_share: float = DEFAULT_HOT_SHARE,
) -> DataFrame:
    """Left-join ``aggregates`` (one row per non-NULL ``key``, with rows-per-key in ``count_col``)
    onto ``rows``. Rows whose key is NULL or absent get NULL aggregate columns.
    """
    agg_cols = [c for c in aggregates.columns if c != key]
    # The row total is a scalar subquery of the same plan: no separate job or driver round trip.
    total = aggregates.agg(F.sum(count_col)).scalar()
    threshold = F.greatest(F.lit(2), F.ceil(total * F.lit(hot_share)))

    hot = aggregates.where(F.col(count_col) >= threshold).select(
        F.col(key).alias("_hot_key"), *[F.col(c).alias(f"_hot_{c}") for c in agg_cols]
    )
    cold = aggregates.where(F.col(count_col) < threshold).select(
        F.col(key).cast("string").alias("_cold_key"), *[F.col(c).alias(f"_cold_{c}") for c in agg_cols]
    )

    with_hot = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    apart = F.col("_hot_key").isNotNull() | F.col(key).isNull()
    row_hash = F.xxhash64(*[F.col(c) for c in rows.columns])
    join_key = F.when(apart, F.concat(F.lit("\0"), row_hash.cast("string"))).otherwise(F.col(key).cast("string"))
    joined = with_hot.withColumn("_join_key", join_key).join(cold, F.col("_join_key") == F.col("_cold_key"), "left")
    return joined.select(
        *[F.col(c) for c in rows.columns],
        *[F.coalesce(F.col(f"_hot_{c}"), F.col(f"_cold_{c}")).alias(c) for c in agg_cols],
    )
