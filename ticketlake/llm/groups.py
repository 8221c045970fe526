"""Connected components of links, and reading sorted Arrow batches group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of the links ``a``, ``b``.

    Alternates between linking each node's larger neighbours and its smaller ones to the smallest of
    them, until nothing changes. The number of links never grows, and a node with very many
    neighbours is only ever aggregated and joined, never gathered in one place.
    """
    ensure_checkpoint_dir(links.sparkSession)
    # every link points from the larger node to the smaller
    state = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state, last = state.checkpoint(), None
    while True:
        size = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(size) == last:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        last = tuple(size)
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        larger = (
            both.join(lowest, F.col("a") == F.col("n"))
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
            .distinct()
        )
        lowest = larger.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, F.col("a") == F.col("n")).select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")
        )
        state = smaller.select("l.a", "l.b").where("a != b").distinct().checkpoint()


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with equal ``key`` (a whole number without nulls), from batches sorted by it."""
    kept: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if kept and keys[start] != current:
                yield pa.Table.from_batches(kept)
                kept = []
            current = keys[start]
            kept.append(batch.slice(start, end - start))
    if kept:
        yield pa.Table.from_batches(kept)
