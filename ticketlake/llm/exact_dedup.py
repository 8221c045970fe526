"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition is a *run*: its rows reduced to one entry per SHA-256 digest, holding the
identifier that would stay and the number of rows. Runs then merge in rounds of ``fan_in``, as in a
binomial tree but with a wider fan: entries of neighbouring runs meet by (merged run, digest), and
of equal digests only the better identifier goes on. The entries' identifier is a struct, for which
Spark sorts and merges rather than hashes. A digest held by a third of all rows thus brings at most
``fan_in`` entries to any task. The verdicts go back down over the runs' entries, never over
all rows of one digest at once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.session import ensure_checkpoint_dir


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "largest",
    fan_in: int = 16,
) -> DataFrame:
    """Groups of documents whose texts are equal after lower-casing A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest or smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``. A null text counts as empty. Null ids
    lose against any other; a group of null ids only has a null ``keep_id``. Rows that repeat the
    id that stays are all marked as kept. Other columns of ``docs`` are ignored.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.unhex(F.sha2(fold_ascii_case(F.coalesce(F.col(text_col), F.lit(""))), 256)).alias("digest"),
        F.spark_partition_id().alias("run"),
    ).checkpoint()  # texts are hashed once, and a row's run stays what it was

    best = F.max if keep == "largest" else F.min
    # null ids last either way: the flag comes first
    has_id = F.col("doc_id").isNotNull()
    entry = F.struct((has_id if keep == "largest" else ~has_id).alias("named"), F.col("doc_id"))
    runs = rows.groupBy("run", "digest").agg(best(entry).alias("best"), F.count(F.lit(1)).alias("n"))

    merged = runs
    left = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        left = -(-left // fan_in)
        merged = (
            merged.withColumn("run", F.expr(f"run div {fan_in}"))
            .groupBy("run", "digest")
            .agg(best("best").alias("best"), F.sum("n").alias("n"))
        )
        if left <= 1:
            break

    verdicts = merged.select(
        F.col("digest").alias("_digest"), F.col("best.doc_id").alias("keep_id"), F.col("n").alias("group_size")
    )
    by_run = runs.select(F.col("run").alias("_run"), "digest").join(verdicts, F.col("digest") == F.col("_digest"))
    by_run = by_run.select("_run", "_digest", "keep_id", "group_size")
    return rows.join(by_run, (F.col("run") == F.col("_run")) & (F.col("digest") == F.col("_digest"))).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
