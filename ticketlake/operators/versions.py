"""Ticket versions: newest-version split, history archiving, ids and version audits.

A ticket version is superseded when another row of the same non-NULL ticket has a strictly later
non-NULL ``last_update_date``. Everything else stays current: all rows tied at the newest
version, exact repeats, NULL keys and NULL versions. ``row_number() == 1`` or
``dropDuplicates`` would give a different answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.expressions import ntz_literal, trimmed_key
from ticketlake.operators.sequence import with_neighbour
from ticketlake.operators.skew import DEFAULT_HOT_SHARE, join_key_aggregates
from ticketlake.schema import KEY, TICKET_COLUMNS, VERSION
from ticketlake.session import ensure_checkpoint_dir

SUPERSEDED = "_superseded"


def version_summary(rows: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """Per non-NULL key: newest non-NULL version and number of rows (repeats and NULL versions too)."""
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(version).alias("newest_update_date"), F.count(F.lit(1)).alias("version_count"))
    )


def flag_superseded(
    rows: DataFrame,
    key: str = KEY,
    version: str = VERSION,
    trim_keys: bool = False,
    hot_share: float = DEFAULT_HOT_SHARE,
) -> DataFrame:
    """Add a boolean ``_superseded`` column; keys compare without trailing blanks if ``trim_keys``."""
    cmp_key = trimmed_key(key) if trim_keys else F.col(key)
    keyed = rows.withColumn("_vkey", cmp_key)
    stats = (
        keyed.where(F.col("_vkey").isNotNull())
        .groupBy("_vkey")
        .agg(F.max(version).alias("_newest"), F.count(F.lit(1)).alias("_rows"))
    )
    joined = join_key_aggregates(keyed, stats, "_vkey", "_rows", hot_share=hot_share)
    flag = F.coalesce(F.col(version) < F.col("_newest"), F.lit(False))
    return joined.withColumn(SUPERSEDED, flag).drop("_vkey", "_newest", "_rows")


def keep_latest(rows: DataFrame, key: str = KEY, version: str = VERSION, trim_keys: bool = False) -> DataFrame:
    """Rows with no strictly newer version of the same ticket (ties, repeats, NULLs kept)."""
    return flag_superseded(rows, key, version, trim_keys).where(~F.col(SUPERSEDED)).drop(SUPERSEDED)


def archive_superseded(
    rows: DataFrame, run_ts, key: str = KEY, version: str = VERSION, trim_keys: bool = False
) -> DataFrame:
    """Rows a strictly newer version supersedes, stamped with the archiving run time ``backlog_ts``."""
    stale = flag_superseded(rows, key, version, trim_keys).where(F.col(SUPERSEDED)).drop(SUPERSEDED)
    return stale.select(ntz_literal(run_ts).alias("backlog_ts"), *stale.columns)


def assign_ids(rows: DataFrame, start_after: int, id_col: str = "id") -> DataFrame:
    """Number rows ``start_after + 1 .. start_after + n``, distributed, with no single-task sort.

    The rows are first checkpointed to the shared folder, which fixes each partition's contents
    (and survives a lost executor). Each row's id is then the number of rows in earlier
    partitions plus its position in its own partition. Only one count per partition reaches the
    driver (bounded by the number of partitions); the offsets go back as a broadcast.
    """
    return assign_ids_counted(rows, start_after, id_col)[0]


def assign_ids_counted(rows: DataFrame, start_after: int, id_col: str = "id") -> tuple[DataFrame, int]:
    """:func:`assign_ids`, also returning how many ids it gave."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    fixed = rows.checkpoint(eager=True)
    mono = F.monotonically_increasing_id()
    tagged = fixed.withColumn("_mono", mono).withColumn("_part", F.shiftright(F.col("_mono"), 33))
    counts = sorted((r["_part"], r["_n"]) for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    before, running = [], 0
    for part, n in counts:
        before.append((int(part), running))
        running += int(n)
    offsets = spark.createDataFrame(before or [(0, 0)], "_part long, _before long")
    numbered = tagged.join(F.broadcast(offsets), "_part", "inner")
    local = F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1))
    new_id = F.lit(int(start_after)) + F.col("_before") + local + 1
    return numbered.select(new_id.cast("long").alias(id_col), *rows.columns), running


def max_id(history: DataFrame, id_col: str = "id") -> int:
    """Largest id already stored (0 for an empty history)."""
    value = history.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def ticket_rows(df: DataFrame, trim: bool = True) -> DataFrame:
    """The ten ticket columns, keys optionally without trailing blanks."""
    out = df.select(*TICKET_COLUMNS)
    return out.withColumn(KEY, trimmed_key(KEY)) if trim else out


def stored_versions(current: DataFrame, history: DataFrame) -> DataFrame:
    """Every stored version: current and history rows (ten columns), keys trimmed."""
    return ticket_rows(current).unionByName(ticket_rows(history))


def tickets_as_of(current: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """Each ticket's stored version(s) that were newest just before ``as_of``."""
    rows = stored_versions(current, history).where(
        F.col(KEY).isNotNull() & (F.col(VERSION) < ntz_literal(as_of))
    )
    return keep_latest(rows)


def duplicate_keys(current: DataFrame) -> DataFrame:
    """Keys (trimmed) occurring in more than one row; NULL keys never qualify."""
    return (
        current.where(F.col(KEY).isNotNull())
        .groupBy(trimmed_key().alias(KEY))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(VERSION).alias("distinct_versions"),
            F.max(VERSION).alias("newest_update_date"),
        )
        .where(F.col("row_count") > 1)
    )


def primary_key_violations(table: DataFrame, table_name: str) -> DataFrame:
    """Keys (trimmed) in more than one row, plus one NULL-key row counting NULL keys, if any."""
    counts = table.groupBy(trimmed_key().alias(KEY)).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where(F.col(KEY).isNull() | (F.col("row_count") > 1))
    return bad.select(F.lit(table_name).alias("table_name"), KEY, "row_count")


def version_validity_intervals(current: DataFrame, history: DataFrame) -> DataFrame:
    """Every distinct stored version with the time it became and stopped being newest.

    ``valid_to`` is the next strictly later version of the ticket, found from the distinct
    (ticket, version) pairs with the two-level neighbour search, so a ticket with very many
    versions is not ordered in a single task.
    """
    cur = ticket_rows(current).withColumn("_in_current", F.lit(True))
    hist = ticket_rows(history).withColumn("_in_current", F.lit(False))
    rows = (
        cur.unionByName(hist)
        .where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull())
        .groupBy(*TICKET_COLUMNS)
        .agg(F.max("_in_current").alias("is_current"))
    )
    versions = rows.select(KEY, VERSION).distinct()
    nexts = with_neighbour(
        versions, KEY, [VERSION], [VERSION], F.col(VERSION).cast("date"), "next", "next_"
    ).select(KEY, VERSION, F.col("next_" + VERSION).alias("valid_to"))
    out = rows.join(nexts, [KEY, VERSION], "inner")
    return out.select(
        KEY,
        "status",
        "owning_department",
        "close_date",
        F.col(VERSION).alias("valid_from"),
        "valid_to",
        "is_current",
    )


def superseded_versions(history: DataFrame, current: DataFrame) -> DataFrame:
    """Pair each history row with the newest current version of its ticket."""
    h = history.select("id", trimmed_key().alias(KEY), VERSION)
    # per ticket: current's newest version and the number of history rows
    sides = current.select(trimmed_key().alias(KEY), F.col(VERSION).alias("_newest"), F.lit(0).alias("_n")).unionByName(
        h.select(KEY, F.lit(None).cast("timestamp_ntz").alias("_newest"), F.lit(1).alias("_n"))
    )
    tickets = (
        sides.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.max("_newest").alias("current_update_date"), F.sum("_n").alias("_rows"))
    )
    out = join_key_aggregates(h, tickets, KEY, "_rows")
    return out.select(
        "id",
        KEY,
        VERSION,
        "current_update_date",
        F.coalesce(F.col("current_update_date") > F.col(VERSION), F.lit(False)).alias("superseded"),
    )


# Batches with up to this many distinct tickets are broadcast to split a clean table without a shuffle. The driver
# builds a hash table of them, at over 100 bytes a ticket.
BROADCAST_BATCH_KEYS = 200_000
# For larger ones a bitmap of key hashes is broadcast, with 16 bits a key and 128 MB at most.
BITMAP_BITS = 1 << 30
_BUCKET_BITS = 1 << 15  # that one bitmap value of Spark's holds


def _as_it_is(df: DataFrame) -> DataFrame:
    return df


def split_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: str = KEY, hold: Callable[[DataFrame], DataFrame] = _as_it_is
) -> tuple[DataFrame, DataFrame]:
    """(rows of ``table`` whose ticket is not in ``batch``, rows whose ticket is).

    For a table holding no superseded row, only the second part can change when ``batch`` is
    merged in. The batch's distinct keys are counted and broadcast when small enough, so the
    large table is split in one scan without a shuffle. For a larger batch, a bitmap tells rows that are
    surely untouched; only the others are shuffled to look for their key. NULL keys are never in the
    batch's key set, so NULL-key rows of the table stay in the first part.

    The batch's keys and the rows that are looked up among them are read several times. ``hold`` can persist them
    (see :func:`ticketlake.session.held_results`); both grow with the batch, not with the table.
    """
    keys = hold(batch.where(F.col(key).isNotNull()).select(F.col(key).alias("_bk")).distinct())
    cond = F.col(key) == F.col("_bk")
    n_keys = keys.count()
    if n_keys <= BROADCAST_BATCH_KEYS:
        side = F.broadcast(keys)
        return table.join(side, cond, "left_anti"), hold(table.join(side, cond, "left_semi"))
    untouched, rest = split_by_bitmap(table, keys, key, min(BITMAP_BITS, _BUCKET_BITS * (16 * n_keys // _BUCKET_BITS + 1)))
    looked_up = hold(rest.join(keys, cond, "left"))
    others, touched = (looked_up.where(found).select(*table.columns) for found in (F.col("_bk").isNull(), F.col("_bk").isNotNull()))
    return untouched.unionByName(others), touched


def split_by_bitmap(table: DataFrame, keys: DataFrame, key: str, bits: int) -> tuple[DataFrame, DataFrame]:
    """(rows whose key is surely not in ``keys``, the others), told by one bit per key hash without a shuffle."""
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(bits))
    bit = place("_bk") % _BUCKET_BITS
    bitmaps = keys.groupBy(F.floor(place("_bk") / _BUCKET_BITS).alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    placed = table.withColumn("_place", place(key))
    found = placed.join(F.broadcast(bitmaps), F.floor(F.col("_place") / _BUCKET_BITS) == F.col("_bucket"), "left")
    inside = (F.col("_place") % _BUCKET_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(inside / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    held = F.col(key).isNotNull() & F.coalesce(F.getbit(byte, inside % 8) == 1, F.lit(False))
    flagged = found.withColumn("_held", held)
    return tuple(flagged.where(F.col("_held") == side).select(*table.columns) for side in (False, True))


def merge_latest(
    table: DataFrame,
    batch: DataFrame,
    table_is_clean: bool,
    key: str = KEY,
    hold: Callable[[DataFrame], DataFrame] = _as_it_is,
) -> DataFrame:
    """``keep_latest(table ∪ batch)``; when the table is clean only the batch's tickets are shuffled.

    ``hold`` is as for :func:`split_by_batch_keys`.
    """
    if not table_is_clean:
        return keep_latest(table.unionByName(batch), key)
    untouched, touched = split_by_batch_keys(table, batch, key, hold)
    return untouched.unionByName(keep_latest(touched.unionByName(batch), key))
