"""Newer-wins partial upsert of staged tickets into the settled table.

Per staged ticket: absent from settled, the staged row is inserted whole; present with a
strictly older settled version, only status, last_update_date and close_date are replaced (a
NULL close time too, which reopens the ticket); equal, older or NULL versions change nothing.
Type, description, department, source, creation time and city keep their first settled values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.expressions import trimmed_key
from ticketlake.schema import KEY, TICKET_COLUMNS, UPSERT_UPDATE_COLUMNS, VERSION

# Staged batches up to this many rows are broadcast to the settled scan; larger ones shuffle.
DEFAULT_BROADCAST_ROWS = 2_000_000


class StagedKeyError(ValueError):
    """Staged rows break the settled table's key: a NULL key or a key staged twice."""


def validate_staged_keys(staged: DataFrame) -> int:
    """Raise :class:`StagedKeyError` on a NULL or repeated (trimmed) key; return the row count."""
    stats = staged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(KEY).isNull()).alias("null_keys"),
        F.count_distinct(trimmed_key()).alias("keys"),
    ).first()
    if stats["null_keys"]:
        raise StagedKeyError(f"{stats['null_keys']} staged rows have a NULL key")
    if stats["keys"] != stats["rows"]:
        raise StagedKeyError(f"{stats['rows'] - stats['keys']} staged rows repeat a key")
    return int(stats["rows"])


def pick_one_per_key(staged: DataFrame) -> DataFrame:
    """Of several staged rows with one (trimmed) key keep the greatest, comparing columns in table
    order with NULL lowest and text by code points. Expects no NULL keys.

    ``max(struct)`` is an ordinary aggregate, so it combines map-side and a hot key costs nothing.
    """
    best = staged.groupBy(trimmed_key().alias("_k")).agg(F.max(F.struct(*TICKET_COLUMNS)).alias("_r"))
    return best.select("_r.*")


def upsert_newer(
    settled: DataFrame,
    staged: DataFrame,
    staged_rows: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    keys_trimmed: bool = False,
) -> DataFrame:
    """Apply unique-keyed ``staged`` rows to ``settled``; keys of the result are trimmed.

    With a small batch (``staged_rows <= broadcast_rows``) the batch is broadcast: settled is
    scanned without a shuffle, once to update and once to find which staged keys exist. Larger
    batches use one full outer join. It shuffles both sides, or only the batch if settled is stored in
    buckets by ticket and ``keys_trimmed`` says that its keys can be used as they are.
    """
    s = settled.select(*TICKET_COLUMNS)
    if not keys_trimmed:
        s = s.withColumn(KEY, trimmed_key())
    n = staged.select(*TICKET_COLUMNS).withColumn(KEY, trimmed_key())
    n = n.select(*[F.col(c).alias(f"_n_{c}") for c in TICKET_COLUMNS])
    newer = F.coalesce(F.col(VERSION) < F.col(f"_n_{VERSION}"), F.lit(False))

    def merged(take_new_row):
        out = []
        for c in TICKET_COLUMNS:
            if c == KEY:
                out.append(F.coalesce(F.col(KEY), F.col(f"_n_{KEY}")).alias(KEY))
            elif c in UPSERT_UPDATE_COLUMNS:
                out.append(F.when(take_new_row | newer, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
            else:
                out.append(F.when(take_new_row, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
        return out

    if staged_rows is not None and staged_rows <= broadcast_rows:
        small = F.broadcast(n)
        updated = s.join(small, F.col(KEY) == F.col(f"_n_{KEY}"), "left").select(*merged(F.lit(False)))
        present = s.join(small, F.col(KEY) == F.col(f"_n_{KEY}"), "left_semi").select(F.col(KEY).alias("_p"))
        inserts = n.join(F.broadcast(present), F.col(f"_n_{KEY}") == F.col("_p"), "left_anti")
        inserts = inserts.select(*[F.col(f"_n_{c}").alias(c) for c in TICKET_COLUMNS])
        return updated.unionByName(inserts)

    joined = s.join(n, F.col(KEY) == F.col(f"_n_{KEY}"), "full")
    return joined.select(*merged(F.col(KEY).isNull()))


def upsert_strict(settled: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert that refuses a batch with a NULL or repeated key (the database's behaviour)."""
    rows = validate_staged_keys(staged)
    return upsert_newer(settled, staged, rows)


def upsert_pick(settled: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert that sets NULL-key rows aside and keeps one row per repeated key.

    Returns (new settled, quarantined NULL-key rows).
    """
    quarantined = staged.where(F.col(KEY).isNull()).select(*TICKET_COLUMNS)
    picked = pick_one_per_key(staged.where(F.col(KEY).isNotNull()))
    rows = picked.count()
    return upsert_newer(settled, picked, rows), quarantined
