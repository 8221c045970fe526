"""Interleaving sources to target weights by Pfair scheduling, in DataFrame functions only.

Rows are scheduled in blocks, one per slot. If a source is to have the share ``w`` of all slots, its block ``j`` (from
0) is due by slot ``(j + 1) / w``, and the blocks go in the order of their deadlines. Between two sources this needs no
simulation: a block's slot is the number of its own source's earlier blocks and of the other's with an earlier
deadline. So the sources form a binary tree by weight. At each fork two sides are interleaved in this way, and a row
finds its slot by going up from its source to the root, in at most ``LEVELS`` steps of whole-number arithmetic.

Each fork may move a source by a little over half a scheduled block. With four of them in one block of ``block_rows``
rows, a source is always less than ``block_rows`` rows away from its target, whatever the number of sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROWS_PER_BUCKET = 100_000
LEVELS = 28  # weights add up to about 2 ** LEVELS
PARTS_OF_A_BLOCK = 4
BROADCAST_SOURCES = 20_000


def tempered_shares(docs: DataFrame, source_col: str = "source", temperature: float = 2.0) -> DataFrame:
    """``source`` and ``share`` of every source, null included: its number of rows to the power of 1 / ``temperature``."""
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("source", F.pow("n", F.lit(1.0 / temperature)).alias("share"))


def mix_sources(
    docs: DataFrame,
    shares: DataFrame,
    source_col: str = "source",
    id_col: str = "doc_id",
    block_rows: int = 8,
    rest_share: float = 1.0,
) -> DataFrame:
    """``docs`` with the columns ``mix_slot`` and ``mix_rank`` added: sort by them to read the mix.

    ``shares`` has ``source`` and ``share``, any positive number; the shares' ratios are the target weights. Sources
    without one are mixed as one source with ``rest_share``. Until a source runs out, each has had its share of
    all rows read so far, give or take less than ``block_rows``. Then its share goes to the sources next to it by
    weight. No row is dropped or repeated. Within a source, rows follow a hash of their id; equal ids may
    come in any order, and rows without id follow a hash of their other columns.
    """
    unit = max(block_rows // PARTS_OF_A_BLOCK, 1)
    plain = docs.select(*[c for c in docs.columns if c not in ("mix_slot", "mix_rank")])
    listed = shares.where("share > 0").groupBy(F.col("source").alias("_mix_listed")).agg(F.max("share").alias("_mix_share"))
    sizes = plain.groupBy(F.col(source_col).alias("_mix_source")).agg(F.count(F.lit(1)).alias("_mix_n"))
    # sources without a share have one lane together
    known = sizes.join(listed, F.col("_mix_source").eqNullSafe(F.col("_mix_listed")), "left").select(
        "_mix_source", "_mix_n", F.col("_mix_share").isNull().alias("_mix_rest"), F.coalesce("_mix_share", F.lit(rest_share)).alias("_mix_share")
    )
    lane = F.when(F.col("_mix_rest"), F.struct(F.lit(True).alias("rest"), F.lit(None).cast(plain.schema[source_col].dataType).alias("name"))).otherwise(
        F.struct(F.lit(False).alias("rest"), F.col("_mix_source").alias("name"))
    )
    lanes = known.select("_mix_source", lane.alias("_mix_lane"), "_mix_n", "_mix_share")
    steps = _steps_to_root(lanes.groupBy("_mix_lane").agg(F.max("_mix_share").alias("share"), F.ceil(F.sum("_mix_n") / unit).alias("units")))
    lanes = lanes.select("_mix_source", "_mix_lane").join(steps, "_mix_lane").checkpoint()
    if lanes.count() <= BROADCAST_SOURCES:
        lanes = F.broadcast(lanes)
    rows = plain.join(lanes, F.col(source_col).eqNullSafe(F.col("_mix_source"))).drop("_mix_source")

    # Number each lane's rows: within buckets of a hash, then after the buckets before. A bucket
    # never holds more of a large lane than of a small one times their ratio over all buckets.
    total = plain.select(F.count(F.lit(1))).first()[0]
    buckets = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // ROWS_PER_BUCKET))
    others = [F.col(c).cast("string") for c, kind in plain.dtypes if not kind.startswith(("map", "variant"))]
    order = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col)).otherwise(F.xxhash64(*others))
    rows = rows.withColumn("_mix_order", order).withColumn("_mix_bucket", F.pmod("_mix_order", F.lit(buckets)))
    key = ["_mix_lane", "_mix_bucket"]
    before = F.sum("_mix_count").over(Window.partitionBy("_mix_lane").orderBy("_mix_bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_mix_count")).select(*key, F.coalesce(before, F.lit(0)).alias("_mix_before"))
    in_bucket = F.row_number().over(Window.partitionBy(*key).orderBy("_mix_order")) - 1
    numbered = rows.withColumn("_mix_row", in_bucket).join(offsets, key).withColumn("_mix_row", F.col("_mix_before") + F.col("_mix_row"))
    return numbered.select(
        *plain.columns, _slot(F.expr(f"_mix_row div {unit}"), F.col("_mix_steps")).alias("mix_slot"), F.expr(f"cast(_mix_row % {unit} as int)").alias("mix_rank")
    )


def _slot(block: Column, steps: Column) -> Column:
    """The slot of a lane's block: at each fork, the other side's blocks with an earlier deadline go before it."""

    def after_fork(place: Column, fork: Column) -> Column:
        # deadlines are compared in whole numbers; of equal ones, the left side's goes first
        due = (place + 1) * fork["other"]
        earlier = F.when(fork["left"], _div(due + fork["own"] - 1, fork["own"]) - 1).otherwise(_div(due, fork["own"]))
        return place + F.least(earlier, fork["units"])

    return F.aggregate(steps, block, after_fork)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _steps_to_root(lanes: DataFrame) -> DataFrame:
    """For each lane the forks on its way to the root: weights of its own and the other side, and the other's blocks.

    Lanes in the order of their weight divide a line. The digits of a lane's middle on it, in base two, are its way
    down from the root, so that lanes of any weight meet sides of about their own weight.
    """
    total = lanes.agg(F.sum("share")).scalar()
    weighted = lanes.select("_mix_lane", "units", F.greatest(F.round(F.col("share") / total * 2**LEVELS), F.lit(1)).cast("bigint").alias("weight"))
    # one row per source: a table of the size of the list of sources
    so_far = F.sum("weight").over(Window.orderBy("weight", "_mix_lane").rowsBetween(Window.unboundedPreceding, 0))
    middle = weighted.withColumn("middle", 2 * so_far - F.col("weight"))
    digits = LEVELS + 3  # rounding may make the line a little longer
    ways = middle.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(digits - 1)))).withColumn("side", F.expr("shiftright(middle, level)"))
    sides = ways.groupBy("level", "side").agg(F.sum("weight").alias("weight"), F.sum("units").alias("units"))
    forks = (
        ways.select("_mix_lane", "level", "side")
        .join(sides.select("level", "side", F.col("weight").alias("own")), ["level", "side"])
        .withColumn("facing", F.col("side").bitwiseXOR(F.lit(1)))
        .join(sides.select("level", F.col("side").alias("facing"), F.col("weight").alias("other"), "units"), ["level", "facing"], "left")
        .where(F.col("other").isNotNull() | (F.col("level") == 0))
    )
    fork = F.struct("level", "own", "other", "units", (F.col("side") % 2 == 0).alias("left"))
    found = forks.groupBy("_mix_lane").agg(F.sort_array(F.collect_list(F.when(F.col("other").isNotNull(), fork))).alias("_mix_steps"))
    return found
