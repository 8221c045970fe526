"""Drawing the documents that look most like a target text collection (importance resampling).

A text is described by hashed runs of one and two words. Comparing how often each bucket occurs in the
target and in all documents gives the bucket's gain, kept in one array; a document's weight is the mean
gain of its features. Random noise of the Gumbel distribution added to each weight turns "the highest scores"
into a weighted draw without replacement.

The draw needs exact ranks of all scores. They come from sorting by regular sampling: each task sorts its
rows, rows at regular distances in these runs give the splitters, each segment between two splitters is
sorted in one place, and a row's rank is its place there after all rows of the segments before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketlake.session import ensure_checkpoint_dir

BUCKETS = 10_000
ROWS_PER_SEGMENT = 500_000
SAMPLES_PER_SEGMENT = 16

# ASCII letters and digits make words, as does everything beyond ASCII; other bytes part them.
_WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256)
)


def text_buckets(text: str | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each run of one or two words."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    single = list(map(crc32, words))
    # a checksum can be carried on: first over the space, then over the next word
    double = list(map(crc32, words[1:], map(crc32, repeat(b" "), single)))
    return len(words), np.array(single + double, dtype=np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts (column ``text``) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += np.bincount(text_buckets(text.as_py(), buckets)[1], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": total[some]})

    sums = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    for row in sums.collect():  # at most one row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's add-one share in the target and in the source, rounded down."""
    buckets = len(source)
    source_size, target_size = int(source.sum()) + buckets, int(target.sum()) + buckets
    gain = lambda s, t: math.floor(1000 * math.log((t + 1) * source_size / ((s + 1) * target_size)))
    return np.array([gain(int(s), int(t)) for s, t in zip(source, target, strict=True)], dtype=np.int64)


def gumbel_noise(doc_id: str, seed: int) -> Column:
    """Noise that depends on the id and the seed alone, so that repeating a draw gives the same rows."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("bigint")


def ranked(rows: DataFrame, order: str = "score", tie: str = "doc_id") -> DataFrame:
    """``rows`` with the column ``rank``: 1 for the highest ``order``, ties to the smaller ``tie`` (null first).

    Both columns are whole numbers. Rows equal in both get neighbouring ranks in any order. What reaches
    the driver is some samples and one count per segment. The other columns keep their values.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    by = [F.desc(order), F.asc_nulls_first(tie)]
    runs = rows.sortWithinPartitions(*by).checkpoint()
    total = runs.count()
    segments = max(1, -(-total // ROWS_PER_SEGMENT), min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // 1000))
    distance = max(1, total // (segments * SAMPLES_PER_SEGMENT))

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed = 0
        for batch in batches:
            at = np.arange((distance // 2 - passed) % distance, len(batch), distance)
            passed += len(batch)
            yield batch.take(pa.array(at))

    least = F.lit(-(2**63))
    keys = runs.select(F.col(order).cast("bigint").alias("order"), F.coalesce(F.col(tie).cast("bigint"), least).alias("tie"))
    samples = keys.mapInArrow(regular, "order bigint, tie bigint").toArrow()
    score, ident = (samples[c].to_numpy() for c in ("order", "tie"))
    places = np.lexsort((ident, -score))[len(score) // segments :: max(1, len(score) // segments)][: segments - 1]
    split_score, split_ident = score[places], ident[places]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.concatenate([split_score, batch.column(order).to_numpy(zero_copy_only=False)])
            tied = batch.column(tie).cast(pa.int64()).fill_null(-(2**63)).to_numpy(zero_copy_only=False)
            sorted_rows = np.lexsort((np.concatenate([split_ident, tied]), -score))
            # the segment of a row is the number of splitters before it
            before = np.empty(len(score), dtype=np.int32)
            before[sorted_rows] = np.cumsum(sorted_rows < len(split_score))
            yield batch.append_column("_segment", pa.array(before[len(split_score) :], pa.int32()))

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in runs.schema)
    dealt = runs.mapInArrow(deal, f"{types}, _segment int")
    counts = dict(dealt.groupBy("_segment").count().collect())
    before = [0]
    for segment in range(segments):
        before.append(before[-1] + counts.get(segment, 0))
    offsets = rows.sparkSession.createDataFrame(list(enumerate(before)), "_offset_of int, _before bigint")
    in_segment = F.row_number().over(Window.partitionBy("_segment").orderBy(*by))
    placed = dealt.withColumn("_place", in_segment).join(F.broadcast(offsets), F.col("_segment") == F.col("_offset_of"))
    return placed.select(*rows.columns, (F.col("_before") + F.col("_place")).alias("rank"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, favouring those like ``target``.

    A word is a run of letters and digits (A-Z lower-cased; all characters beyond ASCII count). Returns for
    every row of ``docs``: ``doc_id`` (a whole number), ``n_features`` (runs of one or two words), ``weight``,
    ``score`` and ``rank`` (1, 2, 3 ... by falling score, ties to the smaller id; null if not drawn). A null
    text has no words and weight 0. Repeated rows each count. Other columns are ignored. An empty
    ``target`` only favours texts with rare features.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target.select(F.col(text_col).alias("text"))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                n_words, buckets = text_buckets(text.as_py(), len(gains))
                found.append((n_words, len(buckets), int(gains[buckets].sum()) // max(len(buckets), 1)))
            columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"])

    weighed = (
        docs.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
        .withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
        .checkpoint()
    )
    long_enough = F.col("n_words") >= least_words
    candidates = ranked(weighed.where(long_enough))
    drawn = percent * weighed.where(long_enough).count() // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return candidates.select(*columns, rank.alias("rank")).unionByName(
        weighed.where(~long_enough).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    )
