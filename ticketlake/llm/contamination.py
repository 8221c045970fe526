"""Finding benchmark texts inside documents by winnowing.

Every text gives fingerprints: of the hashes of its runs of ``k`` words, the smallest of each ``w``
neighbouring ones. Two texts that share ``k + w - 1`` words in a row share a fingerprint there, so with
``k + w - 1`` equal to the window that counts as a hit, matching fingerprints misses none. Each match is
extended word by word on both sides, and counts if it grows to a whole window. Benchmark texts shorter than a
window must occur whole; they are matched by the hash of all their words.

The fingerprints of the benchmark go to all workers, in blocks of a bounded size. Documents are never
shuffled: each passes the blocks one after another and collects its hits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.words import NOT_LETTER_OR_DIGIT, TextSlice, Words, text_slices, windows
from ticketlake.session import ensure_checkpoint_dir

BLOCK_CHARS = 16 << 20  # of benchmark text per block; its index takes about six bytes a character
BLOCKS_AT_ONCE = 3  # that a worker holds, each in a process of its own
_NO_RUN = np.uint64(2**64 - 1)


def _words(part: TextSlice) -> Words:
    return part.words(separators=NOT_LETTER_OR_DIGIT)


def runs_within(words: Words, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the largest value where the text ends before."""
    hashes = np.full(len(words.hashes), _NO_RUN)
    inside = windows(words.hashes, size)
    hashes[: len(inside)] = inside
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    hashes[np.arange(len(hashes)) + size > ends] = _NO_RUN
    return hashes


def fingerprints(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the smallest hash of some ``width`` neighbouring ones."""
    padded = np.concatenate([np.full(width - 1, _NO_RUN), hashes, np.full(width - 1, _NO_RUN)])
    least = padded[: len(hashes) + width - 1]
    for i in range(1, width):
        least = np.minimum(least, padded[i : i + len(least)])
    chosen = np.zeros(len(hashes), dtype=bool)
    for i in range(width):
        chosen |= least[i : i + len(hashes)] == hashes
    return np.flatnonzero(chosen & (hashes != _NO_RUN))


@dataclass
class BenchmarkIndex:
    """Fingerprints and words of some benchmark texts."""

    window: int
    words: np.ndarray  # hashes of the words of all texts, one after the other
    ends: np.ndarray  # for each word, where its text ends
    owner: np.ndarray  # for each word, the text that it belongs to
    items: list[list[str]]  # ids that have each text
    keys: np.ndarray  # fingerprints in order
    places: np.ndarray  # the word at which each begins
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # for each length below a window: hashes of whole texts, and texts

    @property
    def run(self) -> int:
        return max(self.window // 2, 1)

    @classmethod
    def build(cls, texts: pa.Table, window: int) -> BenchmarkIndex:
        """Index the distinct texts in column ``text``, which ``items`` tells the ids of."""
        slices = [_words(part) for part in text_slices(texts["text"])]
        words = np.concatenate([np.zeros(0, np.uint64), *[w.hashes for w in slices]])
        sizes = np.concatenate([np.zeros(0, np.int64), *[np.diff(w.bounds) for w in slices]])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        together = Words(np.zeros(0, np.int64), words, bounds)
        index = cls(window, words, np.repeat(bounds[1:], sizes), np.repeat(np.arange(len(sizes)), sizes), texts["items"].to_pylist(), words, words, {})
        hashes = runs_within(together, index.run)
        places = fingerprints(hashes, window - index.run + 1)
        places = places[sizes[index.owner[places]] >= window]
        places = places[np.argsort(hashes[places], kind="stable")]
        index.keys, index.places = hashes[places], places
        for size in np.unique(sizes[(sizes > 0) & (sizes < window)]).tolist():
            some = np.flatnonzero(sizes == size)
            whole = runs_within(together, size)[bounds[some]]
            order = np.argsort(whole)
            index.short[size] = whole[order], some[order]
        return index

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, end and benchmark text of every stretch of ``words`` that holds a window of that text."""
        hashes = runs_within(words, self.run)
        places = fingerprints(hashes, self.window - self.run + 1)
        at, entry = _matches(hashes[places], self.keys)
        at, other = places[at], self.places[entry]
        starts = np.repeat(words.bounds[:-1], np.diff(words.bounds))
        ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
        before, after = np.zeros(len(at), np.int64), np.full(len(at), self.run)
        growing, going = np.ones(len(at), bool), np.ones(len(at), bool)
        for step in range(1, self.window - self.run + 1):
            here, there = np.maximum(at - step, 0), np.maximum(other - step, 0)
            growing &= (at - step >= starts[at]) & (self.owner[there] == self.owner[other]) & (other >= step) & (words.hashes[here] == self.words[there])
            before += growing
            step += self.run - 1
            here, there = np.minimum(at + step, len(words.hashes) - 1), np.minimum(other + step, len(self.words) - 1)
            going &= (at + step < ends[at]) & (other + step < self.ends[other]) & (words.hashes[here] == self.words[there])
            after += going
        whole = before + after >= self.window
        found = [((at - before)[whole], (at + after)[whole], self.owner[other[whole]])]
        for size, (keys, texts) in self.short.items():
            at, entry = _matches(runs_within(words, size), keys)
            found.append((at, at + size, texts[entry]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def _matches(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a place in ``hashes`` and one in the sorted ``keys`` with equal values."""
    first, last = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, side="right")
    some = np.flatnonzero((last > first) & (hashes != _NO_RUN))
    n = (last - first)[some]
    return np.repeat(some, n), np.arange(n.sum()) + np.repeat(first[some] - np.cumsum(n) + n, n)


def find_benchmark_texts(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """Mark the documents that hold ``window`` words in a row of a benchmark text, or a whole shorter one.

    A word is a run of letters and digits (A-Z lower-cased; all characters beyond ASCII count). Returns for
    every row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside such a stretch), ``items`` (ids of the
    benchmark texts found, as strings in order) and ``contaminated``. Null texts have no words. Benchmark rows
    without id count as hits but are not listed. Repeated rows each get a row; other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    texts = items.where("text is not null").groupBy("text").agg(F.collect_set("item").alias("items")).checkpoint()
    blocks = max(1, -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS))

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    for block in range(blocks):
        if block and block % BLOCKS_AT_ONCE == 0:
            rows = rows.checkpoint()
        index = BenchmarkIndex.build(texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow(), window)
        last = block == blocks - 1
        rows = rows.mapInArrow(
            _search(spark.sparkContext.broadcast(index), last),
            f"doc_id {id_type}, items array<string>, " + ("n_words bigint, n_hit bigint" if last else "text string, hit binary"),
        )
    return rows.select(
        "doc_id", "n_words", "n_hit", F.array_sort(F.array_distinct("items")).alias("items"), (F.col("n_hit") > 0).alias("contaminated")
    )


def _search(shared: Broadcast, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the hits of one block to those of the blocks before; after the last block, count them."""

    def one_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                same = batch.slice(part.first_row, len(part))
                words = _words(part)
                hit, items = np.zeros(len(words.hashes), bool), [[] for _ in range(len(part))]
                if "hit" in same.schema.names:
                    hit = np.frombuffer(b"".join(same.column("hit").to_pylist()), bool)
                    items = same.column("items").to_pylist()
                start, end, text = shared.value.hits(words)
                if len(start):
                    steps = np.bincount(start, minlength=len(hit) + 1) - np.bincount(end, minlength=len(hit) + 1)
                    hit = hit | (np.cumsum(steps)[:-1] > 0)
                    row = np.searchsorted(words.bounds, start, side="right") - 1
                    for r, t in np.unique(np.stack([row, text]), axis=1).T.tolist():
                        items[r] += shared.value.items[t]
                columns = {"doc_id": same.column("doc_id"), "items": pa.array(items, pa.list_(pa.string()))}
                if last:
                    columns["n_words"] = np.diff(words.bounds)
                    columns["n_hit"] = np.diff(np.concatenate([[0], np.cumsum(hit)])[words.bounds])
                else:
                    columns["text"] = same.column("text")
                    columns["hit"] = pa.array([hit[a:b].tobytes() for a, b in zip(words.bounds, words.bounds[1:], strict=False)], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return one_block
