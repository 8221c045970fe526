"""Passages that repeat across documents, also with small changes, by collinear chaining of seeds.

1. *Seeds*: runs of ``SEED`` words whose hash is low, about one in ``RARITY``. That depends on these words
   alone, so a run that two texts share is a seed in both or in neither, whatever was changed around it. Where
   ``FRAME`` runs in a row have no seed, the lowest is one. Two texts that share ``FRAME + SEED - 1`` words in a
   row are thus certain to share a seed. At half of the seeds, the ``LONG`` words that start there count as well: they
   lead to the first copy of a whole passage where its parts alone occurred before.
2. Each seed is matched with its first occurrence in like surroundings: the one in the document with the smallest id.
   A seed carries one bit of each word around it; surroundings are alike if most bits on one side agree. So a phrase that
   is common elsewhere still leads to the copy of its passage, and a passage that very many documents share gives
   one match per occurrence, not one per pair.
3. *Chains*: the matches of two documents are chained where they come in the same order in both. A
   match adds its words to the score, and a gap costs by its length. A Fenwick tree over the places in
   the other document finds each match's best predecessor.
4. *Alignment*: along the diagonals of a chain the two texts are compared word by word, which gives
   how much of it is equal. Each stretch that is long and similar enough is a passage, whatever
   else its chain holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.groups import sorted_groups
from ticketlake.llm.words import mix, text_slices, windows
from ticketlake.session import ensure_checkpoint_dir

SEED = 5
RARITY = 6
FRAME = 24
LONG = 32
MARGIN = SEED + FRAME  # an exact passage reaches less than this beyond its outermost seeds
AROUND = 32  # words on each side of a seed that are compared by one bit each
LEAST_ALIKE = 22  # equal bits on one side; unrelated words give 16 on average
GAP_COST = 0.1
MARKS = 1 << 25  # bits of a map of the documents whose texts are aligned
CLOSE = MARGIN  # between two seeds of a chain that are no farther apart, the texts are alike
LONG_BASE = 0xD6E8FEB86659FD93  # odd
LEAST_RUN = 4  # equal words in a row that count as aligned
SEED_BITS = 40  # of a seed's hash that are shuffled; seeds that agree by chance differ in their surroundings
WORD_BYTES = 3  # of a word's hash that are shuffled to align texts


def _joined(values: np.ndarray, size: int, base: int) -> np.ndarray:
    """For each run of ``size`` values (a power of two), the number they spell in ``base``, modulo 2**64."""
    length = 1
    while length < size:
        values = values[: max(len(values) - length, 0)] * np.uint64(pow(base, length, 1 << 64)) + values[length:]
        length *= 2
    return values


def seeds_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of a text's seeds, and one bit of each of the ``AROUND`` words before and after them.

    Those of ``LONG`` words have no such bits (0), for they need no further proof.
    """
    runs = windows(words, SEED)
    if not len(runs):
        return np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    chosen = runs < np.uint64((1 << 64) // RARITY)
    at = np.flatnonzero(chosen)
    gaps = np.diff(np.concatenate([[-1], at, [len(runs)]]))
    for gap in np.flatnonzero(gaps > FRAME).tolist():
        start = int(at[gap - 1]) + 1 if gap else 0
        frames = np.lib.stride_tricks.sliding_window_view(runs[start : start + int(gaps[gap]) - 1], FRAME)
        chosen[start + frames.argmin(axis=1) + np.arange(len(frames))] = True
    if not chosen.any():
        chosen[runs.argmin()] = True
    at = np.flatnonzero(chosen)
    hashes = runs[at]

    bits = np.concatenate([np.zeros(AROUND, np.uint64), words >> np.uint64(63), np.zeros(AROUND, np.uint64)])
    sides = _joined(bits, AROUND, 2)
    around = sides[at] << np.uint64(AROUND) | sides[at + AROUND + SEED]

    # where words repeat over and over, so do the seeds; number them, for they would all match one place
    starts = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    number = (np.arange(len(at)) - np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))).astype(np.uint64)
    hashes = np.where(number > 0, mix(hashes + number), hashes)

    further = at[(runs[at] & np.uint64(1) == 0) & (number == 0) & (at + LONG <= len(words))]
    if len(further):
        at = np.concatenate([at, further])
        hashes = np.concatenate([hashes, mix(_joined(words, LONG, LONG_BASE)[further])])
        around = np.concatenate([around, np.zeros(len(further), np.uint64)])
    return at, hashes, around


def first_alike(seeds: np.ndarray, around: np.ndarray) -> np.ndarray:
    """For each row the first row of the same seed with surroundings like its own, which can be the row itself.

    Equal ``seeds`` stand together. Rows are compared with the first one of their seed, those unlike it with the first
    of these, and so on. Each step takes about one in 20 unrelated rows too, so even a frequent seed needs few steps.
    """
    origin = np.arange(len(seeds))
    same = seeds[1:] == seeds[:-1]
    left = np.flatnonzero(np.concatenate([[False], same]) | np.concatenate([same, [False]]))
    while len(left):
        new = np.concatenate([[True], seeds[left[1:]] != seeds[left[:-1]]])
        head = left[np.maximum.accumulate(np.where(new, np.arange(len(left)), 0))]
        differing = (around[left] ^ around[head]).view(np.uint64)
        before, after = differing >> np.uint64(AROUND), differing & np.uint64((1 << AROUND) - 1)
        alike = np.minimum(np.bitwise_count(before), np.bitwise_count(after)) <= AROUND - LEAST_ALIKE
        origin[left[alike]] = head[alike]
        left = left[~alike]
    return origin


def first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match seeds, sorted by ``seed``, ``doc_id`` and ``place``, with the first row of the same seed in like surroundings.

    Only the rows of the current seed that others can be matched with are kept from batch to batch.
    """
    kept = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks().to_batches()[0]
        seeds, around = (rows.column(c).to_numpy() for c in ("seed", "around"))
        origin = first_alike(seeds, around)
        matched = origin != np.arange(len(origin))
        kept = rows.take(pa.array(np.flatnonzero(~matched & (seeds == seeds[-1]))))
        at = np.flatnonzero(matched)
        ids, places = rows.column("doc_id"), rows.column("place")
        at = at[pc.not_equal(ids.take(pa.array(at)), ids.take(pa.array(origin[at]))).to_numpy(zero_copy_only=False)]
        here, there = pa.array(at), pa.array(origin[at])
        yield pa.RecordBatch.from_arrays(
            [ids.take(here), ids.take(there), places.take(here), places.take(there)], names=["doc_id", "first_doc_id", "here", "there"]
        )


def chains(here: np.ndarray, there: np.ndarray) -> list[np.ndarray]:
    """Best chains of matches, each as places in ``here`` and ``there`` (sorted by ``here``).

    Every match belongs to one chain at most; chains come in the order of their scores.
    """
    order = np.unique(there, return_inverse=True)[1] + 1
    size = int(order.max()) + 1 if len(order) else 1
    best = [(-np.inf, -1)] * size  # Fenwick tree of the best value up to a place in the other document
    score, parent, waiting = [0.0] * len(here), [-1] * len(here), []

    def enter(i: int) -> None:
        value, at = (score[i] + GAP_COST * (int(here[i]) + int(there[i])), i), int(order[i])
        while at < size:
            if value > best[at]:
                best[at] = value
            at += at & -at

    for i in range(len(here)):
        if waiting and here[waiting[0]] < here[i]:
            for j in waiting:
                enter(j)
            waiting = []
        found, at = (-np.inf, -1), int(order[i]) - 1
        while at > 0:
            found = max(found, best[at])
            at -= at & -at
        before = found[1]
        covered = min(SEED, int(here[i] - here[before]), int(there[i] - there[before])) if before >= 0 else SEED
        extended = found[0] - GAP_COST * (int(here[i]) + int(there[i])) + covered
        score[i], parent[i] = (extended, before) if before >= 0 and extended > SEED else (float(SEED), -1)
        waiting.append(i)

    used, out = [False] * len(here), []
    for i in np.argsort(-np.array(score), kind="stable").tolist():
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = parent[i]
        if chain:
            out.append(np.array(chain[::-1]))
    return out


def candidates(here: np.ndarray, there: np.ndarray, cuts: list[int], least_words: int) -> list[tuple]:
    """Where one text may have a passage in common with an earlier one.

    Its matches with each earlier text lie between two ``cuts``. Returns the row of a match with that text, start
    and end in both texts, and diagonals.

    A short chain, or a lone match, may lie anywhere in a passage, so ``least_words`` more are compared on both of
    its sides. One between close seeds of a long chain says nothing new.
    """
    places = np.unique(here)
    found, short, known = [], [], np.zeros(len(places), dtype=bool)
    for first, last in zip(cuts, cuts[1:], strict=False):
        if last - first == 1:
            short.append(np.array([first]))
            continue
        for some in chains(here[first:last], there[first:last]):
            some = some + first
            if here[some[-1]] + SEED - here[some[0]] < least_words:
                short.append(some)
                continue
            found.append((some, 0))
            at = np.searchsorted(places, here[some])
            close = np.diff(here[some]) <= CLOSE
            steps = np.zeros(len(places) + 1, dtype=np.int64)
            np.add.at(steps, at[:-1][close], 1)
            np.add.at(steps, at[1:][close] + 1, -1)
            known |= np.cumsum(steps[:-1]) > 0
    found += [(some, least_words) for some in short if not known[np.searchsorted(places, here[some])].all()]

    out = []
    for some, further in found:
        a, b = here[some], there[some]
        start, first_start = max(int(a[0]) - further - MARGIN, 0), max(int(b[0]) - further - MARGIN, 0)
        diagonals = np.unique((b - first_start) - (a - start))
        reach = SEED + further + MARGIN
        out.append((int(some[0]), start, int(a[-1]) + reach, first_start, int(b[-1]) + reach, diagonals))
    return out


def aligned_words(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """For each word of ``a`` in a run of ``LEAST_RUN`` equal words along a diagonal (place in ``b`` minus in ``a``), its
    place in ``b``; -1 for others."""
    out = np.full(len(a), -1)
    for d in diagonals.tolist():
        first, last = max(0, -d), min(len(a), len(b) - d)
        if last - first < LEAST_RUN:
            continue
        same = np.concatenate([[0], a[first:last] == b[first + d : last + d], [0]]).astype(np.int8)
        edges = np.flatnonzero(np.diff(same))
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start >= LEAST_RUN:
                out[first + start : first + end] = np.arange(first + start, first + end) + d
    return out


def packed_words(words: np.ndarray) -> bytes:
    """The lowest ``WORD_BYTES`` bytes of each word's hash."""
    return words.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :WORD_BYTES].tobytes()


def unpacked_words(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // WORD_BYTES, 4), dtype=np.uint8)
    out[:, :WORD_BYTES] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, WORD_BYTES)
    return out.view("<u4").ravel()


def similar_stretches(aligned: np.ndarray, least_words: int, similarity: float) -> list[tuple[int, int]]:
    """Stretches of ``least_words`` or more of which the share ``similarity`` is aligned, from an aligned word to another.

    Only stretches that cannot be extended count. Where they overlap, those that add no word are left out.
    """
    rise = np.concatenate([[0], np.cumsum(aligned - similarity)])
    starts = np.flatnonzero(aligned & ~np.concatenate([[False], aligned[:-1]]))
    # the farthest place up to which the share is reached, and the last aligned word before it
    highest = np.maximum.accumulate(rise[::-1])
    ends = len(aligned) - np.searchsorted(highest, rise[starts] - 1e-6)
    ends = np.maximum.accumulate(np.where(aligned, np.arange(1, len(aligned) + 1), 0))[ends - 1]

    out: list[tuple[int, int]] = []
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        if end - start < least_words or (out and end <= out[-1][1]):
            continue
        if len(out) > 1 and start <= out[-2][1]:
            out.pop()
        out.append((start, end))
    return out


def mark_of(id_col: str) -> Column:
    """The place of an id in a map of ``MARKS`` bits."""
    return F.pmod(F.xxhash64(id_col), F.lit(MARKS))


def marked_ids(ids: DataFrame) -> np.ndarray:
    """A map of ``MARKS`` bits, 8 to a byte, with those of each ``doc_id`` set."""
    bits = (
        ids.select(mark_of("doc_id").alias("mark")).groupBy(F.expr("mark div 8").alias("at"))
        .agg(F.expr("bit_or(shiftleft(1, cast(mark % 8 as int)))").alias("bits")).toArrow()
    )
    marked = np.zeros(MARKS // 8, dtype=np.uint8)
    marked[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return marked


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50, similarity: float = 0.8
) -> DataFrame:
    """Passages of ``least_words`` or more that an earlier document has too.

    Returns one row per passage: ``doc_id``, ``start_word`` and ``end_word`` (exclusive, counted from 0), ``n_words``,
    ``first_doc_id`` (a document with a smaller id that holds it), ``first_start_word``, and ``similarity``, the share
    of its words that are aligned. A-Z count as a-z. Documents without such a passage have no row, nor
    have null texts and documents without id. Rows that repeat an id count as one document, with one of their
    texts. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null and text is not null")
    kind = plain.schema["doc_id"].dataType.simpleString()

    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = part.words()
                found = [seeds_of(words.of(i)) for i in range(len(part))]
                many = [len(at) for at, _, _ in found]
                ids = batch.column("doc_id").take(pa.array(part.first_row + np.repeat(np.arange(len(part)), many)))
                places, hashes, around = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(places.astype(np.int32)), pa.array((hashes >> np.uint64(64 - SEED_BITS)).view(np.int64)), pa.array(around.view(np.int64))],
                    names=["doc_id", "place", "seed", "around"],
                )

    matches = (
        plain.mapInArrow(find_seeds, f"doc_id {kind}, place int, seed bigint, around bigint")
        .repartition("seed").sortWithinPartitions("seed", "doc_id", "place")
        .mapInArrow(first_occurrences, f"doc_id {kind}, first_doc_id {kind}, here int, there int")
        .select(F.xxhash64("doc_id").alias("text"), "*")
    )

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "text"):
            columns = [group[c].combine_chunks() for c in ("first_doc_id", "here", "there")]
            repeats = [pc.equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in columns]
            group = group.filter(pa.array(np.concatenate([[True], ~np.logical_and.reduce(repeats)])))
            first_ids = group["first_doc_id"].combine_chunks()
            cuts = np.flatnonzero(pc.not_equal(first_ids[1:], first_ids[:-1]).to_numpy(zero_copy_only=False)) + 1
            rows = candidates(group["here"].to_numpy(), group["there"].to_numpy(), [0, *cuts.tolist(), len(group)], least_words)
            if rows:
                pairs, *columns = zip(*rows, strict=True)
                ids = [group[c].take(pa.array(pairs)).combine_chunks() for c in ("doc_id", "first_doc_id")]
                yield pa.RecordBatch.from_arrays(
                    [*ids, *[pa.array(c, pa.int32()) for c in columns[:4]], pa.array(columns[4], pa.list_(pa.int32()))],
                    names=["doc_id", "first_doc_id", "start", "end", "first_start", "first_end", "diagonals"],
                )

    spans = (
        matches.repartition("text").sortWithinPartitions("text", "first_doc_id", "here", "there")
        .mapInArrow(chain, f"doc_id {kind}, first_doc_id {kind}, start int, end int, first_start int, first_end int, diagonals array<int>")
        .checkpoint()
    )

    # Texts without matches need not be shuffled, and the others only once. Where an id repeats, its texts are brought
    # together before, to keep one. Maps have a fixed size; when they fill up, more texts pass than needed, which the joins drop.
    needed = marked_ids(spans.select("doc_id").unionByName(spans.select(F.col("first_doc_id").alias("doc_id"))))
    repeated = marked_ids(docs.select(F.col(id_col).alias("doc_id")).groupBy("doc_id").count().where("count > 1 and doc_id is not null"))

    def packed_texts(marked: np.ndarray) -> DataFrame:
        marks = docs.sparkSession.sparkContext.broadcast(marked)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column("mark").to_numpy()
                batch = batch.filter(pa.array((marks.value[at >> 3] >> (at & 7)) & 1 == 1))
                for part in text_slices(batch.column("text")):
                    words = part.words()
                    short = [packed_words(words.of(i)) for i in range(len(part))]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(part.first_row, len(part)), pa.array(short, pa.binary())], names=["_id", "words"]
                    )

        return plain.select("doc_id", "text", mark_of("doc_id").alias("mark")).mapInArrow(pack, f"_id {kind}, words binary")

    packed = packed_texts(needed & ~repeated)
    if (needed & repeated).any():
        packed = packed.unionByName(packed_texts(needed & repeated).groupBy("_id").agg(F.min("words").alias("words")))
    cut = lambda start, end: F.expr(f"substring(words, {WORD_BYTES} * {start} + 1, {WORD_BYTES} * ({end} - {start}))")
    both = (
        spans.join(packed, F.col("doc_id") == F.col("_id")).withColumn("a", cut("start", "end")).drop("_id", "words")
        .join(packed, F.col("first_doc_id") == F.col("_id")).withColumn("b", cut("first_start", "first_end")).drop("_id", "words")
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, starts, sizes, shares, firsts = [], [], [], [], []
            for i in range(len(batch)):
                a, b = (unpacked_words(batch.column(c)[i].as_py()) for c in "ab")
                diagonals = batch.column("diagonals")[i].values.to_numpy()
                places = aligned_words(a, b, diagonals)
                for start, end in similar_stretches(places >= 0, least_words, similarity):
                    chosen.append(i)
                    starts.append(batch.column("start")[i].as_py() + start)
                    sizes.append(end - start)
                    shares.append(np.count_nonzero(places[start:end] >= 0) / (end - start))
                    firsts.append(batch.column("first_start")[i].as_py() + int(places[start]))
            rows = batch.take(pa.array(chosen, pa.int64()))
            starts, sizes = np.array(starts, dtype=np.int64), np.array(sizes, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(starts), pa.array(starts + sizes), pa.array(sizes), rows.column("first_doc_id"),
                 pa.array(firsts, pa.int64()), pa.array(shares, pa.float64())],
                names=["doc_id", "start_word", "end_word", "n_words", "first_doc_id", "first_start_word", "similarity"],
            )

    return both.mapInArrow(
        align,
        f"doc_id {kind}, start_word bigint, end_word bigint, n_words bigint, first_doc_id {kind}, first_start_word bigint, similarity double",
    )
