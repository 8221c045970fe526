"""Language-model scores from a log-frequency Bloom filter of word and word-pair counts.

Counting: each task reduces its texts to distinct words and pairs, packed by hash into ``part``s. Parts
are shuffled and merged, so that every count covers all training texts.

Model: a count is kept as its whole base-2 logarithm ``q``, by entering the n-gram into a Bloom filter
together with each of the levels 0 to ``q``. Probing level after level until one is missing gives the
count back. All n-grams are kept. A filter of at most ``FILTER_BYTES`` goes to all workers; where a corpus
has more n-grams than fit, each of several filters holds a range of the hashes. Texts pass all filters in
turn and collect the levels of their tokens.

Plain unigram scores need exact counts of all words. The most frequent ones (``DICTIONARY`` at most)
go to all workers. Words that are not among them are joined with their counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.groups import sorted_groups
from ticketlake.llm.words import _BASE, TextSlice, mix, text_slices
from ticketlake.session import ensure_checkpoint_dir

DICTIONARY = 300_000
FILTER_BYTES = 64 << 20
BITS_PER_ENTRY = 10
PROBES = 4
FILTERS_AT_ONCE = 3  # that a worker holds, each in a process of its own
NGRAMS_HELD = 1_500_000  # that a task counts before it passes them on
PAIR_WEIGHT = 0.15
PRIOR = 4  # a word seen so often has half of that weight for its pairs

END = np.uint64(0xE0F00000000000E1)
WORD, PAIR = 0, 1
_SEEDS = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 62, size=PROBES, dtype=np.uint64)


def tokens(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts with an end after each, the pair each forms with the token before, and texts."""
    words = part.words()
    found = np.insert(words.hashes, words.bounds[1:], END)
    before = np.concatenate([[END], found[:-1]])
    sizes = np.diff(words.bounds) + 1
    return found, mix(before * _BASE + found), np.repeat(np.arange(len(part)), sizes)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1] - 1


def _value(levels: np.ndarray) -> np.ndarray:
    """The count that a level stands for on average."""
    return np.where(levels > 0, 1.45 * 2.0**levels, 1.0)


# Distinct n-grams of a part, in order, with their counts.
_COLUMNS = {WORD: ("words", "word_counts"), PAIR: ("pairs", "pair_counts")}
_PACKED = "part int, words binary, word_counts binary, pairs binary, pair_counts binary"


def _pack(part: int, ngrams: list[tuple[np.ndarray, np.ndarray]]) -> dict:
    row = {"part": part}
    for (keys, counts), columns in zip(ngrams, _COLUMNS.values(), strict=True):
        # neighbouring keys differ little, so the steps between them take fewer bytes
        row |= dict(zip(columns, (keys[:1].tobytes() + _pack_numbers(np.diff(keys)), _pack_numbers(counts)), strict=True))
    return row


def _unpack(row: dict, kind: int) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (row[c] for c in _COLUMNS[kind])
    counts = _unpack_numbers(counts).view(np.int64)
    first = np.frombuffer(keys[: 8 * min(len(counts), 1)], dtype=np.uint64)
    return np.cumsum(np.concatenate([first, _unpack_numbers(keys[len(first) * 8 :])]), dtype=np.uint64), counts


def _pack_numbers(values: np.ndarray) -> bytes:
    """All values with as many bytes as the largest one needs, after a byte that tells how many those are."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack_numbers(packed: bytes) -> np.ndarray:
    cut = np.frombuffer(packed, np.uint8, offset=1).reshape(-1, packed[0])
    whole = np.zeros((len(cut), 8), np.uint8)
    whole[:, : packed[0]] = cut
    return whole.view("<u8")[:, 0]


def _rows(rows: list[dict]) -> pa.RecordBatch:
    types = [pa.int32()] + 4 * [pa.binary()]
    names = ["part", *(c for columns in _COLUMNS.values() for c in columns)]
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in zip(names, types, strict=True)], names=names)


def count_ngrams(texts: DataFrame, parts: int) -> DataFrame:
    """Counts of all words and pairs: one row for each part that has any."""

    def reduced(found: dict[int, list]) -> list[tuple[np.ndarray, np.ndarray]]:
        return [_merged(*map(list, zip(*found[kind], strict=True))) for kind in (WORD, PAIR)]

    def split(found: dict[int, list]) -> pa.RecordBatch:
        # the upper bits choose the part, so each part is a run of the sorted keys
        cuts = [(keys, counts, np.searchsorted(_part(keys, parts), np.arange(parts + 1))) for keys, counts in reduced(found)]
        return _rows([_pack(p, [(keys[c[p] : c[p + 1]], n[c[p] : c[p + 1]]) for keys, n, c in cuts]) for p in range(parts) if any(c[p + 1] > c[p] for *_, c in cuts)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = {WORD: [], PAIR: []}, 0
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words, pairs, _ = tokens(part)
                for kind, ngrams in ((WORD, words), (PAIR, pairs)):
                    found[kind].append(np.unique(ngrams, return_counts=True))
                    held += len(found[kind][-1][0])
                if held > NGRAMS_HELD:
                    found = {kind: [ngrams] for kind, ngrams in enumerate(reduced(found))}
                    held = sum(len(some[0][0]) for some in found.values())
                    if held > NGRAMS_HELD // 2:
                        yield split(found)
                        found, held = {WORD: [], PAIR: []}, 0
        if held:
            yield split(found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "part"):
            rows = group.to_pylist()
            yield _rows([_pack(rows[0]["part"], reduced({kind: [_unpack(r, kind) for r in rows] for kind in (WORD, PAIR)}))])

    return texts.mapInArrow(count, _PACKED).repartition("part").sortWithinPartitions("part").mapInArrow(merge, _PACKED)


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


@dataclass
class FrequencyFilter:
    """A Bloom filter of (n-gram, level) for the parts from ``start`` on. Each part has ``block`` bits of its own."""

    bits: np.ndarray  # uint8
    parts: int  # of all filters
    block: int
    start: int = 0

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Highest level up to which every one is present; -1 for none, and for keys of other filters."""
        found = np.full(len(keys), -1)
        part, level = _part(keys, self.parts).astype(np.int64) - self.start, 0
        left = np.flatnonzero((part >= 0) & (part < 8 * len(self.bits) // self.block))
        first = part.astype(np.uint64) * np.uint64(self.block)
        while len(left) and level < 63:
            for seed in _SEEDS:
                at = first[left] + _places(keys[left], seed, level, self.block)
                left = left[(self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                if not len(left):
                    break
            found[left] = level
            level += 1
        return found

    def token_levels(self, words: np.ndarray, pairs: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
        """Levels of each token's word and pair plus 1, with those that ``rows`` have from other filters."""
        distinct, place = np.unique(words, return_inverse=True)
        found = np.stack([self.levels(distinct)[place], self.levels(pairs)], axis=1).astype(np.int8) + np.int8(1)
        if "levels" in rows.schema.names:
            found += np.frombuffer(b"".join(rows.column("levels").to_pylist()), dtype=np.int8).reshape(-1, 2)
        return found


def _places(keys: np.ndarray, seed: np.uint64, level: int, block: int) -> np.ndarray:
    """One of the bits of each entry within its block."""
    return mix(keys ^ (seed + np.uint64(level))) % np.uint64(block)


@dataclass
class WordModel:
    """All that a worker needs to score texts, besides the other filters' levels."""

    filter: FrequencyFilter  # the last one
    all_tokens: int
    all_words: int
    known_mass: float  # probability of all known words, divided by the sum of their values
    unseen: float  # probability of a word that is not known
    words: np.ndarray  # most frequent words, sorted
    counts: np.ndarray

    def log_probabilities(self, levels: np.ndarray, counts: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after the one before it, whose place ``before`` gives.

        ``levels`` are those of ``token_levels``; ``counts`` has the exact counts of listed words, else 0. Pairs count
        with the least that their level stands for, the word before with the most. So the probabilities of all words
        after any word add up to 1 at most, apart from pairs that the filter only seems to have.
        """
        word_levels, pair_levels = levels.T.astype(np.int64) - 1
        single = np.where(word_levels >= 0, _value(word_levels) * self.known_mass, self.unseen)
        context = np.where(counts > 0, counts, 2.0 ** (word_levels + 1) - 1)[before]
        weight = PAIR_WEIGHT / (context + PRIOR)
        pair = np.where(pair_levels >= 0, np.minimum(2.0**pair_levels, context), 0)
        return np.log10(weight * pair + (1 - weight * context) * single)


def learn_words(texts: DataFrame) -> tuple[WordModel | None, Iterator[FrequencyFilter], DataFrame]:
    """The model of all texts in column ``text``, the filters besides its own, and the packed counts it is made from."""
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = count_ngrams(texts, parts).checkpoint()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                for kind in (WORD, PAIR):
                    n = _unpack(row, kind)[1]
                    level = _levels(n)
                    types, total = np.bincount(level), np.bincount(level, weights=n)
                    rows += [(kind, i, int(types[i]), int(total[i])) for i in np.flatnonzero(types).tolist()]
            columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["kind", "level", "types", "tokens"])

    sums = (
        counts.mapInArrow(summarise, "kind bigint, level bigint, types bigint, tokens bigint")
        .groupBy("kind", "level").agg(F.sum("types").alias("types"), F.sum("tokens").alias("tokens")).collect()
    )
    words = {r["level"]: (r["types"], r["tokens"]) for r in sums if r["kind"] == WORD}
    if not words:
        return None, iter(()), counts
    n_tokens, n_words = sum(t for _, t in words.values()), sum(n for n, _ in words.values())

    listed = next(i for i in range(64) if sum(n for level, (n, _) in words.items() if level >= i) <= DICTIONARY)
    # each part's n-grams are divided further where they would take more than an eighth of a filter
    n_bits = BITS_PER_ENTRY * sum(r["types"] * (r["level"] + 1) for r in sums)
    pieces = -(-n_bits // (parts * FILTER_BYTES))
    block = -(-max(n_bits, 64 * parts * pieces) // (parts * pieces) // 64) * 64 + 64
    at_once = max(8 * FILTER_BYTES // block, 1)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            first = row["part"] * pieces
            ngrams = [(keys, _levels(n), _part(keys, parts * pieces)) for keys, n in (_unpack(row, kind) for kind in (WORD, PAIR))]
            for piece in range(first, first + pieces):
                present = np.zeros(block, dtype=bool)
                for keys, top, owner in ngrams:
                    keys, top = keys[owner == piece], top[owner == piece]
                    for level in range(int(top.max()) + 1 if len(top) else 0):
                        for seed in _SEEDS:
                            present[_places(keys[top >= level], seed, level, block)] = True
                yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "bits": [np.packbits(present, bitorder="little").tobytes()]})

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, n = _unpack(row, WORD)
                often = _levels(n) >= listed
                yield pa.RecordBatch.from_pydict({"word": keys[often].view(np.int64), "count": n[often]})

    filled = counts.mapInArrow(enter, "piece int, bits binary")
    starts = range(0, parts * pieces, at_once)
    if len(starts) > 1:
        filled = filled.checkpoint()

    def one_filter(start: int) -> FrequencyFilter:
        bits = np.zeros(min(at_once, parts * pieces - start) * block // 8, dtype=np.uint8)
        some = filled.where((F.col("piece") >= start) & (F.col("piece") < start + at_once)).toArrow()
        for piece, part_bits in zip(some["piece"].to_pylist(), some["bits"], strict=True):
            at = (piece - start) * block // 8
            bits[at : at + block // 8] = np.frombuffer(part_bits.as_buffer(), dtype=np.uint8)
        return FrequencyFilter(bits, parts * pieces, block, start)

    word_rows = counts.select("words", "word_counts")
    top = word_rows.mapInArrow(frequent, "word bigint, count bigint").toArrow()
    keys, n = _merged([top["word"].to_numpy().view(np.uint64)], [top["count"].to_numpy()])

    # Good and Turing: unseen words are as likely as all words seen once
    once = words.get(0, (0, 0))[0]
    missing = min(max(once / (n_tokens + once), 1 / (n_tokens + 1)), 0.999)
    values = sum(float(_value(np.array(level))) * n_ for level, (n_, _) in words.items())
    model = WordModel(one_filter(starts[-1]), n_tokens, n_words, (1 - missing) / max(values, 1), missing, keys, n)
    return model, map(one_filter, starts[:-1]), counts


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text of ``docs`` with counts of all texts of ``training``.

    A token is a word (A-Z lower-cased) or the end of a text. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (log10 probability with plain add-one word
    counts) and ``score`` (the model's). A null text counts as empty. Every input row gets a row;
    other columns are ignored. Without training texts every token is equally unknown.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    model, filters, counts = learn_words(training.select(text))
    rows = docs.select(F.col(id_col).alias("doc_id"), text)
    if model is None:
        model = WordModel(FrequencyFilter(np.zeros(8, np.uint8), 1, 64), 0, 0, 1.0, 1.0, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def probe(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def collect_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch.column("text")):
                    same = batch.slice(part.first_row, len(part))
                    words, pairs, owner = tokens(part)
                    levels = shared.value.token_levels(words, pairs, same)
                    cuts = np.searchsorted(owner, np.arange(len(part) + 1))
                    packed = [levels[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
                    yield pa.RecordBatch.from_arrays(
                        [same.column("doc_id"), same.column("text"), pa.array(packed, pa.binary())], names=["doc_id", "text", "levels"]
                    )

        return collect_levels

    for number, some in enumerate(filters, 1):
        rows = rows.mapInArrow(probe(docs.sparkSession.sparkContext.broadcast(some)), f"doc_id {id_type}, text string, levels binary")
        if number % FILTERS_AT_ONCE == 0:
            rows = rows.checkpoint()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words, pairs, owner = tokens(part)
                levels = known.filter.token_levels(words, pairs, batch.slice(part.first_row, len(part)))
                total = lambda x, owner=owner, n=len(part): np.bincount(owner, weights=x, minlength=n)
                # the token before a text's first is the end of another
                before = np.maximum(np.arange(len(words)) - 1, 0)
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                before[first] = np.flatnonzero(words == END)[0]
                place = np.minimum(np.searchsorted(known.words, words), max(len(known.words) - 1, 0))
                listed = known.words[place] == words if len(known.words) else np.zeros(len(words), bool)
                exact = np.where(listed, known.counts[place], 0) if len(known.words) else np.zeros(len(words))
                others, other_owner = words[~listed].view(np.int64), owner[~listed]
                cuts = np.searchsorted(other_owner, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first_row, len(part)),
                        pa.array(np.bincount(owner, minlength=len(part)), pa.int64()),
                        pa.array(total(listed).astype(np.int64)),
                        pa.array(total(np.log10(exact + 1.0))),
                        pa.array(total(known.log_probabilities(levels, exact, before))),
                        pa.ListArray.from_arrays(pa.array(cuts), pa.array(others)),
                    ],
                    names=["doc_id", "n_tokens", "n_listed", "gain", "score", "others"],
                )

    scored = rows.mapInArrow(
        score, f"doc_id {id_type}, n_tokens bigint, n_listed bigint, gain double, score double, others array<bigint>"
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint()

    least = int(model.counts.min()) if len(model.counts) else 1

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, n = _unpack(row, WORD)
                some = n < least
                yield pa.RecordBatch.from_pydict({"word": keys[some].view(np.int64), "count": n[some]})

    rest = (
        scored.select("row", F.explode("others").alias("other"))
        .join(counts.select("words", "word_counts").mapInArrow(rare, "word bigint, count bigint"), F.col("other") == F.col("word"))
        .groupBy(F.col("row").alias("_row"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.log10(F.col("count") + 1.0)).alias("more"))
    )
    size = F.lit(float(np.log10(model.all_tokens + model.all_words + 1)))
    return scored.join(rest, F.col("row") == F.col("_row"), "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_listed") + F.coalesce("n", F.lit(0))).alias("n_known"),
        F.lit(model.all_tokens).cast("bigint").alias("train_tokens"),
        (F.col("gain") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * size).alias("base_score"),
        "score",
    )
