"""Language identification with a small convolutional network over bytes, trained in numpy.

A text is cut into windows of ``WINDOW`` bytes. Filters two and four bytes wide slide over a window;
each filter's greatest response is kept, and a softmax layer turns the responses into probabilities.
A text's language is the one with the highest mean probability over all its windows, weighted by
their length.

Bytes are read as ``CODES`` codes: letters without case, space, digits, other signs, and the bytes of
longer UTF-8 characters. A filter's weights for two adjacent codes are added up beforehand, so that
applying it takes one table lookup per pair of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlake.llm.words import IS_SPACE, LOWER, TextSlice, text_slices

WINDOW = 512
FILTERS = 32
CODES = 96
UNKNOWN = "und"
TRAINING_TEXTS = 625  # of each language
WINDOWS_PER_TEXT = 2

_bytes = np.arange(256)
BYTE_CODES = np.select(
    [IS_SPACE, (LOWER >= 97) & (LOWER <= 122), (_bytes >= 48) & (_bytes <= 57), _bytes < 128, _bytes < 192],
    [0, LOWER - 96, 27, 28, 32 + (_bytes & 63) // 2],
    default=64 + (_bytes & 31),
).astype(np.int32)
_LETTER = (LOWER >= 97) & (LOWER <= 122)


def text_windows(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of every window of the slice's texts."""
    sizes = np.diff(part.offsets)
    per_text = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(part)), per_text)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = part.offsets[owner] + place * WINDOW
    return starts, np.minimum(WINDOW, part.offsets[owner + 1] - starts), owner


def window_codes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Codes of windows, filled up with spaces."""
    places = starts[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < sizes[:, None]
    return np.where(inside, BYTE_CODES[data[np.minimum(places, len(data) - 1)]], 0)


@dataclass
class ByteNetwork:
    """Weights: ``narrow`` and ``wide`` by place in the filter, code and filter; ``out`` and ``bias``."""

    languages: list[str]
    narrow: np.ndarray
    wide: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def pair_tables(self) -> list[np.ndarray]:
        """Summed weights of the filters' places 0+1 (narrow), 0+1 and 2+3 (wide) for each pair of codes."""
        join = lambda a, b: (a[:, None] + b[None]).reshape(CODES * CODES, FILTERS).astype(np.float32)
        return [join(*self.narrow), join(*self.wide[:2]), join(*self.wide[2:])]

    def pooled(self, codes: np.ndarray, tables: list[np.ndarray], places: bool = False):
        """Greatest response of each filter to each window, and with ``places`` where it was."""
        pairs = codes[:, :-1] * CODES + codes[:, 1:]
        narrow = tables[0].take(pairs, axis=0)
        wide = tables[1].take(pairs[:, :-2], axis=0)
        wide += tables[2].take(pairs[:, 2:], axis=0)
        if not places:
            return np.concatenate([narrow.max(axis=1), wide.max(axis=1)], axis=1)
        at = narrow.argmax(axis=1), wide.argmax(axis=1)
        top = [np.take_along_axis(x, i[:, None], axis=1)[:, 0] for x, i in zip((narrow, wide), at, strict=True)]
        return np.concatenate(top, axis=1), *at

    def probabilities(self, top: np.ndarray) -> np.ndarray:
        scores = np.maximum(top, 0) @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def train(codes: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, seed: int = 3) -> ByteNetwork:
    """Fit the network to windows and the places of their languages in ``languages``, with Adam."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        languages,
        rng.normal(0, 0.5, (2, CODES, FILTERS)),
        rng.normal(0, 0.35, (4, CODES, FILTERS)),
        rng.normal(0, 0.1, (2 * FILTERS, len(languages))),
        np.zeros(len(languages)),
    )
    weights = [net.narrow, net.wide, net.out, net.bias]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    filters = np.arange(FILTERS)
    for _ in range(epochs):
        order = rng.permutation(len(codes))
        for first in range(0, len(order), 64):
            rows = order[first : first + 64]
            x = codes[rows]
            top, narrow_at, wide_at = net.pooled(x, net.pair_tables(), places=True)
            wrong = net.probabilities(top)
            wrong[np.arange(len(rows)), labels[rows]] -= 1
            wrong /= len(rows)
            back = (wrong @ net.out.T) * (top > 0)
            slopes = [np.zeros_like(net.narrow), np.zeros_like(net.wide), np.maximum(top, 0).T @ wrong, wrong.sum(axis=0)]
            each = np.arange(len(rows))[:, None]
            for slope, at, part in ((slopes[0], narrow_at, back[:, :FILTERS]), (slopes[1], wide_at, back[:, FILTERS:])):
                for place in range(len(slope)):
                    np.add.at(slope[place], (x[each, at + place], filters[None]), part)
            step += 1
            for w, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts: int = TRAINING_TEXTS) -> ByteNetwork | None:
    """Train on a sample of about ``texts`` labelled texts of each language, or all where there are fewer.

    Of each, up to ``WINDOWS_PER_TEXT`` windows from anywhere in the text are used. Every language
    is learned, however rare. Null texts and languages teach nothing. Without any, there is no network.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        "text is not null and lang is not null and length(text) > 0"
    )
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    # the hash is compared in full, so that a share of a very large language is exact too
    limits = [(k, int(min(1.0, texts / n) * (2**63 - 1024))) for k, n in sizes.items()]
    shares = F.broadcast(labelled.sparkSession.createDataFrame(limits, "lang string, below long"))
    chosen = (F.xxhash64("text", F.lit(1)).bitwiseAND(F.lit(2**63 - 1)) < F.col("below")) | (F.col("below") >= 2**63 - 2048)
    sample = rows.join(shares, "lang").where(chosen).select("text", "lang")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                starts, lengths, owner = text_windows(part)
                first = np.searchsorted(owner, np.arange(len(part)))
                many = np.bincount(owner, minlength=len(part))
                # evenly spaced over the text
                chosen = np.unique(np.concatenate([first + many * i // WINDOWS_PER_TEXT for i in range(WINDOWS_PER_TEXT)]))
                raw = [part.data[starts[i] : starts[i] + lengths[i]].tobytes() for i in chosen]
                langs = batch.column("lang").take(pa.array(part.first_row + owner[chosen]))
                yield pa.RecordBatch.from_arrays([langs, pa.array(raw, pa.binary())], names=["lang", "window"])

    cuts = sample.mapInArrow(cut, "lang string, window binary").toArrow().sort_by([("lang", "ascending"), ("window", "ascending")])
    raw = [bytes(w) for w in cuts["window"].to_pylist()]
    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
    lengths = np.array([len(w) for w in raw])
    languages = sorted(sizes)
    labels = np.array([languages.index(x) for x in cuts["lang"].to_pylist()])
    return train(window_codes(data, np.cumsum(lengths) - lengths, lengths), labels, languages)


def identify_languages(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every whole text, after the columns ``keep`` of ``docs``.

    A null text, a text without any letter, and any text without a network get ``und`` and 0. Every
    input row gets a row. Columns of ``keep`` with the names of the two new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    keep = [c for c in keep if c not in ("lang_pred", "score")]
    rows = docs.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        names = np.array([*(net.languages if net else ()), UNKNOWN], dtype=object)
        tables = net.pair_tables() if net else None
        for batch in batches:
            for part in text_slices(batch.column("_text")):
                kept = batch.slice(part.first_row, len(part)).select(keep)
                sums = np.zeros((len(part), len(names)))
                if net and len(part.data):
                    starts, lengths, owner = text_windows(part)
                    for i in range(0, len(starts), 32):
                        some = slice(i, i + 32)
                        codes = window_codes(part.data, starts[some], lengths[some])
                        found = net.probabilities(net.pooled(codes, tables)) * lengths[some, None]
                        np.add.at(sums[:, :-1], owner[some], found)
                letters = np.concatenate([[0], np.cumsum(_LETTER[part.data])])[part.offsets]
                has_letter = np.diff(letters) > 0
                for i in np.flatnonzero(~has_letter & (np.diff(part.offsets) > 0)):
                    text = part.data[part.offsets[i] : part.offsets[i + 1]].tobytes().decode("utf-8", "replace")
                    has_letter[i] = any(map(str.isalpha, text))
                best = np.where(has_letter & (net is not None), sums.argmax(axis=1), len(names) - 1)
                score = sums.max(axis=1) / np.maximum(np.diff(part.offsets), 1)
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(names[best], pa.string()), pa.array(np.where(best < len(names) - 1, np.minimum(score, 1), 0.0))],
                    names=[*keep, "lang_pred", "score"],
                )

    schema = StructType([docs.schema[c] for c in keep]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(judge, schema)
