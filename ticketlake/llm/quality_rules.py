"""Quality rules: robust multivariate outliers among text statistics, per language and source.

Each text gives a vector of transformed statistics. For every group of documents with the same
language and source, the minimum-covariance-determinant estimate finds centre and covariance of the
most concentrated 75 % of its vectors, so that bad texts cannot hide by widening the spread. Texts
beyond a chi-square limit of Mahalanobis distance are rejected.

Estimates start from medians and quartile ranges and are refined by concentration steps: take the
closest 75 %, recompute their mean and covariance, repeat. Each step is one grouped quantile and one
grouped sum over all documents' vectors. Tasks turn each group's sums into its next estimate, so there
may be any number of groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.words import _BYTE_VALUES, IS_SPACE, TextSlice, mix, span_hashes, text_slices, windows
from ticketlake.session import ensure_checkpoint_dir

LEAST_ROWS = 200  # for an estimate of its own
BROADCAST_GROUPS = 20_000  # tables of more groups are joined by a shuffle
CONCENTRATION = 0.75
STEPS = 6
TAIL = 0.001  # share of normally distributed texts beyond the limit

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_signs"]

# Statistics and the least standard deviation assumed for each: where nearly all texts of a group
# have the same value, a slight difference says nothing.
STATISTICS = {
    "log(word_chars / n_words)": 0.15,
    "log1p(100 * n_symbols / n_words)": 0.5,
    "log1p(100 * n_dup_lines / n_words)": 0.3,
    "log1p(100 * n_repeat_words / n_words)": 0.5,
    "sqrt(n_capitals / word_chars)": 0.08,
    "sqrt(n_signs / word_chars)": 0.08,
}
DIMENSIONS = len(STATISTICS)  # even, which keeps the chi-square distribution simple

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
_CHARACTER = (np.arange(256) & 0xC0 != 0x80) & ~IS_SPACE
_SIGN = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F) & ~np.array([chr(i).isalnum() for i in range(256)])
_LINE_VALUES = np.where(np.arange(256) == ord("\n"), np.uint64(0), _BYTE_VALUES)


def text_counts(part: TextSlice) -> list[np.ndarray]:
    """``COUNTS`` of each text, over all of it."""
    n_texts, data, offsets = len(part), part.data, part.offsets
    words = part.words(fold_case=False)
    n_words = np.diff(words.bounds)

    def total(wanted: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(wanted[data], dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    def repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First place of each item of the same text and hash, and whether there are several."""
        _, first, code, count = np.unique(
            mix(hashes + owner.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True
        )
        return first[code], count[code] > 1

    # lines with a word that equal an earlier one
    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == ord("\n")) + 1]))
    starts = starts[starts < len(data)]
    line_hashes = span_hashes(_LINE_VALUES[data], starts)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.append(starts[1:], len(data))
    filled = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    owner, line_hashes = owner[filled], line_hashes[filled]
    first, _ = repeats(owner, line_hashes)
    dup_lines = np.bincount(owner[first != np.arange(len(first))], minlength=n_texts)

    # words inside runs of three that occur twice or more
    runs = windows(words.hashes, 3)
    owner = np.repeat(np.arange(n_texts), n_words)
    inside = np.flatnonzero(owner[: len(runs)] == owner[2:]) if len(runs) else np.zeros(0, int)
    _, several = repeats(owner[inside], runs[inside])
    covered = np.zeros(len(words.hashes), dtype=bool)
    for i in range(3):
        covered[inside[several] + i] = True
    repeat_words = np.bincount(owner[covered], minlength=n_texts)

    return [n_words, total(_CHARACTER), total(_SYMBOL), dup_lines, repeat_words, total(_CAPITAL), total(_SIGN)]


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            rows = batch.slice(part.first_row, len(part))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("lang"), rows.column("source"), *[pa.array(c, pa.int64()) for c in text_counts(part)]],
                names=["doc_id", "lang", "source", *COUNTS],
            )


def chi_square_below(x: float, dimensions: int) -> float:
    """Distribution function of chi-square with an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))


def chi_square_limit(beyond: float, dimensions: int) -> float:
    """The value that chi-square exceeds with probability ``beyond``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - chi_square_below(middle, dimensions) > beyond else (low, middle)
    return high


def _distance(center: str = "center", precision: str = "precision") -> Column:
    """Squared Mahalanobis distance of ``x`` from the group's centre."""
    away = [F.col("x")[i] - F.col(center)[i] for i in range(DIMENSIONS)]
    terms = [
        away[i] * away[j] * F.col(precision)[i * DIMENSIONS + j] * (1 if i == j else 2)
        for i in range(DIMENSIONS)
        for j in range(i, DIMENSIONS)
    ]
    return sum(terms[1:], terms[0])


_ESTIMATES = pa.schema(
    [("group", pa.string()), ("center", pa.list_(pa.float64())), ("precision", pa.list_(pa.float64())), ("moved", pa.float64())]
)
_ESTIMATE_TYPES = "group string, center array<double>, precision array<double>, moved double"


def _estimates(vectors: DataFrame, small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Centre and precision matrix (inverse covariance, scaled to distances' median) by group.

    ``small`` marks a table with a row per group for its join.
    """
    floor = np.diag(np.array(list(STATISTICS.values())) ** 2)
    # the covariance of the closest part of a normal distribution is too small by this factor
    limit = chi_square_limit(1 - CONCENTRATION, DIMENSIONS)
    shrunk = chi_square_below(limit, DIMENSIONS + 2) / CONCENTRATION
    pairs = [(i, j) for i in range(DIMENSIONS) for j in range(i, DIMENSIONS)]

    def estimate(row: dict, center: np.ndarray, spread: np.ndarray, moved: float) -> dict:
        return {"group": row["group"], "center": center, "precision": np.linalg.inv(spread + floor).ravel(), "moved": moved}

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                q = np.array([row[f"q{i}"] for i in range(DIMENSIONS)])
                rows.append(estimate(row, q[:, 1], np.diag(((q[:, 2] - q[:, 0]) / 1.349) ** 2), math.inf))
            yield pa.RecordBatch.from_pylist(rows, schema=_ESTIMATES)

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                center = np.array([row[f"s{i}"] for i in range(DIMENSIONS)]) / row["n"]
                spread = np.zeros((DIMENSIONS, DIMENSIONS))
                for i, j in pairs:
                    spread[i, j] = spread[j, i] = row[f"s{i}_{j}"] / row["n"] - center[i] * center[j]
                rows.append(estimate(row, center, spread / shrunk, float(np.abs(center - row["before"]).max())))
            yield pa.RecordBatch.from_pylist(rows, schema=_ESTIMATES)

    quartiles = vectors.groupBy("group").agg(
        *[F.percentile_approx(F.col("x")[i], F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000)).alias(f"q{i}") for i in range(DIMENSIONS)]
    )
    found = quartiles.mapInArrow(begin, _ESTIMATE_TYPES).checkpoint()
    for _ in range(STEPS):
        distances = vectors.join(small(found), "group").withColumn("d", _distance())
        limits = distances.groupBy("group").agg(F.percentile_approx("d", F.lit(CONCENTRATION), F.lit(1000)).alias("limit"))
        sums = (
            distances.join(small(limits), "group")
            .where("d <= limit")
            .groupBy("group")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.any_value("center").alias("before"),
                *[F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(DIMENSIONS)],
                *[F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"s{i}_{j}") for i, j in pairs],
            )
        )
        found = sums.mapInArrow(refine, _ESTIMATE_TYPES).checkpoint()
        if (found.agg(F.max("moved")).first()[0] or 0) < 1e-3:
            break
    return found.drop("moved")


def quality_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Word and repetition counts of every whole text, and whether it is kept.

    ``base_failed`` marks texts of fewer than 50 words or with more than half their words in repeated
    runs of three; they are rejected. The others are kept unless their distance from their group's
    centre is beyond the limit. A language and source with too few texts is judged with all such
    texts of its language, or else with all that are left; so are null languages and sources. A null
    text has no words. Every input row gets a row; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = {"doc_id": id_col, "text": text_col, "lang": lang_col, "source": source_col}
    plain = docs.select(*[F.col(c).alias(name) for name, c in names.items()]).withColumn("text", F.coalesce("text", F.lit("")))
    id_type = plain.schema["doc_id"].dataType.simpleString()
    counts = plain.select("doc_id", "text", F.col("lang").cast("string"), F.col("source").cast("string")).mapInArrow(
        _count_texts, f"doc_id {id_type}, lang string, source string, " + ", ".join(f"{c} bigint" for c in COUNTS)
    )
    counts = counts.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")).checkpoint()

    # the group of each language and source
    good = counts.where("not base_failed")
    sizes = good.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "own", (F.col("n") >= LEAST_ROWS) & F.col("lang").isNotNull() & F.col("source").isNotNull()
    )
    langs = sizes.where("not own and lang is not null").groupBy(F.col("lang").alias("_lang")).agg(F.sum("n").alias("left"))
    group = F.when(F.col("own"), F.array("lang", "source")).when(F.col("left") >= LEAST_ROWS, F.array("lang")).otherwise(F.array().cast("array<string>"))
    groups = (
        sizes.join(langs, F.col("lang") == F.col("_lang"), "left")
        .select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.to_json(group).alias("group"))
        .checkpoint()
    )
    small = F.broadcast if groups.count() <= BROADCAST_GROUPS else lambda table: table

    vectors = good.join(small(groups), F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))).select(
        *["doc_id", *COUNTS, "base_failed", "group"],
        F.array(*[F.expr(s).cast("double") for s in STATISTICS]).alias("x"),
    )
    judged = vectors.join(small(_estimates(vectors.select("group", "x"), small)), "group").withColumn("distance", F.sqrt(_distance()))
    limit = math.sqrt(chi_square_limit(TAIL, DIMENSIONS))
    columns = ["doc_id", *COUNTS[:5], "base_failed"]
    return judged.select(*columns, (F.col("distance") <= limit).alias("kept"), "distance").unionByName(
        counts.where("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    )
