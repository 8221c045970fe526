"""Quality classifier: support vectors over naive-Bayes-scaled n-gram indicators.

Which runs of three bytes a text contains is a sparse 0/1 vector. Sixteen more indicators say how its
words repeat: for each run of five words, which of them equal the word before. Each indicator is scaled by the
log-ratio of its smoothed frequencies in good and bad texts, and the vector to length 1. A linear
hinge-loss model is fitted by dual coordinate descent, and a logistic curve on texts it has not seen
turns its margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.words import TextSlice, text_slices

HASH_BITS = 17
TRAINING_TEXTS = 5000  # at most, half of each label


SIZE = (1 << HASH_BITS) + 16


def indicators(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Indicators that are 1 for a text, given as its bytes and its words' hashes; sorted."""
    present = np.zeros(SIZE, dtype=bool)
    if len(data) >= 3:
        wide = data.astype(np.uint32)
        runs = wide[:-2] | (wide[1:-1] << np.uint32(8)) | (wide[2:] << np.uint32(16))
        present[(runs * np.uint32(2654435769)) >> np.uint32(32 - HASH_BITS)] = True
    same = words[1:] == words[:-1]
    if len(same) >= 4:
        present[(1 << HASH_BITS) + same[:-3] + 2 * same[1:-2] + 4 * same[2:-1] + 8 * same[3:]] = True
    return np.flatnonzero(present)


def _each(part: TextSlice) -> Iterator[np.ndarray]:
    words = part.words()
    for i in range(len(part)):
        yield indicators(part.data[part.offsets[i] : part.offsets[i + 1]], words.of(i))


@dataclass
class QualityModel:
    """``weights`` already hold the log-count ratios; ``ratios`` only scale a text to length 1."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / max(np.sqrt((self.ratios[found] ** 2).sum()), 1e-12))

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.shift, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log-ratio of each indicator's smoothed share among good and bad texts."""
    counts = np.ones((2, SIZE))
    for row, label in zip(rows, good, strict=True):
        counts[int(label), row] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_support_vectors(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, cost: float = 1.0, passes: int = 12) -> np.ndarray:
    """Weights of the linear hinge-loss model, one dual variable at a time (rows have length 1)."""
    rng = np.random.default_rng(11)
    weights, dual = np.zeros(SIZE), np.zeros(len(rows))
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - slope, 0.0), cost)
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * signs[i] * values[i]
                dual[i] = new
    return weights


def fit(rows: list[np.ndarray], good: np.ndarray, good_share: float) -> QualityModel:
    """Fit on four fifths of the texts, and the curve on the rest, weighted to ``good_share``."""
    held = np.arange(len(rows)) % 5 == 4
    if len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        held = np.zeros(len(rows), dtype=bool)
    some = [r for r, h in zip(rows, held, strict=True) if not h]
    ratios = log_count_ratios(some, good[~held])
    scaled = [ratios[r] / max(np.linalg.norm(ratios[r]), 1e-12) for r in some]
    weights = fit_support_vectors(some, scaled, np.where(good[~held], 1.0, -1.0)) * ratios
    model = QualityModel(ratios, weights, 1.0, 0.0)

    test = held if held.any() else ~held
    margins = np.array([model.margin(r) for r, t in zip(rows, test, strict=True) if t])
    label = good[test].astype(float)
    weight = np.where(label == 1, good_share / max(label.mean(), 1e-9), (1 - good_share) / max(1 - label.mean(), 1e-9))
    x, at = np.stack([margins, np.ones_like(margins)], axis=1), np.array([1.0, 0.0])
    for _ in range(50):  # Newton's method, with a slight pull towards 0
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (weight * (p - label)) + 1e-2 * at
        at -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope).clip(-5, 5)
    return QualityModel(ratios, weights, float(at[0]), float(at[1]))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", texts: int = TRAINING_TEXTS) -> QualityModel | None:
    """Train on at most ``texts`` labelled documents, half of each label, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with nulls teach nothing. Without
    texts of both labels there is no model.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("quality")).where("_id is not null and quality in (0, 1)")
    share = known.agg(F.avg("quality")).first()[0]
    if share is None or share in (0, 1):
        return None
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("_id"), "_id").limit(texts // 2) for q in (0, 1)]
    sample = docs.select(F.col(id_col).alias("_doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(
        F.broadcast(chosen[0].unionByName(chosen[1])), F.col("_doc") == F.col("_id")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                found = [x.astype(np.int32) for x in _each(part)]
                rows = batch.slice(part.first_row, len(part))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("order"), rows.column("quality"), pa.array(found, pa.list_(pa.int32()))], names=["order", "quality", "found"]
                )

    rows = sample.select(F.xxhash64("_doc", "text").alias("order"), "quality", "text").mapInArrow(
        extract, "order bigint, quality int, found array<int>"
    ).toArrow().sort_by("order")
    if not len(rows):
        return None
    found = rows["found"].combine_chunks()
    offsets, values = found.offsets.to_numpy(), found.values.to_numpy()
    good = rows["quality"].to_numpy() == 1
    if good.all() or not good.any():
        return None
    return fit([values[a:b] for a, b in zip(offsets, offsets[1:], strict=False)], good, float(share))


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text", least: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: better) and ``predicted`` (score of at least ``least``) of every whole text.

    A null text counts as empty; an empty text's score is that of a margin of 0. Without a model every
    score is 0.5. Every input row gets a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for part in text_slices(batch.column("text")):
                scores = [fitted.score(x) for x in _each(part)] if fitted else [0.5] * len(part)
                ids = batch.column("doc_id").slice(part.first_row, len(part))
                yield pa.RecordBatch.from_arrays([ids, pa.array(scores, pa.float64())], names=["doc_id", "score"])

    scored = rows.mapInArrow(judge, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
