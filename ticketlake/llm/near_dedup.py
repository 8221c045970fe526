"""Near duplicates: MinHash bands find candidates, odd sketches screen them, full sets confirm them.

1. Each document's set of word shingles gives ``SAMPLES`` MinHash values. They are joined into bands,
   and also folded into an *odd sketch*: a bitmap in which every value flips one bit. The number of
   bits in which two sketches differ tells high similarities apart far better than as many values.
2. Documents with equal sets are one class, represented by its smallest id.
3. In each band, documents meet the smallest id of their bucket, never each other. Pairs that pass the
   sketches are confirmed on their full shingle sets.
4. Copies of a copy may be alike without being like the bucket's smallest. So within each family
   (documents connected by buckets), those not linked to the family's hub are compared with all the
   family's documents, in blocks of ``BLOCK`` by ``BLOCK``, of which only confirmed links come out.
5. The links' connected components are the groups.

Two documents at the least similarity that counts share a band with a probability above 1 - 1e-4
(more words in common: practically 1), and a missed band seldom separates them, since step 4 compares
whole families.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.groups import components, sorted_groups
from ticketlake.llm.words import mix, text_slices, windows

BANDS, ROWS = 32, 6
SAMPLES = BANDS * ROWS
SKETCH_BITS = 256
SKETCH_SLACK = 0.15  # more than five standard errors of a similarity estimated from the sketches
BLOCK = 128

_rng = np.random.Generator(np.random.PCG64(7))
_FACTORS = (_rng.integers(0, 1 << 31, size=SAMPLES, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_PLACES = _rng.integers(1, 1 << 62, size=SAMPLES, dtype=np.uint64)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of fewer words, the whole sequence is one."""
    if 0 < len(words) < size:
        return windows(words, len(words)) + np.uint64(len(words))
    return np.unique(windows(words, size))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``SAMPLES`` hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, np.uint32(0xFFFFFFFF))
    for at in range(0, len(short), 2048):
        np.minimum(least, (_FACTORS[:, None] * short[None, at : at + 2048]).min(axis=1), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples, as 64-bit integers."""
    bits = (mix(samples.astype(np.uint64) + _PLACES) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=SKETCH_BITS) & 1).view(np.int64)


def most_sketch_bits(similarity: float) -> int:
    """Bits in which sketches of documents of this similarity differ on average."""
    differing = 2 * SAMPLES * (1 - similarity)
    return math.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing))


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words, rows = part.words(), []
                for i in range(len(part)):
                    shingles = shingle_set(words.of(i), size)
                    if not len(shingles):
                        rows.append((0, None, None, None))
                        continue
                    samples = min_hashes(shingles)
                    bands = mix((samples.astype(np.uint64) + _PLACES).reshape(BANDS, ROWS))
                    bands = mix(bands.sum(axis=1, dtype=np.uint64) + _PLACES[:BANDS]).view(np.int64)
                    # two sums over scrambled hashes: 128 bits that tell sets apart
                    key = np.array([mix(shingles).sum(dtype=np.uint64), mix(~shingles).sum(dtype=np.uint64)]).tobytes()
                    rows.append((len(shingles), key, bands, odd_sketch(samples)))
                n, keys, bands, sketches = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first_row, len(part)),
                        pa.array(n, pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                        pa.array(sketches, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "bands", "sketch"],
                )

    return docs.mapInArrow(
        sign, f"doc_id {id_type}, n_shingles bigint, set_key binary, bands array<bigint>, sketch array<bigint>"
    )


def _shared_counts(sets: list[np.ndarray], n_left: int) -> np.ndarray:
    """Sizes of the intersections of the first ``n_left`` sets with the others."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    owner, code = owner[shared], np.unique(code[shared], return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    out = np.zeros((n_left, len(sets) - n_left), dtype=np.float64)
    step = 4096
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, step):
        a, b = np.searchsorted(code, [first, first + step])
        has = np.zeros((len(sets), step), dtype=np.float32)
        has[owner[a:b], code[a:b] - first] = 1
        out += has[:n_left] @ has[n_left:].T
    return out


def _confirmed(tasks: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between documents on the two sides of each task, confirmed on their full sets.

    ``tasks`` has ``task``, ``on_left`` and ``member``. Of the links within one task, as many come out
    as connect the same documents.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = tasks.join(texts, F.col("member") == F.col("doc_id")).select("task", "on_left", "doc_id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "task"):
            left = int(np.count_nonzero(group["on_left"].to_numpy()))
            if not 0 < left < len(group):
                continue
            sets = []
            for part in text_slices(group["text"]):
                words = part.words()
                sets += [shingle_set(words.of(i), size) for i in range(len(part))]
            shared, n = _shared_counts(sets, left), np.array([len(s) for s in sets])
            alike = 100 * shared >= percent * (n[:left, None] + n[None, left:] - shared)
            ids, root, links = group["doc_id"].to_pylist(), {}, []

            def find(x, root=root):
                while (up := root.setdefault(x, x)) != x:
                    root[x] = root[up]
                    x = up
                return x

            for i, j in np.argwhere(alike).tolist():
                a, b = find(ids[i]), find(ids[left + j])
                if a != b:
                    root[a] = b
                    links.append((ids[i], ids[left + j]))
            if links:
                a, b = zip(*links, strict=True)
                kind = group.schema.field("doc_id").type
                yield pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind)], names=["a", "b"])

    spread = rows.repartition("task").sortWithinPartitions("task", F.desc("on_left"))
    return spread.mapInArrow(compare, f"a {id_type}, b {id_type}")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents of which at least ``percent`` % of all distinct shingles are common.

    Words are separated by white space and A-Z count as a-z. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept``
    (it is that document). Empty and null texts are linked with nothing. Rows that repeat an id count
    as one document. A row without an id joins the group of its equals, or has a null component and
    is kept. Other columns are ignored.
    """
    plain = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = _signatures(plain, words).checkpoint()
    classes = (
        signed.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first"))
    )
    one_each = signed.where("set_key is not null").join(
        classes.select(F.col("set_key").alias("_key"), "first"), (F.col("set_key") == F.col("_key")) & (F.col("doc_id") == F.col("first"))
    )
    banded = one_each.select("doc_id", "sketch", F.posexplode("bands").alias("band", "value"))

    buckets = (
        banded.groupBy(F.col("band").alias("_band"), F.col("value").alias("_value"))
        .agg(F.min(F.struct("doc_id", "sketch")).alias("hub"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    differing = F.aggregate(
        F.zip_with("sketch", "hub.sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n
    )
    pairs = (
        banded.join(buckets, (F.col("band") == F.col("_band")) & (F.col("value") == F.col("_value")))
        .where("doc_id != hub.doc_id")
        .groupBy(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b"))
        .agg(F.max("n").alias("n"), F.min(differing).alias("differing"))
        .checkpoint()
    )
    families = components(pairs).checkpoint()
    texts = plain.join(families.select("node"), F.col("doc_id") == F.col("node"), "left_semi").dropDuplicates(["doc_id"]).checkpoint()

    # a hub with very many partners meets them in several tasks
    near = pairs.where(F.col("differing") <= most_sketch_bits(percent / 100 - SKETCH_SLACK))
    shares = F.ceil(F.col("n") / BLOCK)
    near = near.withColumn("task", F.xxhash64("a", shares, F.pmod(F.xxhash64("b"), shares)))
    to_hubs = _confirmed(
        near.select("task", F.lit(True).alias("on_left"), F.col("a").alias("member")).distinct()
        .unionByName(near.select("task", F.lit(False).alias("on_left"), F.col("b").alias("member"))),
        texts, words, percent,
    ).checkpoint()

    # who is linked to the hub that most of the family is linked to needs no further comparison
    hub_of = to_hubs.groupBy(F.col("b").alias("_b")).agg(F.min("a").alias("hub"))
    members = families.join(hub_of, F.col("node") == F.col("_b"), "left").select(
        F.col("component").alias("family"), F.col("node").alias("member"), F.coalesce("hub", "node").alias("hub")
    )
    by_hub = members.groupBy("family", "hub").agg(F.count(F.lit(1)).alias("n"))
    main = by_hub.groupBy(F.col("family").alias("_family")).agg(
        F.max(F.struct("n", "hub")).alias("main"), F.sum("n").alias("all"), F.count(F.lit(1)).alias("hubs")
    )
    open_ = members.join(main.where("hubs > 1"), F.col("family") == F.col("_family")).select(
        "family", "member", (F.col("hub") != F.col("main.hub")).alias("loose"),
        F.ceil((F.col("all") - F.col("main.n")) / BLOCK).cast("int").alias("lefts"),
        F.ceil(F.col("all") / BLOCK).cast("int").alias("rights"),
    )
    place = F.xxhash64("member")
    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = open_.where("loose").withColumn("i", F.pmod(place, "lefts")).withColumn("j", blocks("rights"))
    right = open_.withColumn("j", F.pmod(place, "rights")).withColumn("i", blocks("lefts"))
    side = lambda rows, on_left: rows.select(F.xxhash64("family", F.col("i").cast("int"), F.col("j").cast("int")).alias("task"), F.lit(on_left).alias("on_left"), "member")
    within = _confirmed(side(left, True).unionByName(side(right, False)), texts, words, percent)

    groups = components(to_hubs.unionByName(within))
    of_class = classes.select(F.col("set_key").alias("_key"), "first").join(groups, F.col("first") == F.col("node"), "left").select(
        "_key", F.coalesce("component", "first").alias("group")
    )
    result = signed.select("doc_id", "n_shingles", "set_key").join(of_class, F.col("set_key") == F.col("_key"), "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("group"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
