"""Drawing, decontamination and the conversation trie, against plain restatements on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticketlake.llm import contamination, jobs, prefix_trie, resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, empty, without words, one very long, many from a small vocabulary."""
    rng = random.Random(7)
    pieces = ["a", "B", "one", "Ünder", "foo-bar", "12", "é", "漢字", "x\ny", "Z."]
    prose = lambda n: " ".join(rng.choices(pieces, k=n))
    return [None, "", " .\n-", "one", "a" * 70_000, prose(30_000)] + [prose(rng.randint(0, 60)) for _ in range(200)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns named like those that the operators use inside."""
    rows = [(i, t, 1, 2, "x", 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score int, rank int, items string, n_words int").repartition(3).cache()


def draw(rows, target, percent=25, least_words=20):
    def features(text):
        w = words(text)
        return [zlib.crc32(f.encode()) % 10_000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:], strict=False)]]

    source, wanted = Counter(b for _, t in rows for b in features(t)), Counter(b for t in target for b in features(t))
    s, t = source.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t)))
    out = {}
    for i, text in rows:
        found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long_enough = sorted((-out[i][2], i) for i, text in rows if len(words(text)) >= least_words)
    for place, (_, i) in enumerate(long_enough[: percent * len(long_enough) // 100], 1):
        out[i][3] = place
    return out


def test_resampling(spark, docs, texts):
    target = spark.createDataFrame([(t,) for t in texts[20:30]], "text string")
    found = {r["doc_id"]: list(r)[1:] for r in resampling.resample(docs, target).collect()}
    assert found == draw(list(enumerate(texts)), texts[20:30])


def test_ranks_over_many_segments(spark, monkeypatch):
    monkeypatch.setattr(resampling, "ROWS_PER_SEGMENT", 100)
    rng = random.Random(1)
    rows = [(rng.choice([5, rng.randrange(1000)]), i if i % 50 else None) for i in range(3000)]
    ranked = resampling.ranked(spark.createDataFrame(rows, "score long, doc_id long").repartition(7)).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1] is not None, r[1] or 0))
    assert [(r["score"], r["doc_id"]) for r in sorted(ranked, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in ranked) == list(range(1, 3001))


@pytest.mark.parametrize("block_chars", [1 << 24, 2_000])
def test_contamination(spark, docs, texts, monkeypatch, block_chars):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", block_chars)
    items = [(i, " ".join(words(t)[3:40])) for i, t in enumerate(texts[10:60])] + [(90, None), (91, "-"), (92, "one"), (93, "12 É one"), (92, "one"), (None, "漢字 é b")]
    windows = {}
    for i, text in items:
        w = words(text)
        size = min(len(w), 10)
        for k in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).update({str(i)} - {"None"})
    found = contamination.find_benchmark_texts(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        w, hit, ids = words(texts[r["doc_id"]]), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if (window := tuple(w[k : k + size])) in windows:
                    hit.update(range(k, k + size))
                    ids |= windows[window]
        assert (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) == (len(w), len(hit), sorted(ids), bool(hit))


def trie(conversations):
    """All nodes of conversations given as lists of (role, text)."""
    members, children = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    for node in sorted(members, key=len, reverse=True):
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children.get(node, [])), leaves[node], saved[node],
         hashlib.sha256(ends(node).encode()).hexdigest())
        for node, m in members.items()
    )


@pytest.mark.parametrize("batch", [10_000, 37])
def test_prefix_trie(spark, monkeypatch, batch):
    """Made-up conversations from few different turns; two long ones that small batches and several tasks cut."""
    monkeypatch.setattr(prefix_trie, "TRIE_TURNS", 20 * batch)
    rng = random.Random(3)
    conversations = {c: [("u", rng.choice("aé") * (t % 3 + 1)) for t in range(rng.choice([1, 2, 3, 5, 8, 30]))] for c in range(200)}
    conversations |= {1000 + i: [("u", "a" * (t % 3)) for t in range(400 - 50 * (i % 2))] for i in range(3)}
    rows = [(c, t, role if t else None, text, 0, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    conversations = {c: [("", turns[0][1]), *turns[1:]] for c, turns in conversations.items()} | {5000: []}
    table = spark.createDataFrame([*rows, (None, 1, "u", "a", 0, "x")], "conv_id long, turn long, role string, text string, depth int, node string")
    more = spark.createDataFrame([(3,), (5000,), (None,)], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        found = prefix_trie.prefix_trie(table.repartition(5), more).fillna(-1, "parent_conv_id").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found)) == trie(conversations)


def test_empty_tables(spark, docs):
    none, items = docs.where("false"), docs.select(F.col("doc_id").alias("item_id"), "text")
    assert resampling.resample(none, docs).count() == 0
    assert resampling.resample(docs, none).count() == docs.count()
    assert contamination.find_benchmark_texts(none, items).count() == 0
    assert contamination.find_benchmark_texts(docs, items.where("false")).where("contaminated or size(items) > 0").count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0
    only_root = prefix_trie.prefix_trie(turns, spark.createDataFrame([(8,), (4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only_root] == [(4, 0, None, 2, 0, 1, 0)]


def test_jobs_on_odd_tables(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    target = [r[0] for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("text").collect()]
    assert {r["doc_id"]: list(r)[1:] for r in jobs.target_like_draw(spark, odd).collect()} == draw(rows, target)
    leaks = jobs.benchmark_leaks(spark, odd)
    assert leaks.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    clean = leaks.where("not contaminated").select("n_hit", "n_items", "items_sha256").distinct().collect()
    assert [tuple(r) for r in clean] == [(0, 0, hashlib.sha256(b"").hexdigest())]
