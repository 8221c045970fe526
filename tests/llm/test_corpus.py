"""Corpus operators on small made-up tables with odd rows, against plain restatements."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ticketlake.llm import (
    bpe,
    exact_dedup,
    language_id,
    language_model,
    mixing,
    near_dedup,
    passages,
    quality_classifier,
    quality_rules,
    url_rules,
)
from ticketlake.llm.groups import components

SCHEMA = "doc_id long, text string, lang string, source string, digest string, run int, n int, task int, first long, `group` int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, empty, no letters, short, repeated, near copies, one very long."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 7))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base = prose(120)
    out = [None, "", " \n\t ", "12 34 !?", "one", "One", "two words", base, base.upper(), base, "É é ß", prose(40_000)]
    for _ in range(30):  # copies of a copy, with a few other words
        changed = base.split()
        for i in rng.sample(range(120), rng.randint(1, 9)):
            changed[i] = rng.choice(vocabulary)
        out.append(" ".join(changed))
    out += [prose(60) + "\n" + " ".join(base.split()[20:90]) + "\n" + prose(30) for _ in range(4)]
    return out + [prose(rng.randint(1, 200)) for _ in range(40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "de", None)[i % 3], f"s{i % 4}" if i % 5 else None, "x", 1, 2, 3, 4, 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd_docs(docs):
    """Every row twice, and rows without id."""
    return docs.unionByName(docs).unionByName(docs.limit(9).withColumn("doc_id", F.lit(None).cast("long")))


OPERATORS = {
    "exact": exact_dedup.exact_duplicates,
    "near": near_dedup.near_duplicates,
    "quality rules": quality_rules.quality_verdicts,
    "languages": lambda d: language_id.identify_languages(d, language_id.learn_languages(d, texts=50)),
    "word model": lambda d: language_model.score_texts(d, d),
    "mixing": lambda d: mixing.mix_sources(d, mixing.tempered_shares(d)),
    "encoding": lambda d: bpe.encode_documents(d, bpe.tokenizer_json()),
    "passages": passages.repeated_passages,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(odd_docs, name):
    result = OPERATORS[name](odd_docs)
    if name == "passages":
        assert result.where("doc_id is null or n_words < 50").count() == 0
    else:
        assert result.count() == odd_docs.count()
    assert OPERATORS[name](odd_docs.where("false")).count() == 0


def test_exact_duplicates(docs, texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    for keep, best in (("largest", max), ("smallest", min)):
        found = exact_dedup.exact_duplicates(docs, keep=keep, fan_in=2).collect()
        assert len(found) == len(texts)
        for r in found:
            text = (texts[r["doc_id"]] or "").translate(LOWER)
            same = groups[text]
            expected = (best(same), len(same), best(same) == r["doc_id"], hashlib.sha256(text.encode()).hexdigest())
            assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == expected


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100, 100 + i) for i in range(40)]
    parent = {x: x for pair in links for x in pair}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    expected = {(x, find(x)) for pair in links if pair[0] != pair[1] for x in pair}
    assert {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()} == expected


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(docs, texts, size, percent):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs, words=size, percent=percent).collect()}
    assert [found[i]["component_id"] for i in range(len(sets))] == group
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())


def test_sketches_estimate_high_similarities():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 1200, dtype=np.uint64)
    sketch = lambda s: near_dedup.odd_sketch(near_dedup.min_hashes(s))
    for common in (1150, 1000, 900):
        bits = int(np.bitwise_count((sketch(values) ^ sketch(values[:common])).view(np.uint64)).sum())
        assert abs(bits - near_dedup.most_sketch_bits(common / 1200)) < 30


def test_counts_for_quality_rules(docs, texts):
    for r in quality_rules.quality_verdicts(docs).collect():
        text = texts[r["doc_id"]] or ""
        w = re.findall("[^\x20\x09-\x0d]+", text)
        lines = [x for x in text.split("\n") if words(x)]
        runs = list(zip(w, w[1:], w[2:], strict=False))
        often = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(w) < 50 or 2 * len(repeated) > len(w))
        assert not (r["base_failed"] and r["kept"])


def test_outliers_go(spark):
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(90))
    rows = [(i, prose() if i % 20 else prose().replace(" ", "$$$ "), "en", "web") for i in range(400)]
    found = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in found.where("not kept").collect()} == set(range(0, 400, 20))


def test_repeated_lines_are_outliers_among_clean_texts(spark):
    """Made-up texts of 20 lines; in every twentieth text, 6 to 9 of them are the same."""
    rng = random.Random(12)
    line = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(6))
    rows = []
    for i in range(600):
        lines = [line() for _ in range(20)]
        for place in range(0, 2 * (6 + i // 20 % 4), 2) if i % 20 == 0 else ():
            lines[place] = lines[0]
        rows.append((i, "\n".join(lines), "en", "web"))
    found = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert found.where("base_failed").count() == 0
    assert found.where("doc_id % 20 = 0 and kept").count() == 0
    assert found.where("doc_id % 20 != 0 and kept").count() >= 560


@pytest.mark.parametrize("broadcast", [20_000, 0])
def test_small_group_in_a_large_table_has_its_own_estimate(spark, monkeypatch, broadcast):
    """Forms full of signs are usual for their source, however many other texts there are."""
    monkeypatch.setattr(quality_rules, "LEAST_ROWS", 20)
    monkeypatch.setattr(quality_rules, "BROADCAST_GROUPS", broadcast, raising=False)
    rng = random.Random(9)
    plain = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(60)) for _ in range(200)]
    rows = [(rng.choice(plain), "de", "web") for _ in range(30_000)]
    rows += [(rng.choice(plain), "en", f"s{i % 5}") for i in range(250)] + [(rng.choice(plain).replace(" ", "$$$ "), "en", "forms") for _ in range(40)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    assert quality_rules.quality_verdicts(table).where("doc_id >= 30250 and kept").count() == 40


def test_encoding_equals_the_tokenizers_library(spark):
    import os

    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    pieces = [*"aB é\u0085\x1c\x0b\x00\n\r\t 12³½ß漢字🙂﻿!?.,", "<|endoftext|>", "'ll", "'s", "  ", "hello", " World"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.encode_documents(rows, bpe.tokenizer_json()).collect():
        ids = reference.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert r["ids"] == ids and r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_word_model(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "DICTIONARY", 50)  # so that most words are looked up by a join
    training = docs.where("doc_id % 3 != 1")
    tokens = {i: [*words(t), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if i % 3 != 1 for w in ws)
    total = sum(counts.values())
    found = language_model.score_texts(docs, training).collect()
    for r in found:
        ws = tokens[r["doc_id"]]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in counts for w in ws), total)
        assert r["base_score"] == pytest.approx(base)
    held = [r for r in found if r["doc_id"] % 3 == 1]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_word_model_keeps_all_ngrams_in_small_filters(docs, monkeypatch):
    scores = lambda: {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, docs).collect()}
    whole = scores()
    monkeypatch.setattr(language_model, "FILTER_BYTES", 30_000)
    monkeypatch.setattr(language_model, "FILTERS_AT_ONCE", 2)
    assert scores() == pytest.approx(whole, rel=0.02)


def test_word_model_knows_pairs_seen_once(spark):
    rows = spark.createDataFrame([(0, "a b c d e f g h"), (1, "a b"), (2, "h g")], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in language_model.score_texts(rows, rows.where("doc_id = 0")).collect()}
    assert found[1] > found[2] + 0.1


def test_word_probabilities_add_up_to_one_at_most(spark, docs, texts, monkeypatch):
    """After any word; the filter is large enough here that it seems to have no other pairs."""
    monkeypatch.setattr(language_model, "BITS_PER_ENTRY", 60)
    for dictionary in (300_000, 20):
        monkeypatch.setattr(language_model, "DICTIONARY", dictionary)
        model, _, _ = language_model.learn_words(docs.where("doc_id < 40 and doc_id != 11").select("text"))
        tokens = sorted({w for t in [*texts[:11], *texts[12:40]] for w in words(t)})[:400]
        hashes = language_model.text_slices(pa.array([" ".join(tokens)]))
        known = np.append(next(hashes).words().hashes, language_model.END)
        place = np.minimum(np.searchsorted(model.words, known), len(model.words) - 1)
        exact = np.where(model.words[place] == known, model.counts[place], 0)
        none = pa.record_batch({"x": [0]})
        for i in range(0, len(known), 7):
            pairs = language_model.mix(known[i] * language_model._BASE + known)
            levels = model.filter.token_levels(known, pairs, none)
            found = 10 ** model.log_probabilities(levels, exact, np.full(len(known), i))
            assert found.min() > 0 and found.sum() <= 1 + 1e-9


def test_url_verdicts(spark):
    urls = [
        (1, "http://A.b.Example.net/en/x?q#f"), (2, "https://example.net/de"), (3, "http://org/fr/"), (4, "http://x.org/FR/"),
        (5, None), (6, "example.net/en/"), (7, "http://net"), (8, "http://net/"), (9, "ftp://notnet/a"), (9, "ftp://notnet/a"),
        (10, "http://x.net/#://y.org/fr/"),
    ]
    rules = spark.createDataFrame(
        [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow"), (None, "block"), ("org/fr/", "allow")], "rule string, verdict string"
    )
    frame = spark.createDataFrame(urls, "id int, url string").withColumn("host", F.lit("clash"))
    found = sorted(tuple(r) for r in url_rules.url_verdicts(frame, rules).select("id", "host", "path", F.coalesce("rule", F.lit("-")), "verdict").collect())
    assert found == [
        (1, "a.b.example.net", "/en/x", "example.net/en/", "allow"), (2, "example.net", "/de", "net/", "block"),
        (3, "org", "/fr/", "org/fr/", "allow"), (4, "x.org", "/FR/", "-", "allow"), (5, "", "", "-", "allow"), (6, "", "", "-", "allow"),
        (7, "net", "", "-", "allow"), (8, "net", "/", "net/", "block"), (9, "notnet", "/a", "-", "allow"), (9, "notnet", "/a", "-", "allow"),
        (10, "x.net", "/", "net/", "block"),
    ]


def test_very_long_urls(spark):
    """Work grows with the length of a host, not with its square."""
    urls = [(1, "http://" + "a." * 500_000 + "example.net/en/x"), (2, "http://x.net/" + "en/" * 300_000), (3, "http://" + "." * 500_000), (4, None)]
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow")], "rule string, verdict string")
    table = spark.createDataFrame(urls, "id int, url string")
    started = time.monotonic()
    found = {r["id"]: (r["rule"], r["verdict"]) for r in url_rules.url_verdicts(table, rules).select("id", "rule", "verdict").collect()}
    assert found == {1: ("example.net/en/", "allow"), 2: ("net/", "block"), 3: (None, "allow"), 4: (None, "allow")}
    assert time.monotonic() - started < 20
    assert url_rules.url_verdicts(table, rules.where("false")).where("verdict = 'allow'").count() == 4
    assert url_rules.url_verdicts(table.where("false"), rules).count() == 0


def rows_off_target(mixed, weights):
    """The most rows that any source is away from its share, up to where the first one runs out."""
    mixed = mixed.sort_values(["mix_slot", "mix_rank"]).source.fillna("-").to_numpy()
    end = min(np.flatnonzero(mixed == source)[-1] for source in weights)
    read, total = np.arange(1, end + 1), sum(weights.values())
    return max(np.abs(np.cumsum(mixed[:end] == source) - read * weight / total).max() for source, weight in weights.items())


@pytest.mark.parametrize("block", [4, 8])
def test_mix_stays_within_one_block_of_the_target(spark, block):
    sizes, shares = {"a": 4000, "b": 900, "c": 333, "d": 50, None: 77}, {"a": 13, "b": 5, "c": 2}
    rows = spark.createDataFrame([(i, s, 1, 2, 3, "x") for s, n in sizes.items() for i in range(n)], "doc_id long, source string, length int, slot int, base int, turn string")
    mixed = mixing.mix_sources(rows, spark.createDataFrame(list(shares.items()), "source string, share int"), block_rows=block)
    assert mixed.columns == [*rows.columns, "mix_slot", "mix_rank"]
    mixed = mixed.toPandas()
    assert len(mixed) == sum(sizes.values()) and not mixed.duplicated(["mix_slot", "mix_rank"]).any()
    assert mixed["source"].fillna("-").value_counts().to_dict() == {s or "-": n for s, n in sizes.items()}
    slots = mixed[mixed.mix_rank == 0].sort_values("mix_slot")
    assert slots.mix_slot.tolist() == list(range(len(slots)))
    mixed["source"] = mixed["source"].where(mixed["source"].isin(list(shares)), "rest")
    assert rows_off_target(mixed, shares | {"rest": 1}) < block


def test_each_of_many_sources_has_its_own_target(spark):
    """One large source and 300 small ones, with weights by the square root of their rows."""
    sizes = {"large": 15_000} | {f"s{i}": 100 + i % 3 for i in range(299)} | {"-": 100}
    rows = spark.createDataFrame([(i, None if s == "-" else s) for s, n in sizes.items() for i in range(n)], "doc_id long, source string")
    mixed = mixing.mix_sources(rows, mixing.tempered_shares(rows)).toPandas()
    assert len(mixed) == sum(sizes.values()) and not mixed.duplicated(["mix_slot", "mix_rank"]).any()
    assert rows_off_target(mixed, {s: n**0.5 for s, n in sizes.items()}) < 8


def test_repeated_passages(docs, texts):
    found = passages.repeated_passages(docs).collect()
    tokens = [words(t) for t in texts]
    for r in found:
        assert r["first_doc_id"] < r["doc_id"] and r["n_words"] == r["end_word"] - r["start_word"] >= 50
    with_passage = {r["doc_id"] for r in found}
    shared = " ".join(tokens[7][20:90])
    assert {i for i, w in enumerate(tokens) if i > 7 and shared in " ".join(w)} <= with_passage
    assert not with_passage & {i for i in range(len(texts)) if i < 8 or i > 45}


def test_passage_whose_changed_copy_came_first(spark):
    """Some of a repeated passage's seeds match an earlier text in which much of it is different."""
    rng = random.Random(6)
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    for _ in range(3):
        passage = prose(56)
        changed = [*passage[:22], *prose(14), *passage[36:]]
        rows = [(i, " ".join([*prose(70), *middle, *prose(70)])) for i, middle in enumerate((changed, passage, passage))]
        found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert (2, 1) in {(r["doc_id"], r["first_doc_id"]) for r in found if r["n_words"] >= 55}


@pytest.mark.parametrize(("size", "every"), [(60, 7), (100, 10), (50, None), (60, "halves")])
def test_changed_passages_against_all_pairs(spark, size, every):
    """Made-up texts with passages of which every n-th word is changed, or whose halves occurred apart before."""
    rng = random.Random(size)
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    texts = []
    for _ in range(60):
        passage = prose(size)
        if every == "halves":
            texts += [[*prose(30), *part, *prose(40)] for part in (passage[:30], passage[30:], passage, passage)]
        else:
            again = [w if not every or (i + 3) % every else prose(1)[0] for i, w in enumerate(passage)]
            texts += [[*prose(50), *passage, *prose(40)], [*prose(35), *again, *prose(55)]]

    places = {}
    for i, text in enumerate(texts):
        for at, word in enumerate(text):
            places.setdefault(word, []).append((i, at))
    diagonals = {}
    for same in places.values():
        for (i, a), (j, b) in itertools.combinations(same, 2):
            if i < j:
                diagonals.setdefault((i, j, b - a), []).append(b)
    expected = set()
    for (_, j, _), equal in diagonals.items():
        if any(sum(b <= x < b + 50 for x in equal) >= 40 for b in equal):
            expected.add(j)
    assert len(expected) == 60

    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"] for r in passages.repeated_passages(rows).collect()}
    assert found <= expected and len(found) >= 0.9 * len(expected)


def test_passages_of_phrases_that_are_common_elsewhere(spark):
    """Made-up passages with every tenth word changed; all their phrases are in earlier texts, apart from each other."""
    rng = random.Random(9)
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    texts, copies = [], set()
    for _ in range(40):
        passage = prose(70)
        texts += [[*prose(40), *passage[i : i + 12], *prose(40)] for i in range(0, 70, 7)]
        again = [prose(1)[0] if i % 10 == 5 else w for i, w in enumerate(passage)]
        texts += [[*prose(50), *passage, *prose(40)], [*prose(35), *again, *prose(55)]]
        copies.add(len(texts) - 1)
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r["doc_id"], r["first_doc_id"]) for r in passages.repeated_passages(rows).collect()}
    assert found <= {(i, i - 1) for i in copies} and len(found) >= 0.9 * len(copies)


def test_passages_without_a_copy_of_the_texts(spark):
    """Made-up texts, each with a passage of the one before. Few of their words are kept on the way, even if ids repeat."""
    rng = random.Random(12)
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    texts = [prose(2000) for _ in range(40)]
    for text, before in zip(texts[1:], texts, strict=False):
        text[100:160] = before[900:960]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    kept = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    for some in (rows, rows.unionByName(rows.where("doc_id % 3 = 0"))):
        size = kept()
        found = sorted((r["doc_id"], r["first_doc_id"], r["start_word"], r["end_word"]) for r in passages.repeated_passages(some).collect())
        assert found == [(i, i - 1, 100, 160) for i in range(1, 40)]
        assert kept() - size < 40 * 2000  # less than a byte per word


def test_first_alike_does_not_depend_on_batches():
    """Made-up seeds, a frequent one among them."""
    rng = np.random.default_rng(4)
    seeds = np.sort(np.where(rng.random(3000) < 0.5, 7, rng.integers(0, 900, 3000)))
    table = pa.table({"doc_id": np.arange(3000), "place": np.zeros(3000, np.int32), "seed": seeds, "around": rng.integers(-(2**63), 2**63 - 1, 3000)})
    whole, parts = (pa.Table.from_batches(passages.first_occurrences(iter(table.to_batches(size)))) for size in (3000, 70))
    assert whole.num_rows > 1000 and whole.to_pylist() == parts.to_pylist()


def test_one_word_repeated(spark):
    """Made-up texts of one or two words over and over match each other."""
    rows = [(0, "ha " * 30_000), (1, "ha " * 30_000), (2, "ho hum " * 3_000), (3, "ho hum " * 3_000), (4, "ha ha")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"] for r in found.collect()} == {1, 3}


def test_rare_language_is_learned(spark):
    """Made-up words; one text in 1,500 is in the rare language."""
    rng = random.Random(5)
    prose = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(prose("abcdefgh"), "aa") for _ in range(15_000)] + [(prose("qrstuvwx"), "bb") for _ in range(15_000)]
    rows += [(prose("αβγδεζηθ"), "cc") for _ in range(20)]
    network = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    new = spark.createDataFrame([(i, prose(letters)) for i, letters in enumerate(("abcdefgh", "qrstuvwx", "αβγδεζηθ"))], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(new, network).collect()} == {0: "aa", 1: "bb", 2: "cc"}


def test_passage_among_shared_labels(spark):
    """Two made-up forms share a passage of 60 words, and short labels on both sides of it."""
    rng = random.Random(8)
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    passage, labels = prose(60), [prose(10) for _ in range(16)]
    rows = []
    for i in range(2):
        fields = [[*label, *prose(10)] for label in labels]
        rows.append((i, " ".join(w for part in (*fields[:8], passage, prose(10), *fields[8:]) for w in part)))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert any(r["doc_id"] == 1 and r["start_word"] <= 160 and r["end_word"] >= 220 and r["similarity"] >= 0.8 for r in found)


def test_similar_stretches_against_all_pairs():
    rng = np.random.default_rng(3)
    for _ in range(200):
        aligned = np.repeat(rng.random(12) < 0.75, rng.integers(1, 9, 12))
        n = len(aligned)
        wanted = {
            k for i in range(n) for j in range(i + 10, n + 1)
            if aligned[i] and aligned[j - 1] and aligned[i:j].sum() >= 0.8 * (j - i) - 1e-6 for k in range(i, j)
        }
        found = passages.similar_stretches(aligned, 10, 0.8)
        assert {k for i, j in found for k in range(i, j)} == wanted
        assert all(j - i >= 10 and aligned[i:j].mean() >= 0.8 - 1e-6 for i, j in found)


def test_learned_models_on_held_out_documents(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    held = table.where("doc_id % 4 = 1")
    network = language_id.learn_languages(table.where("doc_id % 4 != 1"))
    found = language_id.identify_languages(held, network, keep=("doc_id", "lang"))
    assert found.where("lang = lang_pred and score <= 1").count() >= 0.97 * held.count()

    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    model = quality_classifier.learn_quality(table, labels.where("doc_id % 4 != 1"))
    scored = quality_classifier.score_quality(held, model).join(labels, "doc_id")
    assert scored.where("predicted = quality").count() >= 0.9 * scored.count()
    assert quality_classifier.score_quality(table.limit(3), None).where("score = 0.5").count() == 3
    assert quality_classifier.learn_quality(table, labels.where("false")) is None


def test_pipeline_keeps_one_of_each_group(spark, docs):
    import corpus_pipeline

    table = docs.withColumn("n_chars", F.length("text"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, "").checkpoint()
        assert table.columns == [*docs.columns, "n_chars"], name
    kept = {r["doc_id"] for r in table.select("doc_id").collect()}
    assert not kept & {0, 1, 2, 3} and {4, 5} - kept == {4} and len(kept & {7, 8, 9}) <= 1
    encoded = corpus_pipeline.STAGES[-1][1](spark, table, "")
    assert encoded.count() == len(kept)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").count() == 0
