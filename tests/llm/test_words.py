"""Resampling, word search and toxicity against plain versions, on small and odd tables and on held-out rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from clinirank.llm import lexical_search, resampling, toxicity
from folders import data_root

ODD = [(1, None), (2, ""), (3, " \n\t !"), (4, "water WATER water"), (4, "water WATER water"), (None, "no id water"), (5, "x" * 60_000), (6, "word " * 9_000),
       (7, "é日本 É 🙂\n\n end"), (8, "wa-ter"), (9, "end")]
SCHEMA = "doc_id long, text string"


def invented(rng: random.Random, n: int) -> list[tuple[int, str]]:
    """Made-up texts of frequent and rare words, some of them equal."""
    words = ["the", "Of", "água"] * 30 + [f"w{k}" for k in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 3, 25, 80]))) for _ in range(n)]
    return [(k, texts[k // 2 if k % 5 == 0 else k]) for k in range(n)]


def plain_terms(text: str | None) -> list[str]:
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_counts(spark, longest):
    rng = random.Random(1)
    docs, target = invented(rng, 400) + [r for r in ODD if r[0] is None or r[0] > 4], invented(rng, 30)
    docs = [(1000 + k, text) for k, (_, text) in enumerate(docs)]
    buckets = 50

    def runs(text):
        words = plain_terms(text)
        return [" ".join(words[a: a + n]) for n in range(1, longest + 1) for a in range(len(words) - n + 1)]

    count = lambda rows: Counter(zlib.crc32(r.encode()) % buckets for _, t in rows for r in runs(t))
    s, t = count(docs), count(target)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)}
    want = {}
    for key, text in docs:
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(r.encode()) % buckets] for r in runs(text))
        want[key] = [len(runs(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((k for k, text in docs if len(plain_terms(text)) >= 20), key=lambda k: (-want[k][2], k))
    for place, key in enumerate(able[: len(able) * 30 // 100], 1):
        want[key][3] = place
    found = resampling.resample(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(target, SCHEMA), longest, buckets, 30, 20, 7)
    assert {r[0]: list(r[1:]) for r in found.collect()} == want


def test_runs_with_equal_hashes_keep_their_slots():
    rng = random.Random(2)
    runs = [rng.choice([b"a", b"b", b"ab", b"c d", "é".encode()]) for _ in range(200)]
    table = resampling.RunTable(runs, 10, np.array([len(r) % 2 for r in runs], np.uint64))
    assert len({(r, s) for r, s in zip(runs, table.slots.tolist())}) == len(set(runs)) == len(set(table.slots.tolist()))
    assert all(table.count[s] == runs.count(r) and table.bucket[s] == zlib.crc32(r) % 10 for r, s in zip(runs, table.slots))


def brute_search(docs, items, k):
    terms = [(key, Counter(plain_terms(text))) for key, text in docs]
    terms = [(key, c) for key, c in terms if c]
    n, total = len(terms), sum(c.total() for _, c in terms)
    df = Counter(w for _, c in terms for w in c)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(plain_terms(text))
    out = []
    for item, words in asked.items():
        scores = []
        for key, c in terms:
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in words if c[w])
            if score > 0:
                scores.append((-score, key is None, key))
        out += [(item, place, key, -score) for place, (score, _, key) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)]
    return Counter(out)


@pytest.mark.parametrize("at_once,cells", [(500, 4_000_000), (7, 3000)])
def test_search_equals_scoring_every_document(spark, monkeypatch, at_once, cells):
    monkeypatch.setattr(lexical_search, "_CELLS", cells)
    rng = random.Random(3)
    docs = [(k + 100, t) for k, t in invented(rng, 700)] + [(2000 + k, "the w1 w2 of") for k in range(60)] + ODD
    items = invented(rng, 25) + [(90, "the"), (91, None), (92, "!"), (93, "w1 w2"), (93, "w2 w3"), (None, "end"), (94, "water nowhere")]
    found = lexical_search.search_documents(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), 5, at_once=at_once)
    assert Counter(map(tuple, found.collect())) == brute_search(docs, items, 5)


def test_blocks_hold_each_document_once_under_its_bound():
    rng = np.random.default_rng(4)
    part = lexical_search.Slice(rng.integers(1, 100, (500, 40)) * (rng.random((500, 40)) < 0.3))
    for term in range(40):
        blocks, summaries = part.blocks(term)
        assert sorted(np.concatenate(blocks)) == np.flatnonzero(part.values[:, term]).tolist()
        assert all((part.values[b] <= s).all() for b, s in zip(blocks, summaries))


def test_odd_and_empty_tables(spark):
    odd, none = spark.createDataFrame([(*r, 1, 2) for r in ODD], SCHEMA + ", score int, rank int"), spark.createDataFrame([], SCHEMA)
    items = odd.withColumnRenamed("doc_id", "item_id")
    ids = Counter(r[0] for r in ODD)
    model = toxicity.fit_weights([(np.array([5]), np.array([1]))], np.array([1]))
    assert Counter(r.doc_id for r in resampling.resample(odd, none).collect()) == ids
    assert Counter(r.doc_id for r in toxicity.score_toxicity(odd, model).collect()) == ids
    assert resampling.resample(none, odd).count() == toxicity.score_toxicity(none, model).count() == 0
    assert lexical_search.search_documents(none, items).count() == lexical_search.search_documents(odd, items.limit(0)).count() == 0
    assert toxicity.fit_toxicity(odd, spark.createDataFrame([], "doc_id long, toxic int")) is None
    assert {r.score for r in toxicity.score_toxicity(odd, None).collect()} == {0.5}


def test_ftrl_steps_equal_the_plain_formula():
    rng = random.Random(5)
    rows = [({rng.randrange(6): rng.randint(1, 4) for _ in range(3)}, rng.randrange(2)) for _ in range(40)]
    texts = [(np.array(sorted(r)), np.array([r[k] for k in sorted(r)])) for r, _ in rows]
    model = toxicity.fit_weights(texts, np.array([y for _, y in rows]), rate=0.5, l1=0.3, passes=2)
    z, n = Counter(), Counter()
    weight = lambda k: 0.0 if abs(z[k]) <= (0 if k == "bias" else 0.3) else -(z[k] - math.copysign(0 if k == "bias" else 0.3, z[k])) / ((1 + math.sqrt(n[k])) / 0.5)
    order = np.random.default_rng(1)
    for _ in range(2):
        for k in order.permutation(len(rows)):
            x, y = {**rows[k][0], "bias": 1}, rows[k][1]
            w = {i: weight(i) for i in x}
            p = 1 / (1 + math.exp(-sum(w[i] * v for i, v in x.items())))
            for i, v in x.items():
                g = (p - y) * v
                z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / 0.5 * w[i]
                n[i] += g * g
    assert dict(zip(model.features.tolist(), model.weights)) == pytest.approx({k: weight(k) for k in range(6) if weight(k)})
    assert model.bias == pytest.approx(weight("bias"))


def test_toxicity_of_held_out_rows(spark):
    docs, labels = (spark.read.parquet(os.path.join(data_root(), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.filter("doc_id % 3 != 1")))
    known = [(r.toxic, r.predicted) for r in scored.join(labels, "doc_id").filter("doc_id % 3 = 1").collect()]
    assert sum(p for t, p in known if t) > 0.85 * sum(t for t, _ in known)
    assert sum(p for t, p in known if not t) < 0.01 * len(known)
