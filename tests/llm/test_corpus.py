"""The corpus jobs against brute-force versions, exact round trips and held-out rows, on small and odd tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from clinirank.llm import exact_copies, languages, line_chunks, line_quality, near_copies, neighbours, packing, pieces, secrets, url_rules
from folders import data_root

WORDS = ["the", "of", "water", "house", "tree", "green", "river", "stone", "light", "night", "wind", "road", "sand", "bird"]
DOCS = "doc_id long, text string, score int, n int, row string"
#: Null, empty, blank, repeated, very long and non-ASCII texts, with columns named like those that the jobs add.
ODD = [(1, None, 1, 1, "a"), (2, "", 1, 1, "a"), (3, " \n\t ", 1, 1, "a"), (4, "water", 1, 1, "a"), (4, "water", 1, 1, "a"), (None, "no id", 1, None, None),
       (5, "x" * 60_000, 1, 1, "a"), (6, "word " * 9_000, 1, 1, "a"), (7, "é日本 🙂\n\n  ▁ end ", None, 1, "a"), (8, "wa ter\n", 1, 1, "a")]
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def jobs():
    model = languages.LanguageModel(["aa", "bb"], np.full((2, 1 << 14), 1 / (1 << 14)))
    yield "languages", lambda d: languages.identify_languages(d, model)
    yield "secrets", secrets.scan_secrets
    yield "redacted", secrets.redact_secrets
    yield "chunks", line_chunks.remove_repeated_chunks
    yield "quality", lambda d: line_quality.score_quality(d, line_quality.fit_lines(np.random.default_rng(1).random((8, 9)), np.array([0, 3, 8]), np.array([True, False])))
    yield "near", near_copies.group_near_copies
    yield "exact", exact_copies.group_exact_copies


@pytest.mark.parametrize("name,job", jobs(), ids=[n for n, _ in jobs()])
def test_odd_and_empty_tables_keep_every_row(spark, name, job):
    odd = spark.createDataFrame(ODD, DOCS)
    assert Counter(r["doc_id"] for r in job(odd).collect()) == Counter(r[0] for r in ODD)
    assert job(odd.limit(0)).count() == 0


def test_near_copies_equal_all_pairs(spark):
    rng, texts = random.Random(3), []
    for _ in range(12):
        base = prose(rng, rng.choice([6, 30, 120, 400]))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    sets = [{tuple(w[i: i + 4]) for i in range(max(1, len(w) - 3))} for w in map(str.split, texts)]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    found = by_id(near_copies.group_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, 85))
    assert [found[k].component_id for k in range(len(texts))] == root
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]


@pytest.mark.parametrize("percent", [80, 85])
def test_unrelated_sets_share_no_key(percent):
    rng, edges = np.random.default_rng(4), near_copies._edges(percent, 3000)
    sets = [np.unique(rng.integers(0, 2**64, n, dtype=np.uint64)) for n in range(200, 3000, 7)]
    keys = np.concatenate([np.unique(near_copies.block_keys(s, edges, percent)) for s in sets])
    assert len(np.unique(keys)) == len(keys)


def test_exact_copies_keep_the_longest(spark):
    found = by_id(exact_copies.group_exact_copies(spark.createDataFrame([(r[0], r[1]) for r in ODD if r[0] != 4] + [(9, "water")], "doc_id long, text string")))
    assert (found[9].keep_id, found[8].keep_id, found[8].group_size) == (8, 8, 2)
    assert {found[k].keep_id for k in (1, 2, 3)} == {3}


def test_cuckoo_index_inserts_grows_and_deletes():
    rng, index = random.Random(5), exact_copies.CuckooIndex(2)
    keys = [rng.randbytes(32) for _ in range(5000)]
    for k, key in enumerate(keys):
        index.put(key, k)
    assert all(index.delete(key) for key in keys[::2]) and not index.delete(keys[0])
    assert [index.get(key) for key in keys] == [None if k % 2 == 0 else k for k in range(5000)]


def test_withdrawn_texts_leave_the_index(spark):
    rows = spark.createDataFrame([(1, "a b"), (2, "ab"), (3, "c")], "doc_id long, text string")
    assert [r.copies for r in exact_copies.live_digests(rows, rows.filter("doc_id != 2")).collect()] == [1]


def test_secrets_and_checksums():
    # Made-up credentials.
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    good, bad = f"ghp_{body}{secrets.token_checksum(body)}", f"ghp_{body}zzzzzz"
    text = f"é {good} {bad} Password = 'hunter22' token:abc AKIA{'Q' * 16} {'0a' * 12}"
    found = [(k, text[a:b]) for k, a, b in secrets.find_secrets(text)]
    assert found == [("github", good), ("assign", "Password = 'hunter22"), ("access", "AKIA" + "Q" * 16), ("hex", "0a" * 12)]
    assert secrets.redact(text) == f"é [secret] {bad} [secret]' token:abc [secret] [secret]"


def test_url_rules_equal_plain_matching(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "a*e.com", "/f?/")] + [("block", f"host{k}.net", "/p") for k in range(30)]
    urls = [None, "", "no-scheme.org/x", "HTTP://Sub.Example.ORG/es/1?q", "http://notexample.org/es/", "http://example.org", "http://apple.com/fr/x",
            "http://a/e.com/fr/", "http://x.host29.net/p#z", "http://host3.net/q", "http://evil.com/x.org/"]
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    for k, url in enumerate(urls):
        host, path = url_rules.split_url(url)
        fits = [r for r in rules if re.fullmatch(r"(?:.*\.)?" + re.escape(r[1]).replace(r"\*", "[^/]*"), host) and re.match(re.escape(r[2]).replace(r"\?", "[^/]"), path)]
        best = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
        assert found[k] == ((best[1] + best[2], best[0]) if best else (None, "allow"))


@pytest.mark.parametrize("sizes", [{}, {"query_rows": 20, "slice_rows": 90}], ids=["whole", "sliced"])
def test_neighbours_equal_brute_force_with_ties(spark, sizes):
    rng = np.random.default_rng(2)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(300, 8)))] + [(k, [1.0] * 8) for k in range(300, 400)]
    rows += [(500, None), (505, [0.0] * 8), (510, [float("nan")] * 8), (515, [None] + [1.0] * 7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 5 == 0, 4, **sizes).collect()}
    ids, m = np.arange(400), np.array([v for _, v in rows[:400]])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    for q in range(0, 400, 5):
        near = np.round(m @ m[q], 12)
        near[q] = -2
        assert [got[q, k] for k in range(1, 5)] == ids[np.lexsort((ids, -near))][:4].tolist()
    assert len(got) == 80 * 4


def test_repeated_passages_stay_once(spark):
    rng = random.Random(8)
    passage = "\n".join(" ".join(prose(rng, 9)) for _ in range(30))
    own = ["\n".join(" ".join(prose(rng, 9)) for _ in range(5)) for _ in range(3)]
    found = by_id(line_chunks.remove_repeated_chunks(spark.createDataFrame([(k, f"{o}\n{passage}\n{o[::-1]}") for k, o in enumerate(own)], "doc_id long, text string")))
    assert found[0].n_removed == 0
    for k in (1, 2):
        assert found[k].n_removed > len(passage) / 2 and own[k].split("\n")[0] in found[k].text and found[k].n_removed <= len(passage) + 1


def test_short_passages_between_other_lines_stay_once(spark):
    rng = random.Random(9)
    line = lambda n: " ".join(prose(rng, n))
    sizes = [[51], [60, 10], [10, 60], [30, 5, 30], [9] * 6, [20, 40, 3, 2], [12] * 7, [11] * 8]
    passages = ["\n".join(map(line, x)) for x in sizes]
    rows, rest = [], {}
    for k in range(3 * len(passages)):
        above, below = line(8) + f" {k}", line(70) + f" {k}"
        rows.append((k, f"{above}\n{passages[k % len(passages)]}\n{below}"))
        rest[k] = f"{above}\n{below}"
    found = by_id(line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")))
    for k, text in rows:
        kept = text if k < len(passages) else rest[k]
        assert (found[k].text, found[k].n_removed) == (kept, len(text) - len(kept))


def test_repeated_passages_equal_comparing_all_runs(spark):
    rng = random.Random(10)
    passages = [[" ".join(prose(rng, rng.choice((4, 15, 52)))) for _ in range(rng.randrange(1, 9))] for _ in range(8)]
    passages = [p + [" ".join(prose(rng, 50))] for p in passages]
    texts = []
    for k in range(30):
        parts = [rng.choice(passages) if rng.random() < 0.6 else [" ".join(prose(rng, 7)) + f" own {k} {n}"] for n in range(6)]
        texts.append([line for part in parts for line in part])
    seen, want = set(), []
    for lines in texts:
        out = set()
        for last in range(len(lines)):  # by their ends, so that a run's earlier places in the same text are known
            runs = [(a, tuple(lines[a: last + 1])) for a in range(last + 1) if len(" ".join(lines[a: last + 1]).split()) >= 50]
            for a, run in runs:
                out.update(range(a, last + 1) if run in seen else ())
            seen.update(run for _, run in runs)
        want.append("\n".join(line for k, line in enumerate(lines) if k not in out))
    rows = [(k, "\n".join(lines)) for k, lines in enumerate(texts)]
    found = by_id(line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[k].text for k in range(len(texts))] == want


def test_chunks_find_most_of_a_long_passage():
    rng = random.Random(11)
    passage = [" ".join(prose(rng, 9)) for _ in range(40)]
    cut = lambda above: {tuple(lines[a: b + 1]) for lines in [above + passage] for a, b in line_chunks.line_chunks(lines, [9] * len(lines))}
    shared = cut([" ".join(prose(rng, 9)) for _ in range(5)]) & cut([" ".join(prose(rng, 9)) for _ in range(8)])
    assert sum(map(len, shared)) > 20


def test_a_line_repeated_in_a_row_keeps_its_first_run(spark):
    half = " ".join(["water"] * 30)
    found = by_id(line_chunks.remove_repeated_chunks(spark.createDataFrame([(1, "\n".join([half] * 5 + ["end"]))], "doc_id long, text string")))
    assert found[1].text == f"{half}\n{half}\nend"


def test_passages_move_texts_only_to_compare_and_to_cut(spark, monkeypatch, capsys):
    store, plans = line_chunks.store, []

    def moves(df):
        df.explain("formatted")
        return len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*\btext#", capsys.readouterr().out))

    monkeypatch.setattr(line_chunks, "store", lambda df, name: plans.append(moves(df)) or store(df, name))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plans.append(moves(line_chunks.remove_repeated_chunks(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string"))))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sum(plans) == 2


def test_long_runs_left_by_chunks(spark):
    # Chunks over lines 0-2 and 4-6 (line 3 is empty) go; the second text has the same doc_id but lost no chunk.
    columns = ["doc_id", "own", "chunk", "name", "line", "last", "above", "cut", "stays"]
    rows = [(7, 1, True, 1, 0, 2, -1, 0, False), (7, 1, True, 2, 4, 6, 2, 4, False), (7, 1, False, 3, 1, 5, 0, 1, False), (7, 1, False, 4, 5, 8, 4, 5, False),
            (7, 2, False, 5, 1, 5, 0, 1, False), (3, 3, False, 3, 1, 5, 0, 1, True), (3, 3, False, 4, 5, 8, 4, 5, True)]
    left = line_chunks._left_by_chunks(spark.createDataFrame(rows, columns)).collect()
    assert sorted((r.doc_id, r.name) for r in left) == [(3, 4), (7, 1), (7, 2), (7, 4), (7, 5)]


def test_pieces_equal_full_search_and_decode():
    rng = random.Random(4)
    vocabulary = {bytes(rng.choices(b"abc", k=rng.randint(1, 4))): -rng.random() * 5 for _ in range(60)} | {b" a": -1.0, b" ": -3.0}
    model = pieces.PieceModel([*vocabulary.items(), *[(None, 0.0)] * 256], range(len(vocabulary), len(vocabulary) + 256))
    encoder = pieces.Encoder(model)
    for text in ["", "a", "abcabcab cab", "dé 日本🙂", "  a  b ", "".join(rng.choices("abc ", k=300))]:
        ids = np.frombuffer(encoder.encode([text])[0], np.int32).tolist()
        assert (model.decode(ids) if text else "") == text
        if text.isascii() and "d" not in text and text:
            data, best = f" {text}".encode(), [0.0]
            for end in range(1, len(data) + 1):
                single = [best[end - 1] + model.fallback]
                best.append(max(single + [best[end - n] + vocabulary[data[end - n: end]] for n in range(1, 5) if n <= end and data[end - n: end] in vocabulary]))
            score = sum(model.scores[k] if k < len(vocabulary) else model.fallback for k in ids)
            assert score == pytest.approx(best[-1])


def test_packing_fills_sequences(spark):
    rng = random.Random(6)
    lengths = [rng.randint(1, 100) for _ in range(3000)] + [100] * 5
    table = spark.createDataFrame([(k, 0, n) for k, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = packing.pack_pieces(table, 100).collect()
    held: dict = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == held.get(r.sequence_id, 0)
        held[r.sequence_id] = r.offset + r.length
    assert len(rows) == len(lengths) and max(held.values()) <= 100
    assert len(held) <= 1.03 * sum(lengths) / 100


def test_sets_meet_under_no_more_keys_than_differing_blocks_need():
    rng, edges = np.random.default_rng(7), near_copies._edges(80, 3000)
    for size in (50, 400, 2500):
        tokens = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        band = max(k for k, edge in enumerate(edges[:-1]) if edge <= len(tokens))
        needed = sum(2 * (edges[level + 1] - 1) * 20 // 180 + 1 for level in (band, band + 1))
        assert len(near_copies.block_keys(tokens, edges, 80)) <= needed


def test_word_cache_equals_the_tokenizer():
    from tokenizers import Tokenizer

    plain, words = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json")), packing.WordCache(TOKENIZERS)
    for text in ["", "a", " a  b   c ", "x\n \n y\t z\x1c a", "it's we'll 12 été 日本   q", "a<|endoftext|>b", "end \n", *[r[1] or "" for r in ODD]]:
        assert np.frombuffer(words.ids(text), np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_languages_and_quality_on_held_out_rows(spark):
    folder = os.path.join(data_root(), "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    model = languages.fit_languages(docs.filter("doc_id % 4 != 2"))
    told = languages.identify_languages(docs.filter("doc_id % 4 = 2"), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    scored = line_quality.score_quality(docs, line_quality.fit_quality(docs, labels.filter("doc_id % 5 != 0"))).join(labels, "doc_id").filter("doc_id % 5 = 0")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_mixed_text_has_both_languages():
    a, b = np.array([0.7, 0.2, 0.1]), np.array([0.1, 0.2, 0.7])
    chosen, shares, _ = languages.mixture(np.stack([a, b]), (0.75 * a + 0.25 * b) * 3000)
    assert chosen == [0, 1] and shares == pytest.approx([0.75, 0.25], abs=0.02)
    assert languages.mixture(np.stack([a, b]), a * 3000)[0] == [0]


def test_texts_without_letters_are_unknown(spark):
    model = languages.LanguageModel([], np.zeros((0, 1 << 14)))
    rows = languages.identify_languages(spark.createDataFrame([(1, "12 !"), (2, "a")], "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in rows] == ["und", "und"]


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    evidence, ties = rng.normal(size=4), rng.normal(size=(2, 2))
    total, good = 0.0, np.zeros(4)
    for code in range(16):
        y = np.array([code >> k & 1 for k in range(4)])
        weight = np.exp((evidence * y).sum() + sum(ties[a, b] for a, b in zip(y, y[1:])))
        total, good = total + weight, good + weight * y
    chance, _ = line_quality.marginals(evidence, np.array([0, 4]), ties)
    assert chance == pytest.approx(good / total)


def test_lines_of_empty_texts():
    _, sizes, first = line_quality.line_measures(pa.array(["", "a\nb\n", None, "c"]))
    assert first.tolist() == [0, 1, 3, 4, 5] and sizes.tolist() == [1, 2, 2, 1, 1]
