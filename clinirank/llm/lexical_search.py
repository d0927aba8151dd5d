"""Ranked search of documents by words, exact to the last place.

Documents are taken in slices. In each slice every term's list of documents is cut into blocks of similar ones, and a
block's summary holds the highest value that any of its documents has for each term. The summary of a block bounds the
score of everything in it, so a block is passed over only if none of its documents can reach the best found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.llm.texts import plain_words, slices, store
from clinirank.operators.ranking import top_k_per_group

_CELLS = 4_000_000
_BLOCK = 32
_SKETCH = 32
_NO_ID = np.iinfo(np.int64).max


def term_counts(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """For every document with a word: ``doc_id``, ``n`` (its words), and ``terms`` and ``counts``, which of ``terms`` it has and how often."""
    number = {t: k for k, t in enumerate(terms)}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, found, offsets = [], [], [0]
            for text in part.column("text").to_pylist():
                words = plain_words(text)
                held = np.fromiter(map(number.get, words, repeat(-1)), np.int32, len(words))
                found.append(np.unique(held[held >= 0], return_counts=True))
                sizes.append(len(words))
                offsets.append(offsets[-1] + len(found[-1][0]))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([f[k] for f in found]).astype(np.int32))) for k in (0, 1)]
            out = pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])
            yield out.filter(pc.greater(out.column("n"), 0))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class Slice:
    """Some documents with the value of every term in each: ``values`` has a row per document and a column per term."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.top = values.max(axis=0, initial=0)
        column, self.row = np.nonzero(values.T)
        self.begin = np.searchsorted(column, np.arange(values.shape[1] + 1))
        sketch = values.astype(np.float32) @ np.random.default_rng(7).normal(size=(values.shape[1], _SKETCH)).astype(np.float32)
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)

    def blocks(self, term: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The documents that have ``term``, in blocks around every 32nd of them by likeness, and the blocks' summaries."""
        held = self.row[self.begin[term]: self.begin[term + 1]]
        nearest = np.argmax(self.sketch[held] @ self.sketch[held[::_BLOCK]].T, axis=1)
        order = np.argsort(nearest, kind="stable")
        starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        return np.split(held[order], starts[1:]), np.maximum.reduceat(self.values[held[order]], starts, axis=0)


class Best:
    """The ``k`` best documents found for one query: highest score first, equal scores by smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def bar(self) -> int:
        """The lowest score that may still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        high = scores >= self.bar
        scores, ids = np.append(self.scores, scores[high]), np.append(self.ids, ids[high])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def search_slice(part: Slice, ids: np.ndarray, queries: list[np.ndarray], best: list[Best]) -> None:
    """Enter the documents of a slice that belong to the best ones of each query (an array of its terms) into ``best``.

    Terms are taken from the most telling one down. Once all terms left cannot lift a document to the bar together, no
    document without the earlier terms can enter, and the query is done.
    """
    asking: dict[int, list[int]] = {}
    for q, terms in enumerate(queries):
        for t in terms.tolist():
            asking.setdefault(t, []).append(q)
    reach = [int(part.top[terms].sum()) for terms in queries]
    seen = np.zeros((len(queries), len(ids)), bool)
    for t in sorted(asking, key=lambda t: -part.top[t]):
        wanting = [q for q in asking[t] if part.top[t] and reach[q] >= best[q].bar]
        blocks, summaries = part.blocks(t) if wanting else ([], None)
        for q in wanting:
            bounds = summaries[:, queries[q]].sum(axis=1)
            for b in np.argsort(-bounds):
                if bounds[b] < best[q].bar:
                    break
                new = blocks[b][~seen[q, blocks[b]]]
                seen[q, new] = True
                best[q].add(part.values[np.ix_(new, queries[q])].sum(axis=1), ids[new])
        for q in asking[t]:
            reach[q] -= int(part.top[t])


def _search(docs: DataFrame, items: list[tuple[int | None, set[bytes]]], k: int, length: int, saturation: int) -> DataFrame:
    """The best documents of each of ``items``, without ranks; every task returns at most ``k`` for each."""
    terms = sorted(set().union(*(words for _, words in items)))
    held = store(term_counts(docs, terms), "terms")
    total = held.agg(F.count("*").alias("n"), F.sum("n").alias("words")).first()
    holding = dict(held.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    n, words = total["n"], total["words"]
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(terms))], np.int64)
    number = {t: j for j, t in enumerate(terms)}
    queries = [np.array(sorted(number[w] for w in held_words), np.int64) for _, held_words in items]
    names = pa.array([item for item, _ in items], pa.int64())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        most = max(1, _CELLS // max(1, len(terms)))
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                part = batch.slice(at, most)
                sizes = part.column("n").to_numpy()
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("terms")).to_numpy())
                term, count = (pc.list_flatten(part.column(c)).to_numpy().astype(np.int64) for c in ("terms", "counts"))
                long = 100 - length + length * sizes * n // words
                values = np.zeros((part.num_rows, len(terms)), np.int64)
                values[row, term] = weights[term] * (1_000_000_000 * count // (1000 * count + saturation * long[row]))
                search_slice(Slice(values), pc.fill_null(part.column("doc_id"), _NO_ID).to_numpy(), queries, best)
        item = np.repeat(np.arange(len(queries)), [len(b.ids) for b in best])
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *(getattr(b, c) for b in best)]) for c in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays([names.take(pa.array(item)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], ["item_id", "doc_id", "score"])

    return held.select("doc_id", "n", "terms", "counts").mapInArrow(run, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, length: int = 90, saturation: int = 8, at_once: int = 500) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored. A document
    scores by each word of the item it has, rare words more, repeats less and less (``saturation``), long documents less
    (``length``, in per cent). All scores are whole numbers, so they don't depend on the order of work. Equal scores rank by
    smaller ``doc_id``, null last; a document that stands there twice is found twice. Items with the same id count as one
    item with the words of all. Items without words find nothing, nor do documents without any. Items are searched in
    groups of about ``at_once``, each over all documents, so that what travels to the tasks stays bounded.
    """
    groups = 1 + items.count() // at_once
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    found = None
    for g in range(groups):
        words: dict[int | None, set[bytes]] = {}
        for item in items.filter(group == g).select(F.col("item_id").cast("long").alias("item_id"), "text").toLocalIterator():
            words.setdefault(item["item_id"], set()).update(plain_words(item["text"]))
        part = _search(docs, list(words.items()), k, length, saturation)
        found = part if found is None else found.unionByName(part)
    ranked = top_k_per_group(found, ["item_id"], [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], k)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
