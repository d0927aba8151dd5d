"""Drawing documents so that the sample resembles a target set of texts.

Runs of words fall into hashed buckets. A bucket gains by how much more often the target texts hit it than the corpus
does; a document's weight is the sum of its runs' gains. Weights plus Gumbel noise, ranked, draw documents without
replacement in proportion to their importance.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clinirank.llm.texts import plain_words, slices, store
from clinirank.operators.numbering import dense_sequence


def word_runs(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words, joined by one blank, repeats included."""
    runs = list(words)
    for n in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[k:] for k in range(n))))
    return runs


class RunTable:
    """An open-addressed table that gives every distinct run of a batch one slot.

    ``slots`` holds the slot of each occurrence, ``bucket`` and ``count`` each slot's bucket and how often it occurs.
    Runs are told apart by their 64-bit hash and then by their bytes, so runs whose hashes are equal stay apart.
    """

    def __init__(self, runs: list[bytes], buckets: int, hashes: np.ndarray | None = None):
        keys = np.fromiter(map(xxh64_intdigest, runs), np.uint64, len(runs)) if hashes is None else hashes
        names = np.empty(len(runs), object)
        names[:] = runs
        size = 2 << len(runs).bit_length()
        owner = np.full(size, -1, np.int64)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        left = np.arange(len(runs))
        while len(left):
            at = self.slots[left]
            free = owner[at] < 0
            owner[at[free]] = left[free]
            holder = owner[at]
            same = keys[holder] == keys[left]
            same[same] = (names[holder[same]] == names[left[same]]).astype(bool)
            left = left[~same]
            self.slots[left] = (self.slots[left] + 1) & (size - 1)
        used = np.flatnonzero(owner >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[used] = np.fromiter(map(zlib.crc32, names[owner[used]]), np.int64, len(used)) % buckets
        self.count = np.bincount(self.slots, minlength=size)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all ``texts`` (column ``text``) fall into each bucket."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in slices(batches):
            table = RunTable([r for t in part.column("text").to_pylist() for r in word_runs(plain_words(t), longest)], buckets)
            np.add.at(total, table.bucket, table.count)
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(total[hit])], ["bucket", "n"])

    counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[counts["bucket"]] = counts["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths: the logarithm of its share of the target over its share of the corpus, both plus one."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_features`` (word runs) and ``weight``, the sum of their gains."""
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = [plain_words(t) for t in part.column("text").to_pylist()]
            runs = [word_runs(w, longest) for w in words]
            table = RunTable([r for of_text in runs for r in of_text], len(gains))
            sizes = np.fromiter(map(len, runs), np.int64, len(runs))
            ends = np.cumsum(sizes)
            reached = np.append(0, np.cumsum(gains[table.bucket][table.slots]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(map(len, words), pa.int64()), pa.array(sizes), pa.array(reached[ends] - reached[ends - sizes])],
                                             ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10, least_words: int = 20,
             seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words so that they resemble the texts of ``target``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` (the weight plus noise that
    depends on ``seed`` and ``doc_id`` alone, in thousandths) and ``rank``, the drawn ones' place by score, equal scores
    by smaller ``doc_id``; null for those not drawn. ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other
    columns are ignored. A null or empty text has no words and weight 0. Rows without an id share one noise and come
    last among equals. An empty target leaves all buckets to their share of the corpus alone.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = store(importance(docs, gains, longest).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))), "importance")
    able = scored.filter(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("weight").desc(), F.col("n_features")]
    ranked = dense_sequence(able, order, out="rank").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
