"""Toxicity of texts: logistic regression over hashed word features, learned online by FTRL-proximal.

Features are words, pairs of neighbouring words, pairs with one word between them, and the beginnings of longer words,
so that inflected and compound forms share what was learned. Every coordinate has its own learning rate, and the L1
penalty leaves few weights, which travel to all tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.llm.texts import mix, plain_words, slices

_BITS = 20
_BEGINNINGS = range(4, 9)
_MOST = 4
_KINDS = mix(np.arange(1, 16, dtype=np.uint64)) | np.uint64(1)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def word_features(text: str | None) -> np.ndarray:
    """The hashed feature at every place of a text; what occurs twice is there twice."""
    words = plain_words(text)
    own = _hashes(words)
    parts = [own, own[:-1] * _KINDS[0] + own[1:], own[:-2] * _KINDS[1] + own[2:]]
    parts += [_hashes([w[:n] for w in words if len(w) > n]) * _KINDS[n] for n in _BEGINNINGS]
    return (mix(np.concatenate(parts)) >> np.uint64(64 - _BITS)).astype(np.int32)


def counted(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features and how often each occurs, four times at most."""
    found, counts = np.unique(features, return_counts=True)
    return found, np.minimum(counts, _MOST).astype(np.int8)


@dataclass
class ToxicityModel:
    """The features whose weight isn't zero, their weights, and the score of a text without any of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _chance(score: float) -> float:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_weights(texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, rate: float = 1.0, l1: float = 4.0, passes: int = 5) -> ToxicityModel:
    """Weights from counted features and their labels, seen ``passes`` times in a fixed random order.

    ``pull`` sums the gradients less what the weights already answer for, ``power`` their squares; a weight is zero
    until its pull exceeds ``l1``, and its steps shrink as its power grows. The bias has no penalty.
    """
    pull, power = np.zeros((1 << _BITS) + 1), np.zeros((1 << _BITS) + 1)
    penalty = np.full(len(pull), l1)
    penalty[-1] = 0

    def weights(at) -> np.ndarray:
        over = np.maximum(np.abs(pull[at]) - penalty[at], 0)
        return -np.sign(pull[at]) * over * rate / (1 + np.sqrt(power[at]))

    rng = np.random.default_rng(1)
    rows = [(np.append(found, len(pull) - 1), np.append(counts, 1).astype(float)) for found, counts in texts]
    for _ in range(passes):
        for k in rng.permutation(len(rows)):
            at, values = rows[k]
            now = weights(at)
            slope = (_chance(now @ values) - toxic[k]) * values
            grown = power[at] + slope**2
            pull[at] += slope - (np.sqrt(grown) - np.sqrt(power[at])) / rate * now
            power[at] = grown
    learned = weights(slice(None))
    kept = np.flatnonzero(learned[:-1])
    return ToxicityModel(kept, learned[kept], float(learned[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> ToxicityModel | None:
    """A model from about ``sample`` labelled documents, drawn by a hash of ``doc_id``; None if there are none.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0, null ignored); an id labelled both ways counts as toxic. Only hashed
    features of the drawn documents reach the driver.
    """
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = [counted(word_features(t)) for t in part.column("text").to_pylist()]
            found, counts = ([r[k].tobytes() for r in rows] for k in (0, 1))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), pa.array(found, pa.binary()), pa.array(counts, pa.binary())],
                                             ["doc_id", "toxic", "features", "counts"])

    # The sample's size is bounded, so sending it to every task is safe.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "toxic", "text")
    rows = sorted(texts.mapInArrow(run, "doc_id long, toxic int, features binary, counts binary").collect())
    if not rows:
        return None
    return fit_weights([(np.frombuffer(r["features"], np.int32), np.frombuffer(r["counts"], np.int8)) for r in rows],
                       np.array([r["toxic"] for r in rows]))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.7) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and repeated rows are returned as often. A null or
    empty text has the score of a text without any telling word. Without a model every score is 0.5.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << _BITS)
        if model is not None:
            weights[model.features] = model.weights
        for part in slices(batches):
            scores = np.full(part.num_rows, 0.5)
            for k, text in enumerate(part.column("text").to_pylist() if model is not None else []):
                features = word_features(text)
                found, counts = counted(features[weights[features] != 0])
                scores[k] = _chance(weights[found] @ counts + model.bias)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, score double, predicted int")
