"""Text quality from its lines: a linear-chain conditional random field labels every line good or bad.

A line is described by what it is made of and by the same of its neighbours. The chain ties the labels of lines that
follow each other; the probabilities of the label "good" (forward-backward), weighted by line length, give the
document's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.llm.texts import mix, slices, text_bytes, word_hashes

_LEVELS = 8
_STEPS = 150


def _kind(c: int) -> int:
    """Capitals, digits, blanks, sentence marks, other marks, bytes of letters beyond ASCII; 0 for the rest."""
    if 65 <= c <= 90:
        return 1
    if 48 <= c <= 57:
        return 2
    if c in (9, 32):
        return 3
    if chr(c) in ".,;:'\"()-?":
        return 4
    return 5 if 32 < c < 127 and not chr(c).isalnum() else 6 if c > 127 else 0


_KINDS = np.array([_kind(c) for c in range(256)], np.uint8)


def line_measures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line of ``texts``, its length in bytes (at least 1), and the number of each text's first line.

    The measures are the shares of six kinds of bytes, the length, the bytes per word, and the share of word pairs
    that the text had before. A text without line feeds, an empty one too, is one line.
    """
    data, offsets = text_bytes(texts)
    after = np.flatnonzero(data == 10) + 1
    after = after[offsets[np.searchsorted(offsets, after)] != after]
    lines = np.append(np.sort(np.concatenate([offsets[:-1], after])), len(data))
    first = np.searchsorted(after, offsets) + np.arange(len(offsets))
    sizes = np.diff(lines)
    kinds = _KINDS[data]
    shares = [np.diff(np.append(0, np.cumsum(kinds == k))[lines]) / np.maximum(sizes, 1) for k in range(1, 7)]
    words, counts = word_hashes(data, lines)
    again = np.zeros(len(words) + 1, np.int64)
    if len(words) > 1:
        text = np.repeat(np.repeat(np.arange(len(texts)), np.diff(first)), counts).astype(np.uint64)
        pairs = mix(words[:-1] * np.uint64(3) + words[1:] + text[1:] * np.uint64(0x9E3779B97F4A7C15))
        new = np.zeros(len(pairs), bool)
        new[np.unique(pairs, return_index=True)[1]] = True
        again[2:] = np.cumsum(~new)
    ends = np.cumsum(counts)
    repeated = (again[ends] - again[ends - counts]) / np.maximum(counts, 1)
    measures = np.stack([*shares, np.log1p(sizes), sizes / np.maximum(counts, 1), repeated], axis=1)
    return measures.astype(np.float32), np.maximum(sizes, 1), first[: len(texts) + 1]


@dataclass
class LineModel:
    """``cuts`` turn measures into levels; ``weights`` are those of each measure's level in the line before, the line and the next; ``ties`` those of label pairs."""

    cuts: np.ndarray
    weights: np.ndarray
    ties: np.ndarray

    def levels(self, measures: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, m) for c, m in zip(self.cuts, measures.T)], axis=1)

    def evidence(self, levels: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """How much each line and its neighbours speak for "good"; ``inside``: it continues the text of the line before."""
        before, own, after = (sum(w[k][levels[:, k]] for k in range(levels.shape[1])) for w in self.weights)
        own[1:] += np.where(inside[1:], before[:-1], 0)
        own[:-1] += np.where(inside[1:], after[1:], 0)
        return np.clip(own, -30, 30)


def marginals(evidence: np.ndarray, first: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each line is good, and how often each pair of labels is expected to follow each other."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    weight, pull = np.exp(ties), np.exp(evidence)
    ahead, behind = np.empty(len(evidence)), np.full(len(evidence), 0.5)
    live = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(int(sizes.max(initial=0)))]
    for t, n in enumerate(live):
        at = begin[:n] + t
        p = ahead[at - 1] if t else None
        bad, good = (1, pull[at]) if p is None else ((1 - p) * weight[0, 0] + p * weight[1, 0], pull[at] * ((1 - p) * weight[0, 1] + p * weight[1, 1]))
        ahead[at] = good / (good + bad)
    for t in range(len(live) - 2, -1, -1):
        at = begin[: live[t + 1]] + t
        q, e = behind[at + 1], pull[at + 1]
        bad, good = ((1 - q) * weight[y, 0] + q * e * weight[y, 1] for y in (0, 1))
        behind[at] = good / (good + bad)
    both = ahead * behind
    follows = np.ones(len(evidence), bool)
    follows[first[:-1]] = False
    at = np.flatnonzero(follows)
    left = np.stack([1 - ahead[at - 1], ahead[at - 1]])
    right = np.stack([1 - behind[at], behind[at] * pull[at]])
    joint = left[:, None] * weight[:, :, None] * right[None]
    return both / (both + (1 - ahead) * (1 - behind)), (joint / joint.sum(axis=(0, 1))).sum(axis=2)


def _inside(first: np.ndarray) -> np.ndarray:
    inside = np.ones(first[-1], bool)
    inside[first[:-1]] = False
    return inside


def fit_lines(measures: np.ndarray, first: np.ndarray, good: np.ndarray) -> LineModel:
    """Weights under which the lines of good texts are likeliest good and those of others bad (gradient ascent, Adam)."""
    cuts = np.quantile(measures, np.linspace(0, 1, _LEVELS + 1)[1:-1], axis=0).T
    model = LineModel(cuts, np.zeros((3, len(cuts), _LEVELS)), np.zeros((2, 2)))
    levels, inside, sizes = model.levels(measures), _inside(first), np.diff(first)
    labels = np.repeat(good, sizes).astype(float)
    seen = np.array([[(sizes[~good] - 1).sum(), 0], [0, (sizes[good] - 1).sum()]], float)
    size, speed = [np.zeros_like(model.weights), np.zeros_like(model.ties)], [np.zeros_like(model.weights), np.zeros_like(model.ties)]
    for step in range(1, _STEPS + 1):
        chance, expected = marginals(model.evidence(levels, inside), first, model.ties)
        miss = labels - chance
        sides = np.append(np.where(inside[1:], miss[1:], 0), 0), miss, np.append(0, np.where(inside[1:], miss[:-1], 0))
        slope = np.array([[np.bincount(levels[:, k], side, _LEVELS) for k in range(len(cuts))] for side in sides])
        for k, (value, grad) in enumerate(((model.weights, slope), (model.ties, seen - expected))):
            grad = grad / len(labels) - 1e-4 * value
            speed[k] = 0.9 * speed[k] + 0.1 * grad
            size[k] = 0.99 * size[k] + 0.01 * grad**2
            value += 0.1 * speed[k] / (1 - 0.9**step) / (np.sqrt(size[k] / (1 - 0.99**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> LineModel | None:
    """A model from about ``sample`` labelled documents, drawn by a hash of ``doc_id``; None if there are none.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored). Only measures of lines reach the driver.
    """
    known = labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL")
    share = min(1.0, sample / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).groupBy("doc_id").agg(F.max("quality").alias("quality"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            measures, _, first = line_measures(part.column("text"))
            rows = [measures[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.array(rows, pa.binary())], ["doc_id", "quality", "measures"])

    # The sample's size is bounded, so sending it to every task is safe.
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
    rows = sorted(texts.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality int, measures binary").collect())
    if not rows:
        return None
    parts = [np.frombuffer(r["measures"], np.float32).reshape(-1, 9) for r in rows]
    return fit_lines(np.concatenate(parts), np.cumsum([0, *map(len, parts)]), np.array([r["quality"] == 1 for r in rows]))


def score_quality(docs: DataFrame, model: LineModel | None, threshold: float = 0.3) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``good_lines``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and repeated rows are returned as often. A null
    text counts as an empty line. Without a model every score is 0.5.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            if model is None:
                scores, lines = np.full(part.num_rows, 0.5), np.zeros(part.num_rows, np.int64)
            else:
                measures, sizes, first = line_measures(part.column("text"))
                chance, _ = marginals(model.evidence(model.levels(measures), _inside(first)), first, model.ties)
                scores = np.add.reduceat(chance * sizes, first[:-1]) / np.add.reduceat(sizes, first[:-1])
                lines = np.add.reduceat((chance >= 0.5).astype(np.int64), first[:-1])
            scores = np.clip(scores, 0, 1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32)), pa.array(lines)],
                                             ["doc_id", "score", "predicted", "good_lines"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, score double, predicted int, good_lines long")
