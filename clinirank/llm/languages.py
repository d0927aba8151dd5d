"""The languages of a text, as a mixture: how much of it each known language explains.

A language is a distribution of letter trigrams. Expectation-maximisation finds the proportions of a set of
languages under which a text's trigrams are likeliest; a language joins the set only if it raises the likelihood by
more than a penalty for one more parameter (the Bayesian information criterion).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.llm.texts import slices, text_bytes

UNKNOWN = "und"
_BITS = 14
_STEPS = 25
#: Text counted at a time; each byte takes some 20 bytes meanwhile.
_TEXT_BYTES = 1_000_000
#: Letters stay, every other ASCII character counts as a blank.
_LETTERS = np.array([c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)], np.uint32)


@dataclass
class LanguageModel:
    """Names of the languages, and the probability of each trigram bucket by language."""

    names: list[str]
    grams: np.ndarray


def gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The trigram bucket at every byte of lower-cased texts (0: none there), and where each text starts."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    letters = _LETTERS[data]
    grams = np.zeros(len(data), np.uint16)
    if len(data) > 2:
        joint = letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:]
        hashed = (joint * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
        grams[:-2] = np.where(joint == 0x202020, 0, np.maximum(hashed, 1))
        for end in offsets[1:]:
            grams[max(0, end - 2): end] = 0
    return grams, offsets


def fit_languages(labelled: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Trigram distributions of every language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    About ``per_language`` whole documents of each language, drawn by a hash of doc_id, are counted; languages with
    fewer are counted in full. Rows without a text or language are ignored.
    """
    rows = labelled.filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.zeros((0, 1 << _BITS)))
    share = F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, per_language / sizes[n]))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), 1 << _BITS), np.int64)
        for part in slices(batches, limit=_TEXT_BYTES):
            grams, offsets = gram_buckets(part.column("text"))
            for lang, a, b in zip(part.column("lang").to_pylist(), offsets[:-1], offsets[1:]):
                total[names.index(lang)] += np.bincount(grams[a:b], minlength=1 << _BITS)
        lang, gram = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.int32()), pa.array(gram, pa.int32()), pa.array(total[lang, gram], pa.int64())],
                                         ["language", "gram", "n"])

    counts = rows.filter(drawn).select("text", "lang").mapInArrow(count, "language int, gram int, n long")
    table = counts.groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    grams = np.full((len(names), 1 << _BITS), 0.1)
    grams[table["language"], table["gram"]] += table["n"]
    return LanguageModel(names, grams / grams.sum(axis=1, keepdims=True))


def mixture(grams: np.ndarray, counts: np.ndarray) -> tuple[list[int], np.ndarray, float]:
    """The chosen languages of one text, their proportions, and how sure the choice of the first one is.

    ``grams`` holds the probabilities of the text's distinct trigrams by language, ``counts`` how often each occurs.
    """
    total = counts.sum()
    single = np.log(grams) @ counts / 3  # trigrams overlap threefold, so a third of them is independent evidence
    first = int(np.argmax(single))
    sure = 1 / np.exp(np.maximum(single - single[first], -700)).sum()
    chosen, shares, reached = [first], np.ones(1), single[first]
    while len(chosen) < len(grams):
        gain = grams @ (counts / (shares @ grams[chosen])) / total  # over 1: adding the language raises the likelihood
        gain[chosen] = 0
        if gain.max() <= 1.02:
            break
        trial = [*chosen, int(np.argmax(gain))]
        part, weights = grams[trial], np.append(shares * 0.8, 0.2)
        for _ in range(_STEPS):
            weights = weights * (part @ (counts / (weights @ part))) / total
        level = np.log(weights @ part) @ counts / 3
        if level - reached <= 0.5 * np.log(total) + 2:
            break
        chosen, shares, reached = trial, weights, level
    order = np.argsort(-shares, kind="stable")
    return [chosen[k] for k in order], shares[order], float(sure)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` and ``languages``, the mixture as name:share.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and repeated rows are returned as often.
    ``lang_pred`` is the language with the largest share and ``score`` that share times the confidence in it. A text
    that is null or has no letter is ``und`` with score 0; so is every text if the model knows no language.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=_TEXT_BYTES):
            texts = part.column("text")
            grams, offsets = gram_buckets(texts)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_pylist()
            names, scores, mixes = [], [], []
            for a, b, known in zip(offsets[:-1], offsets[1:], lettered):
                if not known or not model.names:
                    names.append(UNKNOWN), scores.append(0.0), mixes.append("")
                    continue
                counts = np.bincount(grams[a:b], minlength=1 << _BITS)
                counts[0] = 0
                seen = np.flatnonzero(counts)
                if not len(seen):
                    seen, counts = np.zeros(1, int), np.ones(1)
                languages, shares, sure = mixture(model.grams[:, seen], counts[seen])
                names.append(model.names[languages[0]])
                scores.append(min(1.0, float(shares[0]) * sure))
                mixes.append(",".join(f"{model.names[k]}:{s:.3f}" for k, s in zip(languages, shares)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(mixes, pa.string())],
                                             ["doc_id", "lang_pred", "score", "languages"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(run, "doc_id long, lang_pred string, score double, languages string")
