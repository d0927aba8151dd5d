"""Helpers shared by the text jobs: bounded slices of Arrow batches, word hashes and stored intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clinirank.session import work_path

SLICE_BYTES = 4_000_000
_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Every byte as it stands in a word, or a blank if it never does.
_WORD_BYTES = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c >= 128 else 32 for c in range(256))
_MULTIPLIERS = np.random.default_rng(20240501).integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, so lost executors never recompute what it took."""
    path = work_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``limit`` bytes of text; a longer text has a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (one more entry than texts). Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: longest runs of ASCII letters, digits and characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z lower-cased, and the number of words of each text.

    Words are the longest runs without blank, tab, line feed, vertical tab, form feed or carriage return.
    """
    n_texts = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(n_texts, np.int64)
    upper = (data >= 65) & (data <= 90)
    data = np.where(upper, data + 32, data).astype(np.uint8)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at_start = offsets[:-1][offsets[:-1] < len(data)]
    begins[at_start] = inside[at_start]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(n_texts, np.int64)
    data, inside = data[starts[0]:], inside[starts[0]:]
    place = starts - starts[0]
    within = np.arange(len(data), dtype=np.int64) - np.repeat(place, np.diff(np.append(place, len(data))))
    factor = _MULTIPLIERS[within & 4095]
    if within.max() > 4095:
        factor = factor * (2 * (within >> 12) + 1).astype(np.uint64)
    values = np.where(inside, (data.astype(np.uint64) + np.uint64(1)) * factor, np.uint64(0))
    words = mix(np.add.reduceat(values, place))
    return words, np.diff(np.searchsorted(starts, offsets))


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words; a shorter text has one run, all its words."""
    words, counts = word_hashes(data, offsets)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size if len(runs) else 0):
        runs += words[k: k + len(runs)] * factors[k]
    runs = mix(runs)
    out, at = [], 0
    for n in counts.tolist():
        if n >= size:
            out.append(np.unique(runs[at: at + n - size + 1]))
        elif n:
            out.append(mix(np.sum(words[at: at + n] * factors[:n], keepdims=True) + np.uint64(n)))
        else:
            out.append(np.zeros(0, np.uint64))
        at += n
    return out
