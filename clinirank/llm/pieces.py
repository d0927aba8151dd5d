"""Encoding of texts as subword pieces, and decoding back.

A text is cut into the pieces whose log scores have the largest sum (unigram model, Viterbi search); pieces are found
through a double-array trie. A character that no piece covers is written as its bytes, so decoding always gives
back the text. No piece reaches past the start of a word, so each distinct word is searched once and looked up after.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.llm.texts import slices

_MARK = "▁"
_WORDS = re.compile(r" *[^ ]+| +")
_CACHED = 400_000
_CHAR_BYTES = np.array([1] * 192 + [2] * 32 + [3] * 16 + [4] * 16)


class PieceModel:
    """Pieces with log scores. ``pieces`` are (bytes, score), or (None, 0) for ids that texts never get; ``byte_ids`` are the 256 ids for bytes."""

    def __init__(self, pieces: Sequence[tuple[bytes | None, float]], byte_ids: Sequence[int]):
        self.texts = [b"" if p is None else p for p, _ in pieces]
        for value, k in enumerate(byte_ids):
            self.texts[k] = bytes([value])
        self.byte_ids = np.array(byte_ids, np.int32)
        self.scores = np.array([s for _, s in pieces])
        self.fallback = self.scores.min() - 10
        self.by_word = all(b" " not in p.lstrip(b" ") for p, _ in pieces if p)
        self._build({p: k for k, (p, _) in enumerate(pieces) if p})

    def _build(self, ids: dict[bytes, int]) -> None:
        """Node n's child by byte c is base[n] + c, if check says that it belongs to n; value is a piece's id or -1."""
        tree: dict = {}
        for piece, k in ids.items():
            node = tree
            for c in piece:
                node = node.setdefault(c, {})
            node[-1] = k
        base, check, value, queue, free = {0: 0}, {0: -2}, {}, [(0, tree)], 1
        for at, node in queue:
            value[at] = node.get(-1, -1)
            codes = [c for c in node if c >= 0]
            if not codes:
                continue
            begin = tried = max(1, free - min(codes))
            while any(begin + c in check for c in codes):
                begin += 1
            if begin - tried > 50 or len(codes) == 1:
                free = begin + min(codes)  # what lies before is nearly full: later nodes start their search here
            base[at] = begin
            check.update((begin + c, at) for c in codes)
            queue += [(begin + c, node[c]) for c in codes]
        size = max(check) + 257
        self.base, self.check, self.value = (np.full(size, x, np.int32) for x in (0, -1, -1))
        for array, filled in ((self.base, base), (self.check, check), (self.value, value)):
            array[list(filled)] = list(filled.values())

    def segment(self, words: Sequence[bytes]) -> list[bytes]:
        """The ids of each word, as 32-bit integers in bytes. All words advance together, one position at a time."""
        sizes = np.array([len(w) for w in words], np.int64)
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        data = np.frombuffer(b"".join(words[k] + b"\0" for k in order), np.uint8)
        begin = np.cumsum(sizes + 1) - sizes - 1
        best, piece, length = np.full(len(data), -np.inf), np.full(len(data), -1, np.int32), np.zeros(len(data), np.int32)
        best[begin] = 0
        for t in range(int(sizes.max(initial=0))):
            n = int(np.searchsorted(-sizes, -t, side="left"))
            here = begin[:n] + t
            open_ = best[here] > -np.inf
            here, end = here[open_], begin[:n][open_] + sizes[:n][open_]
            self._reach(best, piece, length, here, here + _CHAR_BYTES[data[here]], best[here] + self.fallback, -1)
            node, to = np.zeros(len(here), np.int32), here.copy()
            while len(here):
                child = self.base[node] + data[to]
                ok = (self.check[child] == node) & (to < end)
                here, end, node, to = here[ok], end[ok], child[ok], to[ok] + 1
                full = np.flatnonzero(self.value[node] >= 0)
                ids = self.value[node[full]]
                self._reach(best, piece, length, here[full], to[full], best[here[full]] + self.scores[ids], ids)
        return self._trace(data, begin, sizes, order, piece, length)

    @staticmethod
    def _reach(best, piece, length, start, to, score, ids) -> None:
        better = score > best[to]
        at = to[better]
        best[at], length[at] = score[better], at - start[better]
        piece[at] = ids if np.isscalar(ids) else ids[better]

    def _trace(self, data, begin, sizes, order, piece, length) -> list[bytes]:
        """Walk every word back from its end, then lay its ids out in reading order."""
        row, at, parts = np.arange(len(sizes)), begin + sizes, []
        going = sizes > 0
        row, at = row[going], at[going]
        while len(row):
            back = at - length[at]
            parts.append((row, back, piece[at], length[at]))
            going = back > begin[row]
            row, at = row[going], back[going]
        if not parts:
            return [b""] * len(sizes)
        row, start, ids, length = (np.concatenate(x) for x in zip(*parts))
        place = np.argsort(start, kind="stable")
        row, start, ids, length = row[place], start[place], ids[place], length[place]
        many = np.where(ids < 0, length, 1)
        out = np.repeat(ids, many)
        raw = out < 0
        within = np.arange(len(out)) - np.repeat(np.cumsum(many) - many, many)
        out[raw] = self.byte_ids[data[(np.repeat(start, many) + within)[raw]]]
        ends = 4 * np.cumsum(np.bincount(row, weights=many, minlength=len(sizes)).astype(np.int64))
        flat, result, before = out.astype(np.int32).tobytes(), [b""] * len(sizes), 0
        for k, end in zip(order.tolist(), ends.tolist()):
            result[k], before = flat[before:end], end
        return result

    def words(self, text: str) -> list[str]:
        """A text, with the blank that every first word gets, cut where no piece can reach across."""
        if not text:
            return []
        if not self.by_word:
            return [f" {text}"]
        return _WORDS.findall(f" {text}") if "  " in text or text[0] == " " else [f" {w}" for w in text.split(" ")]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.texts.__getitem__, ids))[1:].decode("utf-8", "replace")


class Encoder:
    """Ids of whole texts; words that were met before are looked up."""

    def __init__(self, model: PieceModel):
        self.model, self.known = model, {}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        cut = [self.model.words(t) for t in texts]
        if len(self.known) > _CACHED:
            self.known = {}
        new = list(set().union(*cut).difference(self.known))
        self.known.update(zip(new, self.model.segment([w.encode() for w in new])))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]


def load_pieces(path: str) -> PieceModel:
    """The vocabulary of a SentencePiece file.

    Files of the BPE kind store each piece's rank as its score; by Zipf's law its log probability is then about the
    negative logarithm of the rank.
    """
    import sentencepiece

    file = sentencepiece.SentencePieceProcessor(model_file=path)
    size, byte_ids, pieces = file.get_piece_size(), [0] * 256, []
    ranks = all(file.get_score(k) == math.floor(file.get_score(k)) for k in range(size))
    for k in range(size):
        piece, score = file.id_to_piece(k), file.get_score(k)
        if file.is_byte(k):
            byte_ids[int(piece[1:-1], 16)] = k
        ordinary = not (file.is_byte(k) or file.is_control(k) or file.is_unknown(k) or file.is_unused(k))
        pieces.append((piece.replace(_MARK, " ").encode(), -math.log(2 - score) if ranks else score) if ordinary else (None, 0.0))
    return PieceModel(pieces, byte_ids)


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """One row per document: ``doc_id``, ``ids``, ``n_ids`` and ``decoded``, the text made again from the ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and repeated rows are returned as often. An
    empty text has no ids; a null text has null ids and decodes to null.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for part in slices(batches, limit=2_000_000):
            texts = part.column("text").to_pylist()
            found = encoder.encode([t or "" for t in texts])
            sizes = np.array([len(f) // 4 for f in found], np.int64)
            flat = np.frombuffer(b"".join(found), np.int32)
            ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
            absent = np.array([t is None for t in texts])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=np.append(absent, False)), pa.array(flat, pa.int32()))
            decoded = [None if t is None else model.decode(flat[a:b].tolist()) for t, a, b in zip(texts, ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(sizes, pa.int64(), mask=absent), pa.array(decoded, pa.string())],
                                             ["doc_id", "ids", "n_ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, ids array<int>, n_ids long, decoded string")
