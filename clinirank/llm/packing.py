"""Documents packed into training sequences of a fixed length, as few as possible.

A document longer than a sequence is cut into whole sequences and one shorter first piece, so only pieces below the
limit need packing. A grouping genetic algorithm packs them: a child takes well-filled sequences whole from one
parent, drops those of the other parent that hold the same pieces, and puts what was displaced where it fits best.
Pieces are dealt into blocks of bounded size; for each block several islands evolve apart and send their best packing on.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.llm.texts import slices, store

BLOCK_PIECES = 16_384
ISLANDS = 3
ROUNDS = 2
CHILDREN = 6
_CACHED = 500_000
#: How byte-level BPE vocabularies of this kind split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END = "<|endoftext|>"
_BLANK_PAIR = re.compile(r"\s ")
_WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class WordCache(dict):
    """Token ids by word, as 32-bit integers in bytes; a word is encoded when it is first met."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self._encode = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_END: len(ranks)}).encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED:
            self.clear()
        self[word] = ids = array("I", self._encode(word, allowed_special="all")).tobytes()
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a text. Tokens never reach from a word into the blank after it, so words are encoded alone."""
        if _END in text:
            return array("I", self._encode(text, allowed_special="all")).tobytes()
        if _BLANK_PAIR.search(text):
            return b"".join(map(self.__getitem__, _WORDS.findall(text)))
        first, blank, rest = text.partition(" ")
        return self[first] + b"".join([self[f" {w}"] for w in rest.split(" ")]) if blank else self[first] if text else b""


def cut_pieces(docs: DataFrame, folder: str, limit: int = 1024, end_id: int = 2) -> DataFrame:
    """Every document's token ids, ended by ``end_id``, cut into pieces of at most ``limit``; only the first may be shorter."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last = WordCache(folder), array("I", [end_id]).tobytes()
        for part in slices(batches):
            rows = []
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = words.ids(text or "") + last
                total = len(ids) // 4
                cuts = [0, *range(total % limit or limit, total + 1, limit)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[4 * a: 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], items: list[int], place: np.ndarray, free: dict[int, list[int]], bins: int, limit: int) -> int:
    """Put each of ``items``, longest first, into the fullest sequence with room; returns the number of sequences.

    ``free`` lists the sequences by room left. Bit r of one integer says whether any has room r, so the smallest
    sufficient room is its lowest set bit from the item's size on.
    """
    rooms = sum(1 << r for r, held in free.items() if held)
    for item in sorted(items, key=lambda k: -sizes[k]):
        size = sizes[item]
        above = rooms >> size
        if above:
            room = size + (above & -above).bit_length() - 1
            held = free[room]
            target = held.pop()
            if not held:
                rooms ^= 1 << room
        else:
            room, target, bins = limit, bins, bins + 1
        place[item] = target
        if left := room - size:
            free.setdefault(left, []).append(target)
            rooms |= 1 << left
    return bins


def cross(sizes: np.ndarray, one: np.ndarray, other: np.ndarray, limit: int, rng: np.random.Generator) -> np.ndarray:
    """A child of two packings, each an array with the sequence of every piece."""
    fill = np.bincount(one, weights=sizes)
    taken = (fill >= limit - rng.integers(0, 3)) & (rng.random(len(fill)) < rng.uniform(0.5, 0.95))
    given = taken[one]
    rest_fill = np.bincount(other, weights=sizes)
    dropped = (rest_fill < limit) & (rng.random(len(rest_fill)) < 0.7)
    dropped[other[given]] = True
    loose = dropped[other] & ~given
    child = np.full(len(sizes), -1)
    _, child[given] = np.unique(one[given], return_inverse=True)
    bins = int(child.max(initial=-1)) + 1
    stays = ~given & ~loose
    kept, where = np.unique(other[stays], return_inverse=True)
    child[stays] = where + bins
    free: dict[int, list[int]] = {}
    for k, room in enumerate((limit - rest_fill[kept]).astype(int).tolist()):
        if room:
            free.setdefault(room, []).append(bins + k)
    best_fit(sizes.tolist(), np.flatnonzero(loose).tolist(), child, free, bins + len(kept), limit)
    return child


def _worth(sizes: np.ndarray, packing: np.ndarray) -> tuple[int, float]:
    """Fewer sequences are better, then more uneven ones, whose room lies together."""
    return -int(packing.max()) - 1, float((np.bincount(packing, weights=sizes) ** 2).sum())


def evolve(sizes: np.ndarray, packings: list[np.ndarray], limit: int, seed: int) -> np.ndarray:
    """The best packing after some children, starting from ``packings`` and best-fit ones. Ends early at the least possible number."""
    rng, least = np.random.default_rng(seed), -int(-sizes.sum() // limit)
    if not packings:
        for noise in (0, 0.02, 0.05):
            packing, order = np.zeros(len(sizes), np.int64), np.argsort(-sizes * (1 + noise * rng.random(len(sizes))))
            # Noisy sizes only change the order in which pieces are placed.
            free: dict[int, list[int]] = {}
            bins = 0
            for run in np.array_split(order, 1 if not noise else 8):
                bins = best_fit(sizes.tolist(), run.tolist(), packing, free, bins, limit)
            packings.append(packing)
            if bins == least:
                return packing
    for _ in range(CHILDREN):
        packings.sort(key=lambda p: _worth(sizes, p), reverse=True)
        if packings[0].max() + 1 == least:
            break
        a, b = rng.permutation(min(3, len(packings)))[:2] if len(packings) > 1 else (0, 0)
        packings = packings[:4] + [cross(sizes, packings[a], packings[b], limit, rng)]
    return max(packings, key=lambda p: _worth(sizes, p))


def pack_pieces(pieces: DataFrame, limit: int = 1024) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``piece`` and ``length``) with a ``sequence_id`` and the ``offset`` there."""
    columns = pieces.columns
    # The row number is stored with the piece, so that rows repeating a document stay apart and a lost task finds them again.
    pieces = store(pieces.select(F.monotonically_increasing_id().alias("row"), "*"), "pieces")
    short = pieces.filter(F.col("length") < limit)
    blocks = 1 + short.count() // BLOCK_PIECES
    dealt = short.select("row", "length", F.pmod(F.xxhash64("doc_id", "row"), F.lit(blocks)).cast("int").alias("block"))
    state = "block int, island int, rows binary, sizes binary, packing binary"

    def begin(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row")
        return pa.table({"block": rows.column("block")[:1], "rows": [rows.column("row").to_numpy().tobytes()], "sizes": [rows.column("length").to_numpy().tobytes()]})

    def step(number: int):
        def run(rows: pa.Table) -> pa.Table:
            """One island's next packing, for itself and for its neighbour."""
            first = rows.slice(0, 1).to_pylist()[0]
            sizes = np.frombuffer(first["sizes"], np.int64)
            arrived = sorted(x for x in rows.column("packing").to_pylist() if x)
            best = evolve(sizes, [np.frombuffer(x, np.int64) for x in arrived], limit, (first["block"] * ISLANDS + first["island"]) * ROUNDS + number)
            goes = [first["island"]] + ([(first["island"] + 1) % ISLANDS] if number + 1 < ROUNDS else [])
            return pa.table({"block": pa.array([first["block"]] * len(goes), pa.int32()), "island": pa.array(goes, pa.int32()),
                             "rows": [first["rows"]] * len(goes), "sizes": [first["sizes"]] * len(goes), "packing": [best.tobytes()] * len(goes)})
        return run

    world = dealt.groupBy("block").applyInArrow(begin, "block int, rows binary, sizes binary").select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "rows", "sizes", F.lit(None).cast("binary").alias("packing"))
    for number in range(ROUNDS):
        world = world.groupBy("block", "island").applyInArrow(step(number), state)

    def finish(rows: pa.Table) -> pa.Table:
        """The best island's packing as one row per piece."""
        sizes = np.frombuffer(rows.column("sizes")[0].as_py(), np.int64)
        best = max((np.frombuffer(x, np.int64) for x in sorted(rows.column("packing").to_pylist())), key=lambda p: _worth(sizes, p))
        order = np.argsort(best, kind="stable")
        ends, where = np.cumsum(sizes[order]), best[order]
        first = np.searchsorted(where, where)
        offsets = ends - sizes[order] - (ends - sizes[order])[first]
        block = rows.column("block")[0].as_py()
        return pa.table({"at": np.frombuffer(rows.column("rows")[0].as_py(), np.int64)[order], "sequence_id": where * blocks + block, "offset": offsets})

    placed = world.groupBy("block").applyInArrow(finish, "at long, sequence_id long, offset long")
    packed = short.join(placed, F.col("row") == F.col("at")).select(*columns, "sequence_id", "offset")
    # Full pieces are sequences of their own, with negative ids.
    whole = pieces.filter(F.col("length") == limit).select(*columns, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(whole)


def pack_documents(docs: DataFrame, folder: str, limit: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty and gives one piece with the end id alone); other
    columns are ignored, and repeated rows are packed as often. ``folder`` holds the tokenizer files, on every machine.
    """
    return pack_pieces(cut_pieces(docs, folder, limit, end_id), limit)
