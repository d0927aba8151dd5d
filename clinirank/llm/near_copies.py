"""Groups of nearly equal documents: an exact Jaccard self-join on word shingles by parity sketches.

A document is the set of its distinct shingle hashes. The range of hashes is cut into blocks, and each block's
sketch is the XOR of the hashes in it, so one differing shingle changes at most one block: the number of differing
blocks is a lower bound of the symmetric difference. Two sets similar enough to be linked differ in at most d
shingles, d following from their sizes. With more than d blocks filled, at least one filled block must then be
equal (pigeonhole), so joining equal blocks within bands of similar size finds every link. The first filled block
that is equal has at most d others before it, so the first d + 1 filled blocks of each set are enough. Each pair found
is verified on the whole shingle sets, for which texts are moved: they take much less space than the hashes.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinirank.llm.components import connected_components
from clinirank.llm.texts import mix, shingle_hashes, slices, store, text_bytes

BUCKET_KEYS = 300_000
#: Words of 64 bits in a set's bit sketches: a narrow one to compare within crowds, a wide one to test each pair found.
NARROW, WIDE = 8, 32
#: A list of candidates up to this size is sent to every task; a longer one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000
_FLUSH = 500_000
#: Text hashed at a time. Each byte takes some 50 bytes while its words are hashed, in every task of an executor.
_TEXT_BYTES = 500_000
#: Bytes of a key that are compared within a bucket. Sets that meet by chance are told apart when they are verified.
_KEY_BYTES = 5


def _edges(percent: int, largest: int) -> list[int]:
    """Limits of the size bands: two sets that can be linked lie in the same band or in neighbouring ones."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(edges[-1] * 100 // percent + 1)
    return edges + [edges[-1] * 100 // percent + 1, 0]


def _set_id(tokens: np.ndarray) -> int:
    """A 64-bit name of a set of hashes, equal for equal sets."""
    return int(mix(np.add.reduce(mix(tokens + np.uint64(1)), keepdims=True) + np.uint64(len(tokens)))[0].astype(np.int64))


def block_keys(tokens: np.ndarray, edges: list[int], percent: int) -> np.ndarray:
    """The keys under which a set of hashes (sorted, distinct) meets every set it can be linked with."""
    band, keys = bisect_right(edges, len(tokens), hi=len(edges) - 1) - 1, []
    for level in (band, band + 1):
        apart = 2 * (edges[level + 1] - 1) * (100 - percent) // (100 + percent)
        if not apart:
            continue
        # Some blocks stay empty: with a quarter more than 'apart', the sets of a band nearly always fill enough.
        blocks = apart + 4 + apart // 4
        block = ((tokens >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        seed = np.uint64(level + 1) << np.uint64(40)
        keys.append(mix(np.bitwise_xor.reduceat(tokens, first) + mix(block[first] + seed))[: apart + 1])
        if len(first) <= apart:
            # Too few filled blocks for the pigeonhole argument: such sets meet under one key of their own.
            keys.append(mix(np.array([seed], np.uint64)))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def bit_sketch(tokens: np.ndarray, words: int) -> np.ndarray:
    """Bits that each hash flips one of: the sketches of two sets differ in no more bits than the sets in hashes."""
    bits = np.bincount((tokens & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _summaries(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=_TEXT_BYTES):
            sets = shingle_hashes(*text_bytes(part.column("text")), words)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_id(s) for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "set_id"])
    return run


def _packed(values: np.ndarray, width: int = 8) -> bytes:
    """The lowest ``width`` bytes of all values, first bytes first: bytes that hardly vary then compress to nothing."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1)[:, :width].T).tobytes()


def _unpacked(data: pa.Buffer, width: int = 8) -> np.ndarray:
    parts = np.frombuffer(data, np.uint8).reshape(width, -1)
    values = np.zeros((parts.shape[1], 8), np.uint8)
    values[:, :width] = parts.T
    return values.view(np.uint64).ravel()


def _keyed_blocks(words: int, percent: int, largest: int, buckets: int):
    edges = _edges(percent, largest)

    def packed(ids: list[int], keys: list[np.ndarray]) -> pa.RecordBatch:
        """One row per bucket: the documents with keys there, how many each has, and the keys."""
        flat, owner = np.concatenate(keys), np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        bucket = ((flat >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        order = np.argsort(bucket, kind="stable")
        flat, owner, bucket, names = flat[order], owner[order], bucket[order], np.array(ids, np.int64)
        rows = []
        cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(flat))
        for a, b in zip(cuts[:-1], cuts[1:]):
            own, n = np.unique(owner[a:b], return_counts=True)
            rows.append((int(bucket[a]), _packed(names[own]), _packed(n.astype(np.int64), 4), _packed(flat[a:b], _KEY_BYTES)))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))],
                                          ["bucket", "docs", "counts", "keys"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, ids, keys, held = set(), [], [], 0
        for part in slices(batches, limit=_TEXT_BYTES):
            for doc, tokens in zip(part.column("doc_id").to_pylist(), shingle_hashes(*text_bytes(part.column("text")), words)):
                if len(tokens) and (name := _set_id(tokens)) not in seen:
                    seen.add(name)
                    if len(own := block_keys(tokens, edges, percent)):
                        ids.append(doc)
                        keys.append(own)
                        held += len(own)
            if held >= _FLUSH:
                yield packed(ids, keys)
                ids, keys, held = [], [], 0
        if held:
            yield packed(ids, keys)
    return run


def _meet(rows: pa.Table) -> pa.Table:
    """The documents that have a key in common, listed under one number for each group of them, with the group's size."""
    def joined(name: str, width: int = 8) -> np.ndarray:
        return np.concatenate([_unpacked(x.as_buffer(), width) for x in rows.column(name)])

    keys, names = joined("keys", _KEY_BYTES), np.repeat(joined("docs").view(np.int64), joined("counts", 4).view(np.int64))
    order = np.argsort(keys, kind="stable")
    keys, names = keys[order], names[order]
    same = keys[1:] == keys[:-1]
    shared = np.append(same, False) | np.append(False, same)
    keys, names = keys[shared], names[shared]
    order = np.lexsort((names, keys))
    keys, names = keys[order], names[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1]))[: len(keys)]
    keys, names = keys[new], names[new]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    sizes = np.diff(np.append(first, len(keys)))
    first, sizes = first[sizes > 1], sizes[sizes > 1]
    if not len(first):
        return pa.table({c: pa.array([], pa.int64()) for c in ("crowd", "doc_id", "members")})
    # Keys with the same members say the same: one of them is enough.
    total = np.append(np.uint64(0), np.cumsum(mix(names.astype(np.uint64)), dtype=np.uint64))
    crowd, at = np.unique(mix(total[first + sizes] - total[first] + sizes.astype(np.uint64)), return_index=True)
    first, sizes = first[at], sizes[at]
    members = np.repeat(first, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return pa.table({"crowd": np.repeat(crowd, sizes).astype(np.int64), "doc_id": names[members], "members": np.repeat(sizes, sizes)})


def _sketches(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=_TEXT_BYTES):
            sets, wanted = shingle_hashes(*text_bytes(part.column("text")), words), part.column("set_id").to_pylist()
            kept = [k for k, (name, s) in enumerate(zip(wanted, sets)) if len(s) and _set_id(s) == name]
            rows, lists = pa.array(kept, pa.int64()), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c).take(rows) for c in ("set_id", "stands", "known")), pa.array([len(sets[k]) for k in kept], pa.int64()),
                 *(pa.array([bit_sketch(sets[k], n) for k in kept], lists) for n in (NARROW, WIDE))],
                ["set_id", "stands", "known", "size", "sketch", "wide"])
    return run


def _similar(words: int, percent: int):
    """Those pairs of texts that are similar enough; ``a`` and ``b`` name the sets that the texts must have."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "other", _TEXT_BYTES):
            # Pairs with the same first text follow each other: it is hashed once.
            text = pc.fill_null(part.column("text"), "")
            new = np.append(True, pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False))
            firsts = shingle_hashes(*text_bytes(text.filter(pa.array(new))), words)
            names = [_set_id(s) if len(s) else None for s in firsts]
            others, kept = shingle_hashes(*text_bytes(part.column("other")), words), []
            for k, (at, a, b, t) in enumerate(zip((np.cumsum(new) - 1).tolist(), part.column("a").to_pylist(), part.column("b").to_pylist(), others)):
                if names[at] == a and len(t) and _set_id(t) == b:
                    common = len(np.intersect1d(firsts[at], t, assume_unique=True))
                    if common * (100 + percent) >= (len(firsts[at]) + len(t)) * percent:
                        kept.append(k)
            yield pa.RecordBatch.from_arrays([part.column(c).take(pa.array(kept, pa.int64())) for c in "xy"], ["a", "b"])
    return run


def _texts(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """The listed documents with their texts; a list that is not too long goes to the texts, which then stay in place."""
    return docs.join(F.broadcast(listed) if listed.count() <= BROADCAST_ROWS else listed, "doc_id")


def _may_link(sketch: str, other: str, words: int, sizes: Column, percent: int) -> Column:
    """Whether the Hamming distance of two sketches, a lower bound of the symmetric difference, allows a link."""
    distance = sum(F.bit_count(F.col(sketch)[k].bitwiseXOR(F.col(other)[k])) for k in range(words))
    return distance * (100 + percent) <= sizes * (100 - percent)


def _verified(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs of set names that are similar enough, as pairs of the document ids that stand for the sets.

    Wide sketches rule out most pairs first. For each pair left, the second text is moved to the first.
    """
    wide = sketches.select("set_id", "stands", "size", "wide")
    left, right = (wide.select(F.col("set_id").alias(k), F.col("stands").alias(d), F.col("size").alias(f"size_{k}"), F.col("wide").alias(f"wide_{k}"))
                   for k, d in ("ax", "by"))
    pairs = pairs.join(left, "a").join(right, "b").filter(_may_link("wide_a", "wide_b", WIDE, F.col("size_a") + F.col("size_b"), percent))
    pairs = store(pairs.select("a", "b", "x", "y"), "pairs")
    firsts = _texts(docs, store(pairs.select(F.col("x").alias("doc_id"), "a").distinct(), "firsts")).select("a", "text")
    others = _texts(docs, pairs.withColumn("doc_id", F.col("y"))).select("a", "b", "x", "y", F.col("text").alias("other"))
    return others.join(firsts, "a").mapInArrow(_similar(words, percent), "a long, b long")


def _links(crowds: DataFrame, sketches: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that join all sets joined by any links, without trying all pairs of a crowd.

    Each crowd is first compared with its head: the set that shares keys with most others and so is likely to be the text
    that they were copied from. Then only the crowd's strays, which no chain of links joins to its head, are compared
    with the rest, and only if the Hamming distance of the bit sketches, a lower bound of the symmetric difference,
    allows a link.
    """
    names = sketches.select("set_id", "stands", "known", "sketch", "size")
    heads = crowds.join(names.select("set_id", "known"), "set_id").groupBy("crowd").agg(F.max(F.struct("known", "set_id")).alias("h"))
    headed = store(crowds.join(heads, "crowd").select("crowd", "set_id", F.col("h.set_id").alias("head")), "heads")
    stars = headed.filter("set_id != head").select(F.col("head").alias("a"), F.col("set_id").alias("b")).distinct()
    first = store(_verified(stars, sketches, docs, words, percent), "stars")
    parts = names.join(connected_components(first), F.col("stands") == F.col("id"), "left").withColumn("part", F.coalesce("root", "stands"))
    placed = store(headed.join(parts, "set_id").select("crowd", "set_id", "head", "size", "sketch", "part"), "placed")
    split = placed.groupBy("crowd").agg(
        F.min("part").alias("lo"), F.max("part").alias("hi"), F.max(F.when(F.col("set_id") == F.col("head"), F.col("part"))).alias("core"))
    apart = placed.filter("set_id != head").join(split.filter("lo != hi").select("crowd", "core"), "crowd")
    other = apart.select("crowd", F.col("set_id").alias("b"), F.col("size").alias("other"), F.col("part").alias("elsewhere"), F.col("sketch").alias("bits"))
    close = _may_link("sketch", "bits", NARROW, F.col("size") + F.col("other"), percent) & (F.col("part") != F.col("elsewhere"))
    rest = apart.filter("part != core").withColumnRenamed("set_id", "a").join(other, "crowd").filter(close)
    rest = store(rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "rest")
    return first.union(store(_verified(rest, sketches, docs, words, percent), "later-links"))


def group_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Two documents are linked when their sets
    of ``words``-word shingles have a Jaccard similarity of at least ``percent`` per cent, and ``component_id`` is
    the smallest doc_id that links lead to. A text that is null or has no word has no shingle and stays alone; so
    does a row without a doc_id, whose component is null. Rows that repeat a doc_id are all returned.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = store(docs.mapInArrow(_summaries(words), "doc_id long, n_shingles long, set_id long"), "sets")
    total, largest = sets.agg(F.sum("n_shingles"), F.max("n_shingles")).first()
    if not total:
        return sets.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    names = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("stands"))
    buckets = 1 + int(total * 5 * (100 - percent) / (100 + percent)) // BUCKET_KEYS
    blocks = docs.filter("doc_id IS NOT NULL").mapInArrow(
        _keyed_blocks(words, percent, largest, buckets), "bucket int, docs binary, counts binary, keys binary")
    met = store(blocks.groupBy("bucket").applyInArrow(_meet, "crowd long, doc_id long, members long").distinct(), "met")
    crowds = store(met.join(sets.filter("n_shingles > 0").select("doc_id", "set_id"), "doc_id").drop("doc_id").distinct(), "crowds")
    known = crowds.groupBy("set_id").agg(F.sum("members").alias("known"))
    wanted = store(known.join(names, "set_id").select(F.col("stands").alias("doc_id"), "set_id", "stands", "known"), "wanted")
    sketches = _texts(docs, wanted).select("text", "set_id", "stands", "known").mapInArrow(
        _sketches(words), "set_id long, stands long, known long, size long, sketch array<long>, wide array<long>")
    roots = connected_components(_links(crowds, store(sketches, "sketches"), docs, words, percent))
    classes = names.join(roots, F.col("stands") == F.col("id"), "left").select("set_id", F.coalesce("root", "stands").alias("component"))
    return sets.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))

