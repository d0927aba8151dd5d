"""Exact duplicates: documents whose texts are equal once white space is taken out.

Every task streams its documents' digests through a cuckoo-filter index, so a text copied a million times leaves
each task as one row; the rows of a digest then meet in the index of the task that owns it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.llm.texts import store

_BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
_SLOTS = 4
_KICKS = 200


class CuckooIndex:
    """Live digests with a value each. A 16-bit fingerprint filters look-ups, the stored digest decides them.

    A digest may lie in either of two buckets of four slots. An insertion that finds both full moves others to
    their second bucket; when that fails, the table is doubled and filled again from the stored digests.
    """

    def __init__(self, buckets: int = 256):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._prints = [0] * (buckets * _SLOTS)
        self._stored: list = [None] * (buckets * _SLOTS)

    def _home(self, digest: bytes) -> tuple[int, int]:
        return (digest[0] << 8 | digest[1]) or 1, int.from_bytes(digest[2:10], "little") & self._mask

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 >> 7 & self._mask)

    def _slot(self, digest: bytes) -> int:
        mark, bucket = self._home(digest)
        for b in (bucket, self._other(bucket, mark)):
            for s in range(b * _SLOTS, b * _SLOTS + _SLOTS):
                if self._prints[s] == mark and self._stored[s][0] == digest:
                    return s
        return -1

    def get(self, digest: bytes):
        """The value stored with a digest, or None."""
        slot = self._slot(digest)
        return None if slot < 0 else self._stored[slot][1]

    def put(self, digest: bytes, value) -> None:
        """Insert a digest, or replace its value."""
        slot = self._slot(digest)
        if slot >= 0:
            self._stored[slot] = (digest, value)
            return
        entry = (digest, value)
        mark, bucket = self._home(digest)
        for kick in range(_KICKS):
            for b in (bucket, self._other(bucket, mark)):
                for s in range(b * _SLOTS, b * _SLOTS + _SLOTS):
                    if not self._prints[s]:
                        self._prints[s], self._stored[s] = mark, entry
                        return
            s = bucket * _SLOTS + kick % _SLOTS
            mark, self._prints[s] = self._prints[s], mark
            entry, self._stored[s] = self._stored[s], entry
            bucket = self._other(bucket, mark)
        held = [*self.items(), entry]
        self._clear(2 * (self._mask + 1))
        for digest, value in held:
            self.put(digest, value)

    def delete(self, digest: bytes) -> bool:
        """Take a digest out; False if it isn't there."""
        slot = self._slot(digest)
        if slot >= 0:
            self._prints[slot], self._stored[slot] = 0, None
        return slot >= 0

    def items(self) -> list:
        return [x for x in self._stored if x is not None]


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        texts = pc.fill_null(part.column("text"), "")
        hashes = [hashlib.sha256(x.as_buffer().to_pybytes().translate(None, _BLANKS)).digest() for x in texts]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(hashes, pa.binary()), pc.cast(pc.utf8_length(texts), pa.int64())],
                                         ["doc_id", "digest", "length"])


def _better(a: tuple, b: tuple) -> tuple:
    """Of two (length, doc_id) the longer, then the smaller doc_id; a missing doc_id comes last."""
    return min(a, b, key=lambda x: (-x[0], x[1] is None, x[1] or 0))


def _combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest from all rows of a task: the best document and how many there are."""
    index = CuckooIndex()
    for part in batches:
        for digest, length, doc, n in zip(*(part.column(c).to_pylist() for c in ("digest", "length", "doc_id", "n"))):
            old = index.get(digest)
            index.put(digest, (length, doc, n) if old is None else (*_better(old[:2], (length, doc)), old[2] + n))
    rows = [(d, *v) for d, v in index.items()]
    for at in range(0, len(rows), 10_000):
        columns = zip(*rows[at: at + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
                                         ["digest", "length", "doc_id", "n"])


def group_exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Texts are equal when they are identical
    without blanks, tabs and line ends (null counts as empty); ``text_sha256`` is the digest of that form. Of equal
    texts, the one with most code points stays, then the smallest doc_id (a missing doc_id comes last).
    Rows that repeat a doc_id count each and share their fate.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digests = store(ids.mapInArrow(_digests, "doc_id long, digest binary, length long"), "digests")
    shape = "digest binary, length long, doc_id long, n long"
    ones = digests.select("digest", "length", "doc_id", F.lit(1).cast("long").alias("n"))
    groups = ones.mapInArrow(_combine, shape).repartition("digest").mapInArrow(_combine, shape)
    groups = groups.select("digest", F.col("doc_id").alias("keep_id"), F.col("n").alias("group_size"))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def live_digests(added: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """``text_sha256`` and ``copies`` of texts that are still there once ``withdrawn`` documents leave ``added`` ones.

    Both have ``doc_id`` and ``text``. Texts are compared as in ``group_exact_copies``; withdrawing a text more
    often than it was added, or one never added, leaves nothing of it.
    """
    def changes(docs: DataFrame, sign: int) -> DataFrame:
        ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        return ids.mapInArrow(_digests, "doc_id long, digest binary, length long").groupBy("digest").agg((F.count("*") * sign).alias("n"))

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for part in batches:
            for digest, n in zip(part.column("digest").to_pylist(), part.column("n").to_pylist()):
                left = (index.get(digest) or 0) + n
                if left > 0:
                    index.put(digest, left)
                else:
                    index.delete(digest)
        rows = index.items()
        yield pa.RecordBatch.from_arrays([pa.array([d.hex() for d, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())],
                                         ["text_sha256", "copies"])

    both = changes(added, 1).union(changes(withdrawn, -1)).repartition("digest").sortWithinPartitions(F.desc("n"))
    return both.mapInArrow(settle, "text_sha256 string, copies long")
