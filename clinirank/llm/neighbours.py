"""Nearest neighbours by cosine: a join of blocks of vectors in which small integers rule out most pairs.

Vectors are scaled to length one and rounded to 8-bit integers. The product of two blocks of integers gives every
pair's cosine within a known rounding error; only pairs that can still be among the nearest are computed again in
double precision on the original vectors. The result is exact.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 2048
QUERY_ROWS = 1024
#: Vectors of one slice of the candidates, the most that one group of queries meets in one place.
SLICE_ROWS = 32 * BLOCK_ROWS
_PAIRS = 100_000


def _blocks(dtype: str):
    """Pack rows (id, vector) into blocks of equal dimension: ids and vectors as bytes. Unusable vectors are left out."""
    def packed(dim: int, rows: list) -> pa.RecordBatch:
        ids, vectors = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array([dim], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                                           pa.array([np.stack(vectors).tobytes()], pa.binary())], ["dim", "ids", "vectors"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(list)
        for part in batches:
            for name, vector in zip(part.column("vec_id").to_pylist(), part.column("vector")):
                if name is None or not vector.is_valid or not len(vector) or vector.values.null_count:
                    continue
                v = vector.values.to_numpy(zero_copy_only=False).astype(dtype)
                if np.isfinite(v).all() and v.any():
                    held[len(v)].append((name, v))
                    if len(held[len(v)]) == BLOCK_ROWS:
                        yield packed(len(v), held.pop(len(v)))
        for dim, rows in held.items():
            yield packed(dim, rows)
    return run


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, each row's scale, and the length of what rounding took from it."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    unit = vectors / largest
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale).astype(np.int8)
    return whole, scale[:, 0], np.sqrt(((unit - whole * scale) ** 2).sum(axis=1)) + 1e-6


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row in double precision; equal rows give equal results, wherever they lie."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, float, int]]:
    """(query id, score, id) of pairs of two blocks that hold every query's ``k`` nearest in the block."""
    _, group = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, group.ravel()))
    sorted_group = group.ravel()[order]
    first = np.searchsorted(sorted_group, sorted_group)
    keep = order[np.arange(len(order)) - first <= k]  # of equal vectors, only the smallest ids can be among the nearest
    ids, vectors = ids[keep], vectors[keep]
    a, scale_a, rest_a = _quantised(queries)
    b, scale_b, rest_b = _quantised(vectors)
    exact = np.float32 if queries.shape[1] * 127 * 127 < 2**24 else np.float64
    near = (a.astype(exact) @ b.astype(exact).T) * (scale_a[:, None] * scale_b[None, :])
    error = rest_a[:, None] + (1 + rest_a[:, None]) * rest_b[None, :]
    own = query_ids[:, None] == ids[None, :]
    near[own] = -np.inf
    low = near - error
    bar = np.partition(low, -k, axis=1)[:, -k][:, None] if low.shape[1] > k else -np.inf
    rows, columns = np.nonzero((near + error >= bar) & ~own)
    for at in range(0, len(rows), _PAIRS):
        r, c = rows[at: at + _PAIRS], columns[at: at + _PAIRS]
        yield from zip(query_ids[r].tolist(), _cosines(queries[r], vectors[c]).tolist(), ids[c].tolist())


def _search(dtype: str, k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = defaultdict(list)
        for part in batches:
            for row in (part.slice(at, 1).to_pylist()[0] for at in range(part.num_rows)):
                of = lambda ids, vectors: (np.frombuffer(row[ids], np.int64), np.frombuffer(row[vectors], dtype).reshape(-1, row["dim"]).astype(np.float64))
                for query, score, name in nearest_in_block(*of("query_ids", "queries"), *of("ids", "vectors"), k):
                    heap, entry = best[query], (score, -name)
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)
        rows = [(q, -name, score) for q, heap in best.items() for score, name in heap]
        for at in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[at: at + 10_000]), (pa.int64(), pa.int64(), pa.float64()))],
                                             ["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, column: str = "embedding",
                       query_rows: int = QUERY_ROWS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """For every row with ``is_query``, its ``k`` nearest other rows: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` (long) and an array ``column``; other columns are ignored. Nearness is the cosine, ties
    go to the smaller vec_id, and a query gets fewer rows if there are fewer candidates. Vectors that are null, empty
    or zero, or hold a null or a non-finite number take no part; vectors of different length are never compared.
    Rows that repeat a vec_id are candidates each, but never for a query of that vec_id.

    Groups of about ``query_rows`` queries meet slices of about ``slice_rows`` candidates, each pair of them in one place,
    so no task has to read all candidates. The best of each slice are merged at the end.
    """
    dtype = "float32" if vectors.schema[column].dataType.elementType.typeName() == "float" else "float64"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).alias("vector"))
    queries = vectors.filter(is_query).select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).alias("vector"))
    groups, pieces = 1 + queries.count() // query_rows, 1 + rows.count() // slice_rows
    shape = "dim int, ids binary, vectors binary"
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.repartition(groups, "vec_id").mapInArrow(_blocks(dtype), shape).select(
        "dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.pmod(F.spark_partition_id(), F.lit(groups)).alias("part"), every(pieces).alias("piece"))
    blocks = rows.mapInArrow(_blocks(dtype), shape).withColumn("piece", F.pmod(F.xxhash64("ids"), F.lit(pieces)).cast("int")).withColumn("part", every(groups))
    found = blocks.join(asked, ["dim", "part", "piece"]).mapInArrow(_search(dtype, k), "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", place.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
