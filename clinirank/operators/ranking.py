"""Top-k and latest-per-key operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them from 1.

    ``k`` is a literal, so Spark plans a ``WindowGroupLimit`` that keeps at most
    ``k`` rows per group in every map task before the shuffle; a hot group costs
    no more than any other.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= F.lit(int(k)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k numbered from 1; ``limit`` keeps k rows per task before merging."""
    best = df.orderBy(*order).limit(int(k))
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w))


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], count_distinct_as: str | None = None) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (NULL lowest), ties by the other columns.

    ``max_by`` over a struct of all columns is a partial aggregate, so each map
    task sends one row per key; with ``count_distinct_as`` the number of
    distinct rows per key is counted after a distinct on all columns, which
    spreads a hot key's copies over many tasks.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    ordering = F.struct(*[F.col(c) for c in list(order) + rest])
    row = F.struct(*[F.col(c) for c in df.columns if c not in key])
    source = df.distinct() if count_distinct_as else df
    aggs = [F.max_by(row, ordering).alias("_row")]
    if count_distinct_as:
        aggs.append(F.count(F.lit(1)).alias(count_distinct_as))
    out = source.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key] + [F.col("_row")[c].alias(c) for c in df.columns if c not in key]
    if count_distinct_as:
        cols.append(F.col(count_distinct_as))
    return out.select(*cols)
