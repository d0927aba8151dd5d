"""Dense sequential numbering of a whole table without a single-partition window.

An unpartitioned ``row_number()`` moves every row into one task. Here the table
is range-partitioned and sorted on the order key, each partition is numbered
locally, and the partitions' row counts (one row per partition, so bounded by
the partition count) give the offsets. The numbered partitions are stored before
they are counted: range bounds are sampled anew on every computation, so counts
taken from another one would not fit the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinirank.session import stored


def _num_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def ranked_partitions(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` on ``order``; add ``_part`` and ``_pos`` (position in the partition)."""
    n = partitions or _num_partitions(df)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return stored(ranged.selectExpr(
        "*", "spark_partition_id() AS _part",
        "monotonically_increasing_id() - shiftleft(CAST(spark_partition_id() AS BIGINT), 33) AS _pos",
    ), "ranked")


def dense_sequence(df: DataFrame, order: Sequence[Column], out: str = "row_no", start: int = 1,
                   partitions: int | None = None) -> DataFrame:
    """Add ``out`` = position of each row in ``order``, from ``start`` and without gaps.

    ``order`` must be a total order (end it with a unique column) for the
    numbering to be repeatable after a recomputed partition.
    """
    tagged = ranked_partitions(df, order, partitions)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(*[F.col(c) for c in df.columns],
                           (F.col("_offset") + F.col("_pos") + F.lit(int(start))).alias(out))


def rank_within_groups(df: DataFrame, group: Sequence[str], order: str | Sequence[str], out: str = "_rank",
                       partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row within its group by ascending ``order`` columns.

    A hot group is split across several range partitions rather than sorted in
    one task; only the per-(partition, group) counts are combined by a window,
    and that table has at most partitions + groups rows. With no group the
    positions run over the whole table.
    """
    order = [order] if isinstance(order, str) else list(order)
    sort = [F.col(g).asc_nulls_first() for g in group] + [F.col(c).asc() for c in order]
    tagged = ranked_partitions(df, sort, partitions)
    runs = tagged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("_part").alias("_r_part"), *[F.col(g).alias(f"_r_{g}") for g in group], "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    cond = [tagged["_part"] == runs["_r_part"]] + [tagged[g].eqNullSafe(runs[f"_r_{g}"]) for g in group]
    joined = tagged.join(F.broadcast(runs) if not group else runs, cond).drop("_r_part", *[f"_r_{g}" for g in group])
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first")).alias(out)
    return joined.select(*[F.col(c) for c in df.columns], rank)
