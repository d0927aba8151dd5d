"""Connected components of a large graph by alternating star contraction, without any part of it on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.llm.texts import store


def connected_components(edges: DataFrame) -> DataFrame:
    """(``id``, ``root``) for every id in ``edges`` (columns ``a`` and ``b``), root being the smallest id it can reach.

    Each round links every neighbour of a node that is larger than it to the smallest neighbour, then every smaller
    neighbour likewise, until only stars around their smallest id are left. The number of edges never grows, and each
    round is written to the shared folder. Loops and edges with a null end are ignored.
    """
    links = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while _tangled(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        wide = both.filter("b > a").join(least, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = wide.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "k")
        near = wide.join(least, F.col("a") == F.col("k")).select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = store(near.select("e.*").filter("a != b").distinct(), "links")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).union(roots)


def _tangled(links: DataFrame) -> bool:
    """Whether any id has two smaller neighbours, or both a smaller and a larger one; without such an id all are stars."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        links.select("b", F.lit(0), F.lit(1)))
    counts = ends.groupBy("id").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return counts.agg(F.max(F.col("smaller") + F.least("smaller", "larger"))).first()[0] not in (None, 0, 1)
