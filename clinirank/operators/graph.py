"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.session import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """(``id``, ``root``) for every id in ``links`` (columns ``a`` and ``b``); root is the smallest id it can reach.

    Every id starts as its own root. In each round it learns the smallest root among its neighbours, hands it to its
    old root too, and then takes the root of its root, so that chains shorten by half or more and few rounds are
    needed. Roots only ever fall, so their sum tells when all are final. Each round is stored: a lost executor repeats
    one round at most. Links with a null end are ignored.
    """
    ends = links.filter("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    both = stored(ends.union(ends.select("b", "a")).distinct(), "links")
    roots = stored(both.select(F.col("a").alias("id")).distinct().withColumn("root", F.col("id")), "roots")
    total = None
    while total != (total := roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]):
        near = both.join(roots, F.col("b") == F.col("id")).groupBy("a").agg(F.min("root").alias("near"))
        offers = roots.join(near, F.col("id") == F.col("a")).select("id", "root", F.least("root", "near").alias("near"))
        lower = offers.select("id", "near").union(offers.select("root", "near")).groupBy("id").agg(F.min("near").alias("root"))
        above = lower.select(F.col("id").alias("root"), F.col("root").alias("top"))
        roots = stored(lower.join(above, "root").select("id", F.col("top").alias("root")), "roots")
    return roots
