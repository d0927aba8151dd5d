"""Summary statistics and histograms.

Quartiles are exact, by linear interpolation at position (n − 1)·p of the
sorted values (the ``quantile_cont`` rule). ``percentile`` would merge each
group's values into one task; here the values are ranked by a distributed sort
instead, so a group holding a third of all rows is still split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinirank.operators.numbering import ranked_partitions

QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def _runs(ranked: DataFrame, group: Sequence[str]) -> DataFrame:
    """Where each group lies in ranked partitions: per partition its first position, rows, rows before and in all."""
    runs = ranked.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    same = Window.partitionBy(*group)
    before = same.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return runs.select(*group, "_part", "_n", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(same).alias("_all"))


def _quantiles(ranked: DataFrame, runs: DataFrame, group: Sequence[str], probs: Sequence[tuple[str, float]]) -> DataFrame:
    """The quantiles of ``_v``. The runs tell where the two rows around each lie, so only those rows are joined."""
    places = []
    for name, p in probs:
        at = (F.col("_all") - 1).cast("double") * F.lit(float(p))
        for place in (F.floor(at), F.ceil(at)):
            places.append(F.struct(F.lit(name).alias("name"), (at - F.floor(at)).alias("share"), place.cast("long").alias("place")))
    wanted = runs.select("*", F.explode(F.array(*places)).alias("w")).filter("w.place >= _before AND w.place < _before + _n")
    wanted = wanted.select(*group, "w.name", "w.share", "_part", (F.col("_first") + F.col("w.place") - F.col("_before")).alias("_pos"))
    near = wanted.join(ranked.select("_part", "_pos", "_v"), ["_part", "_pos"])
    picks = []
    for name, _ in probs:
        value, share = (F.when(F.col("name") == name, F.col(c)) for c in ("_v", "share"))
        between = F.when(F.max(value) > F.min(value), (F.max(value) - F.min(value)) * F.max(share)).otherwise(0.0)
        picks.append((F.min(value) + between).alias(name))
    return near.groupBy(*group).agg(*picks)


def _ranked(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    # A unique tie-break lets the range partitioner split a run of equal values in a hot group.
    valued = df.withColumn("_v", F.col(value).cast("double")).filter("_v IS NOT NULL").withColumn("_tie", F.monotonically_increasing_id())
    return ranked_partitions(valued, [F.col(g).asc_nulls_first() for g in group] + [F.col("_v").asc(), F.col("_tie").asc()]).drop("_tie")


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str,
                    probs: Sequence[tuple[str, float]] = QUARTILES) -> DataFrame:
    """One row per group (one row in all with no group) with an interpolated quantile per ``(name, p)``."""
    ranked = _ranked(df.select(*group, value), group, value)
    return _quantiles(ranked, _runs(ranked, group), group, probs)


def with_group_median(df: DataFrame, group: Sequence[str], value: str, out: str) -> DataFrame:
    """The rows of ``df`` with a value, each with the exact median of its group as ``out``.

    Rows meet their median by group and partition of the ranking, so a group that fills many partitions is split over as
    many tasks here too.
    """
    ranked = _ranked(df, group, value)
    runs = _runs(ranked, group)
    medians = _quantiles(ranked, runs, group, [(out, 0.5)]).select(*[F.col(g).alias(f"_m_{g}") for g in group], out)
    same = [F.col(g).eqNullSafe(F.col(f"_m_{g}")) for g in group]
    places = runs.select(*group, F.col("_part").alias("_m_part")).join(medians, same).select(*[f"_m_{g}" for g in group], "_m_part", out)
    return ranked.join(places, [F.col("_part") == F.col("_m_part"), *same]).select(*df.columns, out)


def describe(df: DataFrame, group: Sequence[str], value: str, integral: bool = False) -> DataFrame:
    """n, mean, sample stddev (NULL when n < 2), min, quartiles and max of ``value`` per group.

    With no group the result is one row over the whole table. Statistics are
    NULL for a group without non-NULL values.
    """
    v = F.col(value)
    stats = df.groupBy(*group).agg(
        F.count(v).alias("n"),
        F.avg(v.cast("double")).alias("mean"),
        F.when(F.count(v) >= 2, F.stddev_samp(v.cast("double"))).alias("stddev"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )
    if not integral:
        stats = stats.withColumn("min_value", F.col("min_value").cast("double")).withColumn(
            "max_value", F.col("max_value").cast("double")
        )
    quarts = exact_quantiles(df, group, value)
    if group:
        joined = stats.join(quarts, [stats[g].eqNullSafe(quarts[g]) for g in group], "left").select(
            *[stats[g] for g in group], "n", "mean", "stddev", "min_value", "q1", "median", "q3", "max_value"
        )
    else:
        q = quarts.select(F.struct("q1", "median", "q3").alias("q")).scalar()
        joined = stats.select("n", "mean", "stddev", "min_value", q["q1"].alias("q1"), q["median"].alias("median"),
                              q["q3"].alias("q3"), "max_value")
    return joined


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins from its min to its max.

    Bins are half-open except the last, which includes the maximum; a constant
    column uses value ± 0.5 as bounds. Every bin appears, empty ones with 0.
    NULLs are skipped. A value's bin follows from the very bounds returned: the
    quotient alone can be off by one next to a bound.
    """
    spark = df.sparkSession
    vals = df.select(F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    lo0, hi0 = F.col("_lo0"), F.col("_hi0")
    bounds = vals.agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0")).select(
        F.struct(
            F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0).alias("lo"),
            F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0).alias("hi"),
        ).alias("b")
    ).scalar()
    lo = bounds["lo"]
    width = (bounds["hi"] - lo) / F.lit(float(bins))
    near = F.floor((F.col("_v") - lo) / width).cast("int") + 1
    shift = F.when(F.col("_v") < lo + (F.col("_near") - 1) * width, -1).when(F.col("_v") >= lo + F.col("_near") * width, 1).otherwise(0)
    counted = (
        vals.withColumn("_near", near)
        .select(F.least(F.greatest(F.col("_near") + shift, F.lit(1)), F.lit(bins)).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counted, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
