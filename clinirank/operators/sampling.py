"""Exact uniform sampling, overall or per stratum, repeatable under any partitioning.

Each row gets a keyed uniform draw ``u``; a stratum with quota ``q`` keeps its
``q`` smallest draws, which is a uniform sample without replacement. Sorting a
whole stratum would be wasteful, so the rows are first split by two thresholds
around the expected cut (Meng, "Scalable Simple Random Sampling and Stratified
Sampling", ICML 2013): rows below ``t_lo`` are accepted, rows above ``t_hi``
rejected, and only the thin band between them is ranked. A stratum whose band
misses the quota (about a six-sigma event) is ranked in full, so the result is
always exact; ranking is a distributed sort, so even that never puts a whole
stratum in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinirank.functions.draws import keyed_uniform
from clinirank.operators.numbering import rank_within_groups

_SIGMAS = 6.0


def _limits(quota: Column, size: Column, sigmas: float) -> list[Column]:
    """Quota capped at the size, and the two draw thresholds around the expected cut."""
    q = F.least(quota, size).cast("double")
    margin = F.lit(float(sigmas)) * F.sqrt(F.greatest(q, F.lit(1.0))) + F.lit(1.0)
    return [F.least(quota, size).alias("_quota"), ((q - margin) / size).alias("_t_lo"),
            ((q + margin) / size).alias("_t_hi")]


def sample_by_quota(df: DataFrame, key: str, strata: list[str], quotas: DataFrame, seed: int, tag: str,
                    sigmas: float = _SIGMAS) -> DataFrame:
    """Rows of ``df`` drawn uniformly without replacement, ``quota`` rows per stratum.

    ``quotas`` has the stratum columns, ``quota`` and ``size`` (the stratum's
    row count in ``df``); with no strata it is one row. A quota above the size
    returns the whole stratum. ``sigmas`` sets the band width in standard
    deviations of the count below a threshold; it changes only the work done,
    never the rows drawn.
    """
    drawn = df.withColumn("_u", keyed_uniform(seed, tag, key))
    if strata:
        limits = quotas.select(*strata, *_limits(F.col("quota"), F.col("size"), sigmas))
        drawn = drawn.join(limits, strata)
    else:
        one = quotas.select(F.struct(*_limits(F.col("quota"), F.col("size"), sigmas)).alias("l")).scalar()
        drawn = drawn.select("*", one["_quota"].alias("_quota"), one["_t_lo"].alias("_t_lo"),
                             one["_t_hi"].alias("_t_hi"))
    # Rows per stratum below each threshold tell whether the band holds the cut.
    below_lo = F.count_if(F.col("_u") <= F.col("_t_lo")).alias("_c_lo")
    below_hi = F.count_if(F.col("_u") <= F.col("_t_hi")).alias("_c_hi")
    if strata:
        with_checks = drawn.join(drawn.groupBy(*strata).agg(below_lo, below_hi), strata)
    else:
        c = drawn.agg(F.struct(below_lo, below_hi).alias("c")).scalar()
        with_checks = drawn.select("*", c["_c_lo"].alias("_c_lo"), c["_c_hi"].alias("_c_hi"))
    ok = (F.col("_c_lo") <= F.col("_quota")) & (F.col("_c_hi") >= F.col("_quota"))
    lo = F.when(ok, F.col("_t_lo")).otherwise(F.lit(-1.0))
    hi = F.when(ok, F.col("_t_hi")).otherwise(F.lit(2.0))
    accepted_before = F.when(ok, F.col("_c_lo")).otherwise(F.lit(0))
    cols = df.columns
    accepted = with_checks.filter(F.col("_u") <= lo).select(*cols)
    band = with_checks.filter((F.col("_u") > lo) & (F.col("_u") <= hi)).select(
        *cols, "_u", (F.col("_quota") - accepted_before).alias("_room")
    )
    ranked = rank_within_groups(band, strata, ["_u", key], out="_r")
    return accepted.unionByName(ranked.filter(F.col("_r") < F.col("_room")).select(*cols))


def sample_stratified(df: DataFrame, key: str, strata: list[str], n: int, seed: int, tag: str = "stratified") -> DataFrame:
    """``floor(size_s × n / total)`` rows from each stratum, computed in integers."""
    if n <= 0:
        raise ValueError("sample size must be positive")
    sizes = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("size"))
    total = sizes.agg(F.sum("size")).scalar()
    # Integer division: a quotient just below a whole number must not round up.
    quota = F.call_function("div", F.col("size").cast("decimal(20,0)") * F.lit(int(n)), total.cast("decimal(20,0)"))
    quotas = sizes.select(*strata, "size", quota.alias("quota"))
    return sample_by_quota(df, key, strata, quotas, seed, tag)


def sample_exact(df: DataFrame, key: str, n: int, seed: int, tag: str = "exact") -> DataFrame:
    """Exactly ``min(n, rows)`` rows, each subset of that size equally likely."""
    if n <= 0:
        raise ValueError("sample size must be positive")
    quotas = df.agg(F.count(F.lit(1)).alias("size")).withColumn("quota", F.lit(int(n)).cast("long"))
    return sample_by_quota(df, key, [], quotas, seed, tag)
