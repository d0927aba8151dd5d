"""Operators against brute-force versions on small tables the tests build, with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinirank.operators.numbering import dense_sequence, rank_within_groups
from clinirank.operators.profiling import exact_quantiles
from clinirank.operators.ranking import latest_per_key, top_k_per_group
from clinirank.operators.sampling import sample_exact, sample_stratified


def _skewed_rows(n=600, seed=7):
    """One hot group with a third of the rows, NULL values and repeated rows."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        v = None if i % 17 == 0 else float(rnd.randint(0, 50))
        rows.append((i, g, v))
    rows += rows[:20]
    return rows


def test_dense_sequence_matches_sorted_positions(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "id long, g string, v double")
    order = [F.col("v").asc_nulls_last(), F.col("id").asc(), F.col("g").asc_nulls_first()]
    got = sorted((r.row_no, r.id, r.g, r.v) for r in dense_sequence(df, order, partitions=5).collect())
    key = sorted(rows, key=lambda r: (r[2] is None, r[2] or 0, r[0], r[1] is not None, r[1] or ""))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [(g[1], g[2], g[3]) for g in got] == key


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_rank_within_groups_splits_a_hot_group(spark, parts):
    rows = [r for r in _skewed_rows() if r[2] is not None]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    ranked = rank_within_groups(df, ["g"], "v", partitions=parts).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append((r._rank, r.v))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [p[0] for p in pairs] == list(range(len(pairs)))
        values = [p[1] for p in pairs]
        assert values == sorted(values)


def test_exact_quantiles_match_numpy(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r.g: (r.q1, r.median, r.q3) for r in exact_quantiles(df, ["g"], "v").collect()}
    for g in {r[1] for r in rows}:
        vals = np.array([r[2] for r in rows if r[1] == g and r[2] is not None])
        want = tuple(np.quantile(vals, [0.25, 0.5, 0.75], method="linear"))
        assert np.allclose(got[g], want), (g, got[g], want)


def test_latest_per_key_breaks_ties_by_later_columns(spark):
    rows = [(1, 5, "b"), (1, 5, "a"), (1, 3, "z"), (2, None, "x"), (2, 1, None), (3, 2, "q"), (3, 2, "q")]
    df = spark.createDataFrame(rows, "k long, t long, s string")
    got = {r.k: (r.t, r.s, r.n) for r in latest_per_key(df, ["k"], ["t", "s"], count_distinct_as="n").collect()}
    assert got == {1: (5, "b", 3), 2: (1, None, 2), 3: (2, "q", 1)}


def test_top_k_per_group_ties_by_id(spark):
    rows = [(i, "hot" if i < 40 else "cold", float(i % 4)) for i in range(60)]
    df = spark.createDataFrame(rows, "provider_id long, g string, score double")
    out = top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("provider_id").asc()], 3).collect()
    hot = sorted((r["rank"], r.provider_id) for r in out if r.g == "hot")
    assert hot == [(1, 3), (2, 7), (3, 11)]


def _sample_ids(df):
    return sorted(r.id for r in df.collect())


def test_sample_exact_size_membership_and_partition_invariance(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(1000)], "id long, s int")
    a = _sample_ids(sample_exact(df, "id", 123, seed=42))
    b = _sample_ids(sample_exact(df.repartition(13), "id", 123, seed=42))
    assert a == b and len(a) == 123 and len(set(a)) == 123 and all(0 <= x < 1000 for x in a)
    assert len(_sample_ids(sample_exact(df, "id", 5000, seed=42))) == 1000
    with pytest.raises(ValueError):
        sample_exact(df, "id", 0, seed=1)


def test_sample_stratified_hot_stratum(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 5}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, s string")
    sizes = {}
    for _, s in rows:
        sizes[s] = sizes.get(s, 0) + 1
    got = sample_stratified(df, "id", ["s"], 250, seed=3)
    counts = {r.s: r["count"] for r in got.groupBy("s").count().collect()}
    assert counts == {s: c * 250 // 3000 for s, c in sizes.items() if c * 250 // 3000 > 0}
    assert got.select("id").distinct().count() == got.count()
    again = sample_stratified(df.repartition(7), "id", ["s"], 250, seed=3)
    assert _sample_ids(got) == _sample_ids(again)


def test_sample_is_the_smallest_keyed_draws_whatever_the_band(spark):
    from clinirank.functions.draws import keyed_uniform
    from clinirank.operators.sampling import sample_by_quota

    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 4}") for i in range(2400)]
    df = spark.createDataFrame(rows, "id long, s string")
    quotas = df.groupBy("s").agg(F.count(F.lit(1)).alias("size")).withColumn("quota", (F.col("size") / 7).cast("long"))
    draws = {r.id: (r.s, r.u) for r in df.select("id", "s", keyed_uniform(11, "t", "id").alias("u")).collect()}
    want = set()
    by_s = {}
    for i, (s, u) in draws.items():
        by_s.setdefault(s, []).append((u, i))
    quota = {r.s: r.quota for r in quotas.collect()}
    for s, items in by_s.items():
        want |= {i for _, i in sorted(items)[: quota[s]]}
    for sigmas in (6.0, 0.0):
        got = {r.id for r in sample_by_quota(df, "id", ["s"], quotas, 11, "t", sigmas=sigmas).collect()}
        assert got == want
