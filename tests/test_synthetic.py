"""Synthetic tables: laws, distributions within four standard errors, and partition invariance."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clinirank.plans import registry, synthetic
from clinirank.tables import SCHEMAS


def _providers(spark, n=4000):
    return spark.createDataFrame([(i,) for i in range(1, n + 1)], "provider_id long")


def _within(p_hat, p, m):
    return abs(p_hat - p) <= 4 * math.sqrt(p * (1 - p) / m)


def test_flags_shares_and_invariance(spark):
    hp = _providers(spark)
    flags = registry.assign_service_flags(hp, "provider_id", 42)
    r = flags.agg(F.avg(F.col("online_service").cast("int")).alias("o"),
                  F.avg(F.col("weekend_service").cast("int")).alias("w")).first()
    assert _within(r.o, 0.4, 4000) and _within(r.w, 0.6, 4000)
    again = registry.assign_service_flags(hp.repartition(11), "provider_id", 42)
    assert sorted(flags.collect()) == sorted(again.collect())


def test_specialty_subsets(spark):
    hp = _providers(spark)
    dims = spark.createDataFrame([(i, f"s{i}", f"s{i}") for i in range(1, 15)], SCHEMAS["specialties"])
    pairs = synthetic.assign_specialties(hp, dims, 42)
    per = pairs.groupBy("provider_id").agg(F.count(F.lit(1)).alias("m"), F.count_distinct("specialty_id").alias("d"))
    assert per.filter((F.col("m") < 1) | (F.col("m") > 5) | (F.col("m") != F.col("d"))).count() == 0
    assert per.count() == 4000
    for row in per.groupBy("m").count().collect():
        assert _within(row["count"] / 4000, 0.2, 4000)
    assert sorted(pairs.collect()) == sorted(synthetic.assign_specialties(hp.repartition(5), dims, 42).collect())


def test_ratings_law_and_quality_weights(spark):
    hp = _providers(spark, 20000)
    r = synthetic.synthesize_ratings(hp, 42)
    bad = r.filter((F.col("score_quality") > F.least("score_facilites", "score_attendance"))
                   | (F.col("score_quality") < 1) | (F.col("score_facilites") > 5))
    assert bad.count() == 0
    weights = [math.sqrt(q) + 0.3 for q in range(1, 6)]
    combos = {(row.score_facilites, row.score_attendance, row.score_quality): row["count"]
              for row in r.groupBy("score_facilites", "score_attendance", "score_quality").count().collect()}
    for f in range(1, 6):
        for a in range(1, 6):
            top = min(f, a)
            for q in range(1, top + 1):
                p = (1 / 25) * weights[q - 1] / sum(weights[:top])
                assert _within(combos.get((f, a, q), 0) / 20000, p, 20000), (f, a, q)


def test_costs_per_pair_and_log_mean(spark):
    hp = _providers(spark, 3000)
    dims = spark.createDataFrame([(1, "A", "alpha"), (2, "B", "beta"), (3, "C", "gamma")], SCHEMAS["specialties"])
    ps = spark.createDataFrame([(i, 1 + i % 3, 1 + i % 3000) for i in range(6000)], SCHEMAS["provider_specialties"])
    params = spark.createDataFrame([("alpha", 4.5, 1.2), ("beta", 8.5, 2.2)], SCHEMAS["price_params"])
    costs, missing = synthetic.synthesize_costs(ps, dims, params, hp, 42)
    assert [r.slug for r in missing.collect()] == ["gamma"]
    per_pair = costs.groupBy("provider_id", "specialty_name").count()
    assert per_pair.filter((F.col("count") < 1) | (F.col("count") > 8)).count() == 0
    assert costs.filter(F.col("service_cost") <= 0).count() == 0
    means = {r.specialty_name: r.m for r in costs.groupBy("specialty_name").agg(F.avg(F.log("service_cost")).alias("m")).collect()}
    assert abs(means["alpha"] - (4.5 + 1.05)) < 0.1 and abs(means["beta"] - (8.5 + 1.05)) < 0.1
    assert costs.select("service_id").distinct().count() == costs.count()


def test_dimensions(spark):
    labels = spark.createDataFrame([("Pré-natal",), ("Cardiologia",), ("cardiologia",), (None,), ("Cardiologia",)],
                                   "specialty_name string")
    got = [tuple(r) for r in synthetic.build_specialty_dimension(labels).orderBy("specialty_id").collect()]
    assert got == [(1, "Cardiologia", "cardiologia"), (2, "Pré-natal", "pre_natal"), (3, "cardiologia", "cardiologia")]
    certs = spark.createDataFrame([(1, "professional", "E", "e", "x"), (2, "provider", "ONA", "ona", "x"),
                                   (3, "provider", "E", "e", "x"), (4, "professional", "T", "t", "x")],
                                  SCHEMAS["certification"])
    got = [tuple(r) for r in synthetic.build_certification_dimension(certs).orderBy("certification_id").collect()]
    assert got == [(1, "provider", "E", "e"), (2, "provider", "ONA", "ona"), (3, "professional", "T", "t")]


def test_ratings_and_costs_repeat_under_repartitioning(spark):
    hp = _providers(spark, 500)
    dims = spark.createDataFrame([(1, "A", "alpha"), (2, "B", "beta")], SCHEMAS["specialties"])
    ps = spark.createDataFrame([(i, 1 + i % 2, 1 + i % 500) for i in range(900)], SCHEMAS["provider_specialties"])
    params = spark.createDataFrame([("alpha", 4.5, 1.2), ("beta", 8.5, 2.2)], SCHEMAS["price_params"])
    a = synthetic.synthesize_ratings(hp, 7).collect()
    b = synthetic.synthesize_ratings(hp.repartition(9), 7).collect()
    assert sorted(a) == sorted(b)
    c, _ = synthetic.synthesize_costs(ps, dims, params, hp, 7)
    d, _ = synthetic.synthesize_costs(ps.repartition(6), dims, params, hp.repartition(4), 7)
    assert sorted(c.collect()) == sorted(d.collect())


def test_provider_base_quotas_and_repeatability(spark):
    import os

    from clinirank.tables import read_table
    from folders import data_root

    raw = read_table(spark, os.path.join(data_root(), "odd"), "registry_raw")
    base = registry.build_provider_base(raw, n=300, seed=5)
    again = registry.build_provider_base(raw.repartition(7), n=300, seed=5)
    assert sorted(base.collect()) == sorted(again.collect())
    deduped = registry.dedupe_registry(raw)
    codes = {r.co_estado_gestor: r["count"] for r in deduped.groupBy("co_estado_gestor").count().collect()}
    total = sum(codes.values())
    eligible = deduped.filter(F.col("nu_longitude").isNotNull() & ~F.isnan("nu_longitude")
                              & (F.regexp_replace(F.coalesce("no_fantasia", F.lit("")), r"\s", "") != ""))
    elig = {r.co_estado_gestor: r["count"] for r in eligible.groupBy("co_estado_gestor").count().collect()}
    want = {s: min(c * 300 // total, elig.get(s, 0)) for s, c in codes.items()}
    got = {r.uf: r["count"] for r in base.groupBy("uf").count().collect()}
    assert got == {s: n for s, n in want.items() if n > 0}
    assert base.select("provider_id").distinct().count() == base.count()
    try:
        registry.build_provider_base(raw, n=0)
        raise AssertionError("n = 0 must fail")
    except ValueError:
        pass
