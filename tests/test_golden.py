"""The hand-worked six-provider case pins both score formulas and the search and ranking rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

import golden
from clinirank.functions.geo import haversine_km
from clinirank.functions.text import slug
from clinirank.operators.profiling import describe, histogram
from clinirank.operators.sampling import sample_stratified
from clinirank.operators.scaling import minmax_scale
from clinirank.plans import directory, ranking, scoring, tasks


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


@pytest.mark.parametrize("formula,expected", [("coded", golden.CODED), ("documented", golden.DOCUMENTED)])
def test_score_formulas(spark, formula, expected):
    got = {r.provider_id: (r.service_comp, r.cost_comp, r.rating_comp, r.score)
           for r in scoring.score_providers(golden.tables(spark), formula).collect()}
    assert set(got) == set(expected)
    for pid, want in expected.items():
        assert all(_close(g, w) for g, w in zip(got[pid], want)), (pid, got[pid], want)


def test_cheap_counts_and_tie_is_cheap(spark):
    comp = {r.provider_id: r.n_cheap for r in scoring.cost_component(golden.tables(spark)["health_provider_services"]).collect()}
    assert comp == {1: 2, 2: 1, 3: 0, 4: 1, 5: 1}


@pytest.mark.parametrize("low,high", [(10.00000001, 10.00000002), (1.0000000000000002, 1.0000000000000004), (0.0, 987654321.25)])
def test_prices_are_compared_without_rounding(spark, low, high):
    for prices in ([low, high], [high, low]):
        pairs = [(i, "cardiologia", p) for i, p in enumerate(prices)] + [(2, "cardiologia", None), (3, "pediatria", high)]
        lines = spark.createDataFrame(pairs, "provider_id long, specialty_name string, service_cost double")
        cheap = {r.provider_id: r.is_cheap for r in scoring.cheap_pairs(lines).collect()}
        assert cheap == {prices.index(low): True, prices.index(high): False, 2: False, 3: True}


def test_scored_providers_keeps_unscored(spark):
    t = golden.tables(spark)
    rows = {r.provider_id: r.score for r in scoring.scored_providers(t["health_provider"], scoring.score_providers(t)).collect()}
    assert set(rows) == {1, 2, 3, 4, 6}
    assert rows[4] is None and rows[6] is None


def test_search_and_best_by_state(spark):
    t = golden.tables(spark)
    scores = scoring.score_providers(t)
    d = directory.provider_directory(t["health_provider"], scores, t["provider_specialties"], t["specialties"])
    found = directory.search_providers(d, "clinica_medica", True, True).orderBy("rank").collect()
    assert [r.provider_id for r in found] == [1, 4]
    best = ranking.best_providers_by_state(t["health_provider"], scores, 1).collect()
    assert {(r.uf, r.provider_id) for r in best} == {(35, 1), (33, 3)}


def test_directory_lists_specialties_in_id_order(spark):
    t = golden.tables(spark)
    d = directory.provider_directory(t["health_provider"], scoring.score_providers(t), t["provider_specialties"],
                                     t["specialties"])
    rows = {r.provider_id: (r.specialties, r.specialty_slugs) for r in d.collect()}
    assert rows[1] == ("Clínica médica,Pediatria", "clinica_medica,pediatria")
    assert rows[6] == (None, None)


def test_unscored_reasons(spark):
    rows = {r.provider_id: r for r in scoring.unscored_providers(golden.tables(spark)).collect()}
    assert set(rows) == {4, 6}
    assert rows[4].no_certification_rows and not rows[4].no_specialty_rows
    assert rows[6].no_specialty_rows and rows[6].no_service_rows and rows[6].no_rating_row


def test_haversine_one_degree(spark):
    got = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), 0.0, 1.0).alias("d")).first().d
    assert abs(got - 111.195) < 1e-3


def test_gut_priority(spark):
    df = spark.createDataFrame([(5, 5, 3), (0, 5, 3), (None, 1, 1)], "s int, u int, t int")
    got = [r.p for r in df.select(tasks.gut_priority(F.col("s"), F.col("u"), F.col("t")).alias("p")).collect()]
    assert got == [75, None, None]


def test_minmax_keeps_nulls_and_constant_is_zero(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 3.0), (3, None)], "k int, x double")
    got = {r.k: r.y for r in minmax_scale(df, "x", "y").collect()}
    assert got == {1: 0.0, 2: 0.0, 3: None}


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x long")
    r = describe(df, [], "x", integral=True).first()
    assert (r.n, r.min_value, r.max_value) == (4, 1, 10)
    assert (r.q1, r.median, r.q3) == (1.75, 2.5, 4.75)
    assert abs(r.stddev - 4.082483) < 1e-6


def test_histogram_bins_and_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (None,)], "x double")
    rows = {r.bin: r.n for r in histogram(df, "x", 20).collect()}
    assert len(rows) == 20
    assert {b for b, n in rows.items() if n} == {1, 11, 20}
    assert sum(rows.values()) == 3


def test_histogram_counts_follow_the_returned_bounds(spark):
    values = [k / 100 for k in range(101)]
    rows = histogram(spark.createDataFrame([(v,) for v in values], "x double"), "x", 20).collect()
    for r in rows:
        assert r.n == sum(r.lower <= v and (v < r.upper or r.bin == 20) for v in values), r


def test_stratified_quotas(spark):
    rows = [(i, "a") for i in range(55)] + [(100 + i, "b") for i in range(30)] + [(200 + i, "c") for i in range(15)]
    df = spark.createDataFrame(rows, "id long, s string")
    got = {r.s: r["count"] for r in sample_stratified(df, "id", ["s"], 10, 42).groupBy("s").count().collect()}
    assert got == {"a": 5, "b": 3, "c": 1}


def test_slug_rule(spark):
    df = spark.createDataFrame([("Pré-natal e Obstetrícia",), (" Ação ",)], "x string")
    assert [r.s for r in df.select(slug(F.col("x")).alias("s")).collect()] == ["pre_natal_e_obstetricia", "_acao_"]
