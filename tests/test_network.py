"""Linked groups, distance searches over the whole globe, medians and prices of any height, against brute force."""

from __future__ import annotations

import math
import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from clinirank.functions.geo import EARTH_RADIUS_KM
from clinirank.operators.graph import linked_groups
from clinirank.operators.nearby import nearest_and_within
from clinirank.operators.profiling import with_group_median
from clinirank.plans import consolidation, scoring


def test_linked_groups_equal_merging_by_hand(spark):
    rng = random.Random(1)
    chain = list(range(1000, 1200))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(k, k - 1) for k in range(501, 700)] + [(5, k) for k in range(10, 400)]
    links += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(160)] + [(7, 7), (None, 3)]
    root = {k: k for a, b in links if a and b for k in (a, b)}
    for a, b in links:
        if a and b and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    assert {r.id: r.root for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()} == root
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_codes_linked_only_through_each_other_give_one_record(spark):
    # Made-up registry rows: 1 and 2 share a key, 2 and 3 another; 4 has no name; 5 stands alone.
    rows = [(1, "Clínica A", "01000-000", None, 1.0, 35, 1, "2024-01-01"), (2, "clinica  a", "1000000", -1.0, -2.0, 35, 1, "2024-01-02"),
            (2, "B", "2", -3.0, None, 33, None, "2024-01-03"), (3, "b ", "00000002", None, None, 35, 9, "2023-01-01"), (4, " ", "2", None, None, 1, 1, "2024-01-01"),
            (5, "B", None, float("nan"), 1.0, 1, 1, "2024-01-01")]
    columns = "co_cnes long, no_fantasia string, co_cep string, nu_longitude double, nu_latitude double, co_estado_gestor int, co_municipio_gestor long, day string"
    raw = spark.createDataFrame(rows, columns).withColumn("dt_atualizacao", F.to_timestamp("day"))
    got = {r.establishment_id: tuple(r)[1:] for r in consolidation.consolidate_registry(raw).collect()}
    assert got == {1: ([1, 2, 3], "B", "2", -2.0, -1.0, 33, 1), 4: ([4], None, "2", None, None, 1, 1), 5: ([5], "B", None, None, None, 1, 1)}


def _km(a, b):
    (p1, l1), (p2, l2) = (map(math.radians, x) for x in (a, b))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("radius", [50.0, 900.0])
def test_nearest_points_equal_brute_force_all_over_the_globe(spark, radius):
    rng = random.Random(2)
    spots = [(-23.5, -46.6), (89.9, 10.0), (-89.99, 0.0), (0.0, 179.99), (0.0, -179.99), (10.0, 20.0)]
    near = lambda: (lambda s: (max(-90.0, min(90.0, s[0] + rng.gauss(0, 0.4))), s[1] + rng.gauss(0, 0.4)))(rng.choice(spots))
    points = [(rng.choice(["a", "b"]), k, *near()) for k in range(700)] + [("far", 900, -45.0, 100.0), ("a", 901, None, 1.0)]
    points += [("a", 1000 + k, *spots[0]) for k in range(50)]
    places = [(k, kind, *(spots[0] if k == 0 else near())) for k in range(40) for kind in ("a", "b", "far", "none")]
    found = nearest_and_within(spark.createDataFrame(places, "place long, kind string, lat0 double, lon0 double"),
                               spark.createDataFrame(points, "kind string, id long, lat double, lon double"), "kind", radius)
    got = {(r.place, r.kind): (r.n_within, round(r.nearest_km, 5), r.nearest_id) for r in found.collect()}
    want = {}
    for place, kind, *at in places:
        km = sorted((_km(at, p[2:]), p[1]) for p in points if p[0] == kind and p[2] is not None)
        if km:
            want[place, kind] = (sum(d <= radius for d, _ in km), round(km[0][0], 5), km[0][1])
    assert got == want


def test_medians_of_a_large_and_many_small_groups(spark):
    rng = random.Random(3)
    rows = [("big", rng.randrange(50) / 4) for _ in range(4000)] + [(f"g{k // 3}", float(k * 7 % 11)) for k in range(400)] + [(None, 1.0), (None, 2.0), ("x", None)]
    groups: dict = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    got = with_group_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", "m").collect()
    assert len(got) == len(rows) - 1 and all(r.m == statistics.median(groups[r.g]) for r in got)


def test_means_of_prices_of_any_height_compare_exactly(spark):
    rng = random.Random(4)
    prices = {"high": [10.0**12, 2 * 10.0**12, 10.0**15, 10.0**15 + 0.125], "close": [1.00000001, 1.00000002, 1.000000015], "same": [0.1, 0.2, 0.3],
              "huge": [1e22, 5e22, 3.0], "endless": [math.inf, 1.0, 2.0], "below": [-1.5, -1.25, 0.0]}
    rows = [(rng.randrange(6), name, rng.choice(values)) for name, values in prices.items() for _ in range(40)]
    lines = spark.createDataFrame(rows, "provider_id long, specialty_name string, service_cost double")
    mean = lambda values: math.inf if math.inf in values else sum(Fraction(repr(v)) for v in values) / len(values)
    for r in scoring.cheap_specialty_count(lines).collect():
        peers = [v for _, s, v in rows if s == r.specialty_name]
        own = [v for p, s, v in rows if (p, s) == (r.provider_id, r.specialty_name)]
        assert r.is_cheap == (mean(own) <= mean(peers)), (r, own)
        assert r.provider_mean_cost == pytest.approx(float(mean(own)))


def test_streams_start_empty(spark, tmp_path):
    from clinirank.streaming import jobs as streaming

    for name, job, tables in (("establishments", streaming.stream_establishments, [""]), ("tasks", streaming.stream_task_priorities, [""]),
                              ("ratings", streaming.stream_rating_summary, [""]), ("scores", streaming.incremental_scores, streaming.SCORE_INPUTS)):
        for table in tables:
            (tmp_path / "landing" / name / table).mkdir(parents=True)
        assert job(spark, str(tmp_path / "landing" / name), str(tmp_path / "state" / name)).count() == 0
