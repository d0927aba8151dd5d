"""Column functions against plain statements of their rules, on generated and edge-case input."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinirank.functions.geo import EARTH_RADIUS_KM, haversine_km, within_box
from clinirank.functions.text import ACCENTED, FOLDED, normalized_name, postcode8, slug

ALPHABET = "abcxyzABCXYZ0129 -_.,'" + ACCENTED
FOLD = dict(zip(ACCENTED, FOLDED))


def slug_rule(text: str) -> str:
    out = "".join(FOLD.get(ch, ch) for ch in text.lower())
    return out.replace(" ", "_").replace("-", "_")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40))
def test_slug_follows_its_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.s for r in df.select("i", slug(F.col("t")).alias("s")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == slug_rule(t)
        assert not any(ch in got[i] for ch in " -" + ACCENTED) and got[i] == got[i].lower()


def test_name_and_postcode_keys(spark):
    df = spark.createDataFrame([("  Clínica   São\tJOSÉ ", "01310-100"), ("x", "1310100"), (None, None)],
                               "n string, c string")
    rows = df.select(normalized_name(F.col("n")).alias("n"), postcode8(F.col("c")).alias("c")).collect()
    assert [tuple(r) for r in rows] == [("clinica sao jose", "01310100"), ("x", "01310100"), (None, None)]


def _brute_km(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(a)))


def test_bounding_box_keeps_every_point_in_the_radius(spark):
    rnd = random.Random(3)
    centres = [(-13.0, -62.5, 300.0), (89.5, 10.0, 200.0), (-89.0, -170.0, 500.0), (10.0, 179.5, 400.0),
               (-20.0, -179.9, 150.0), (0.0, 0.0, 111.195)]
    for lat0, lon0, radius in centres:
        pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(400)]
        # Points close to the centre, so that many fall inside the radius.
        pts += [(max(-90.0, min(90.0, lat0 + rnd.uniform(-6, 6))), ((lon0 + rnd.uniform(-8, 8) + 180) % 360) - 180)
                for _ in range(1600)]
        pts += [(0.0, 1.0)]
        df = spark.createDataFrame(pts, "latitude double, longitude double")
        lat, lon = F.col("latitude"), F.col("longitude")
        rows = df.select("latitude", "longitude", haversine_km(lat, lon, lat0, lon0).alias("d"),
                         within_box(lat, lon, lat0, lon0, radius).alias("box")).collect()
        for r in rows:
            want = _brute_km(lat0, lon0, r.latitude, r.longitude)
            assert abs(r.d - want) < 1e-6
            if want <= radius:
                assert r.box, (lat0, lon0, radius, r.latitude, r.longitude, want)
