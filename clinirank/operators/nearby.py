"""For many places at once: how many points lie within a distance, and which point is nearest, however far.

Points are counted in cubes of growing detail, each with one of its points as a sample. A place starts from the
largest cubes and looks into those only that may hold its nearest point or that the distance cuts through; cubes that lie
within the distance as a whole are counted without looking at their points. So a place meets few cubes per level
and the points of few small cubes, and a crowded city costs it no more than a village.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinirank.functions.geo import cube_of, cube_width_km, haversine_km
from clinirank.session import stored

#: Sides of the cubes in km, each a quarter of the one before. The first leaves eight cubes for the whole globe.
SIDES = (6400.0, 1600.0, 400.0, 100.0, 25.0, 6.25)
#: Distances in km that differ by less may be equal but for rounding.
_ROUNDING = 1e-6


def nearest_and_within(places: DataFrame, points: DataFrame, kind: str, radius_km: float) -> DataFrame:
    """(``place``, ``kind``, ``n_within``, ``nearest_km``, ``nearest_id``) for every place with a point of its kind.

    ``places`` has ``place``, the column named by ``kind``, ``lat0`` and ``lon0``; ``points`` has ``id``, that column,
    ``lat`` and ``lon``. Only points of a place's kind count. Of equally near points the smallest id is named. Rows with
    a NULL coordinate are left out.
    """
    levels = [cube_of(F.col("lat"), F.col("lon"), side).alias(f"cube{k}") for k, side in enumerate(SIDES)]
    located = points.filter("lat IS NOT NULL AND lon IS NOT NULL").select(kind, "id", "lat", "lon", F.lit(0).cast("long").alias("cube"), *levels)
    located = stored(located, "points")
    asking = places.filter("lat0 IS NOT NULL AND lon0 IS NOT NULL").select(
        "place", kind, "lat0", "lon0", F.lit(0).cast("long").alias("cube"), F.lit(False).alias("counted"), F.lit(0).cast("long").alias("n_within"))
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("lat0"), F.col("lon0")).alias("km")
    same = Window.partitionBy("place", kind)
    for k, side in enumerate(SIDES):
        outer = f"cube{k - 1}" if k else "cube"
        cubes = located.groupBy(kind, F.col(outer).alias("cube"), F.col(f"cube{k}").alias("inner")).agg(
            F.count("*").alias("n"), F.min(F.struct("id", "lat", "lon")).alias("sample")).select(kind, "cube", "inner", "n", "sample.lat", "sample.lon")
        width = cube_width_km(side) + _ROUNDING
        whole = ~F.col("counted") & (F.col("km") + width <= radius_km)
        seen = asking.join(cubes, [kind, "cube"]).select("*", distance).withColumn("whole", whole).select(
            "*", F.min("km").over(same).alias("best"), F.sum(F.when(F.col("whole"), F.col("n")).otherwise(0)).over(same).alias("more"))
        may_be_nearest = F.col("km") - width <= F.col("best")
        cut = ~F.col("counted") & ~F.col("whole") & (F.col("km") - width <= radius_km)
        asking = seen.filter(may_be_nearest | cut).select(
            "place", kind, "lat0", "lon0", F.col("inner").alias("cube"), (F.col("counted") | F.col("whole")).alias("counted"),
            (F.col("n_within") + F.col("more")).alias("n_within"))
    last = located.select(kind, "id", "lat", "lon", F.col(f"cube{len(SIDES) - 1}").alias("cube"))
    met = asking.join(last, [kind, "cube"]).select("place", kind, "counted", "n_within", "id", distance)
    found = met.groupBy("place", kind).agg(
        (F.max("n_within") + F.count_if(~F.col("counted") & (F.col("km") <= radius_km))).alias("n_within"),
        F.min(F.struct("km", "id")).alias("nearest"))
    return found.select("place", kind, "n_within", F.col("nearest.km").alias("nearest_km"), F.col("nearest.id").alias("nearest_id"))
