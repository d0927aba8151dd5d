"""Usable coordinates for every establishment: as given, exchanged where they were swapped, or the middle of its municipality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinirank.operators.profiling import exact_quantiles

#: The country's lowest and highest latitude and longitude.
LATITUDES, LONGITUDES = (-34.0, 6.0), (-74.0, -34.0)


def _plausible(lat: Column, lon: Column) -> Column:
    # NaN is above every number, so it is never between two.
    return F.coalesce(lat.between(*LATITUDES) & lon.between(*LONGITUDES), F.lit(False))


def repair_locations(registry: DataFrame) -> DataFrame:
    """``latitude``, ``longitude`` and their ``source`` for every code of the registry's latest versions.

    ``given`` and ``swapped`` pairs lie within the country, as they stand or exchanged. All other codes get the median
    latitude and longitude of those in their ``municipality``, or ``none`` if it has no such code.
    """
    lat, lon = F.col("nu_latitude"), F.col("nu_longitude")
    source = F.when(_plausible(lat, lon), "given").when(_plausible(lon, lat), "swapped")
    own = registry.select("co_cnes", "co_municipio_gestor", lat.alias("lat"), lon.alias("lon"), source.alias("source")).select(
        "co_cnes", "co_municipio_gestor", "source",
        F.when(F.col("source") == "given", F.col("lat")).when(F.col("source") == "swapped", F.col("lon")).alias("latitude"),
        F.when(F.col("source") == "given", F.col("lon")).when(F.col("source") == "swapped", F.col("lat")).alias("longitude"))
    placed, lost = own.filter("source IS NOT NULL"), own.filter("source IS NULL")
    middle = reduce(lambda a, b: a.join(b, "co_municipio_gestor"), [
        exact_quantiles(placed, ["co_municipio_gestor"], c, [(f"mid_{c}", 0.5)]) for c in ("latitude", "longitude")])
    found = lost.join(middle, "co_municipio_gestor", "left").select(
        "co_cnes", F.col("mid_latitude").alias("latitude"), F.col("mid_longitude").alias("longitude"),
        F.when(F.col("mid_latitude").isNotNull(), "municipality").otherwise("none").alias("source"))
    return placed.select("co_cnes", "latitude", "longitude", "source").unionByName(found)


def _repair_locations_sql() -> str:
    from clinirank.plans.registry import DEDUPE_REGISTRY_SQL

    fits = "{} BETWEEN -34 AND 6 AND {} BETWEEN -74 AND -34"
    return f"""
WITH r AS (
  SELECT *, CASE WHEN {fits.format("nu_latitude", "nu_longitude")} THEN 'given' WHEN {fits.format("nu_longitude", "nu_latitude")} THEN 'swapped' END AS kind
  FROM ({DEDUPE_REGISTRY_SQL})),
p AS (
  SELECT co_cnes, co_municipio_gestor, kind, CASE kind WHEN 'given' THEN nu_latitude WHEN 'swapped' THEN nu_longitude END AS lat,
         CASE kind WHEN 'given' THEN nu_longitude WHEN 'swapped' THEN nu_latitude END AS lon FROM r),
m AS (SELECT co_municipio_gestor, median(lat) AS lat0, median(lon) AS lon0 FROM p WHERE kind IS NOT NULL GROUP BY 1)
SELECT co_cnes, coalesce(lat, lat0) AS latitude, coalesce(lon, lon0) AS longitude,
       coalesce(kind, CASE WHEN lat0 IS NULL THEN 'none' ELSE 'municipality' END) AS source
FROM p LEFT JOIN m USING (co_municipio_gestor)
"""


# Reference SQL (DuckDB).
REPAIR_LOCATIONS_SQL = _repair_locations_sql()
