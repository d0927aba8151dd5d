"""Gaps in the provider network: how far every municipality is from each specialty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinirank.functions.geo import EARTH_RADIUS_KM
from clinirank.operators.nearby import nearest_and_within

REACH_KM = 50.0


def _known(name: str) -> Column:
    return F.when(~F.isnan(name), F.col(name))


def municipality_centres(registry: DataFrame) -> DataFrame:
    """The mean position of each municipality's establishments (the latest version of each code) that have both coordinates."""
    placed = registry.select("co_municipio_gestor", _known("nu_latitude").alias("lat"), _known("nu_longitude").alias("lon"))
    return placed.filter("lat IS NOT NULL AND lon IS NOT NULL").groupBy(F.col("co_municipio_gestor").alias("municipio_id")).agg(
        F.avg("lat").alias("lat0"), F.avg("lon").alias("lon0"))


def specialty_access(registry: DataFrame, health_provider: DataFrame, provider_specialties: DataFrame, specialties: DataFrame,
                     reach_km: float = REACH_KM) -> DataFrame:
    """For every municipality and specialty: the specialists within reach and the nearest one, at any distance.

    Municipalities without a located establishment are left out. A specialty that no located provider lists has 0
    within reach and no nearest one.
    """
    all_ids = specialties.agg(F.collect_set("specialty_id")).scalar()
    wanted = municipality_centres(registry).select(F.col("municipio_id").alias("place"), "lat0", "lon0", F.explode(all_ids).alias("specialty_id"))
    located = health_provider.select(F.col("provider_id").alias("id"), _known("latitude").alias("lat"), _known("longitude").alias("lon"))
    links = provider_specialties.select("specialty_id", F.col("provider_id").alias("id")).distinct()
    found = nearest_and_within(wanted, links.join(located, "id"), "specialty_id", reach_km)
    return wanted.select("place", "specialty_id").join(found, ["place", "specialty_id"], "left").select(
        F.col("place").alias("municipio_id"), "specialty_id", F.coalesce("n_within", F.lit(0).cast("long")).alias("n_within_reach"), "nearest_km",
        F.col("nearest_id").alias("nearest_provider_id"))


def _specialty_access_sql() -> str:
    from clinirank.plans.registry import DEDUPE_REGISTRY_SQL

    return f"""
WITH m AS (
  SELECT co_municipio_gestor AS municipio_id, avg(nu_latitude) AS lat0, avg(nu_longitude) AS lon0 FROM ({DEDUPE_REGISTRY_SQL})
  WHERE NOT isnan(nu_latitude) AND NOT isnan(nu_longitude) GROUP BY 1),
s AS (
  SELECT DISTINCT ps.specialty_id, provider_id, latitude, longitude FROM provider_specialties ps JOIN health_provider USING (provider_id)
  WHERE NOT isnan(latitude) AND NOT isnan(longitude)),
d AS (
  SELECT municipio_id, specialty_id, provider_id,
         2 * {EARTH_RADIUS_KM} * asin(least(1.0, sqrt(pow(sin(radians(lat0 - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(lat0)) * pow(sin(radians(lon0 - longitude) / 2), 2)))) AS km
  FROM m, s)
SELECT municipio_id, sp.specialty_id, count(*) FILTER (WHERE km <= {REACH_KM}) AS n_within_reach, min(km) AS nearest_km,
       arg_min(provider_id, (km, provider_id)) AS nearest_provider_id
FROM m CROSS JOIN specialties sp LEFT JOIN d USING (municipio_id, specialty_id) GROUP BY municipio_id, sp.specialty_id
"""


# Reference SQL (DuckDB): every municipality against every specialist.
SPECIALTY_ACCESS_SQL = _specialty_access_sql()
