"""Rankings: overall top-k, best per state or specialty, and distance-based searches.

Ties always break by ``provider_id``. Per-group rankings use a literal ``k`` so
Spark keeps at most ``k`` rows per group in each task before shuffling; the
radius search prefilters on a bounding box that reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.functions.geo import haversine_km, within_box
from clinirank.operators.ranking import top_k, top_k_per_group

def best_first() -> list:
    """Score descending, then provider_id ascending."""
    return [F.col("score").desc(), F.col("provider_id").asc()]


def top_providers(health_provider: DataFrame, scores: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best scores overall, with names (NULL for a provider missing from the master)."""
    best = top_k(scores.filter(F.col("score").isNotNull()).select("provider_id", "score"), best_first(), k)
    return best.join(health_provider.select("provider_id", "provider_name"), "provider_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "provider_id", "provider_name", "score"
    )


def best_providers_by(candidates: DataFrame, by: list[str], k: int) -> DataFrame:
    """Top ``k`` candidates per group of ``by``, by score then provider_id."""
    return top_k_per_group(candidates, by, best_first(), k).withColumn("rank", F.col("rank").cast("int"))


def best_providers_by_state(health_provider: DataFrame, scores: DataFrame, k: int = 5) -> DataFrame:
    scored = health_provider.select("provider_id", "uf").join(
        scores.filter(F.col("score").isNotNull()).select("provider_id", "score"), "provider_id"
    )
    return best_providers_by(scored, ["uf"], k).select("uf", "rank", "provider_id", "score")


def listed_specialties(provider_specialties: DataFrame, specialties: DataFrame) -> DataFrame:
    """Distinct (provider_id, specialty_id, slug) for rows that resolve to a specialty."""
    return (
        provider_specialties.filter(F.col("provider_id").isNotNull())
        .select("provider_id", "specialty_id")
        .join(specialties.select("specialty_id", F.col("specialty_denormalized_name").alias("slug")), "specialty_id")
        .distinct()
    )


def best_providers_by_specialty(health_provider: DataFrame, scores: DataFrame, provider_specialties: DataFrame,
                                specialties: DataFrame, k: int = 10) -> DataFrame:
    listing = listed_specialties(provider_specialties, specialties)
    scored = (
        listing.join(health_provider.select("provider_id"), "provider_id", "left_semi")
        .join(scores.filter(F.col("score").isNotNull()).select("provider_id", "score"), "provider_id")
    )
    return best_providers_by(scored, ["specialty_id"], k).select("specialty_id", "slug", "rank", "provider_id", "score")


def rank_within_radius(health_provider: DataFrame, scores: DataFrame, lat0: float, lon0: float, radius_km: float,
                       k: int = 20) -> DataFrame:
    """The ``k`` best-scoring providers within ``radius_km`` of (lat0, lon0), boundary included."""
    lat, lon = F.col("latitude"), F.col("longitude")
    near = (
        health_provider.filter(lat.isNotNull() & lon.isNotNull() & within_box(lat, lon, lat0, lon0, radius_km))
        .select("provider_id", "provider_name", haversine_km(lat, lon, lat0, lon0).alias("distance_km"))
        .filter(F.col("distance_km") <= F.lit(float(radius_km)))
    )
    scored = near.join(scores.filter(F.col("score").isNotNull()).select("provider_id", "score"), "provider_id")
    return top_k(scored, best_first(), k).select(
        F.col("rank").cast("int").alias("rank"), "provider_id", "provider_name", "distance_km", "score"
    )


def nearest_specialists(health_provider: DataFrame, scores: DataFrame, provider_specialties: DataFrame,
                        specialties: DataFrame, lat0: float, lon0: float, slug: str, k: int = 10) -> DataFrame:
    """The ``k`` providers nearest to (lat0, lon0) that list the specialty ``slug``."""
    wanted = specialties.filter(F.col("specialty_denormalized_name") == F.lit(slug)).select("specialty_id")
    listing = provider_specialties.join(wanted, "specialty_id", "left_semi").select("provider_id")
    lat, lon = F.col("latitude"), F.col("longitude")
    located = (
        health_provider.filter(lat.isNotNull() & lon.isNotNull())
        .join(listing, "provider_id", "left_semi")
        .select("provider_id", haversine_km(lat, lon, lat0, lon0).alias("distance_km"))
    )
    nearest = top_k(located, [F.col("distance_km").asc(), F.col("provider_id").asc()], k)
    return nearest.join(scores.select("provider_id", "score"), "provider_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "provider_id", "distance_km", "score"
    )


def _haversine_sql(lat0: float, lon0: float) -> str:
    return (
        "2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians({lat0} - latitude) / 2), 2) + "
        "cos(radians(latitude)) * cos(radians({lat0})) * pow(sin(radians({lon0} - longitude) / 2), 2))))"
    ).format(lat0=lat0, lon0=lon0)


def best_by_state_sql(score_sql: str, k: int = 5) -> str:
    return f"""WITH s AS ({score_sql})
SELECT uf, rank, provider_id, score FROM (
  SELECT hp.uf, CAST(row_number() OVER (PARTITION BY hp.uf ORDER BY s.score DESC, s.provider_id) AS INT) AS rank,
         s.provider_id, s.score
  FROM health_provider hp JOIN s ON hp.provider_id = s.provider_id WHERE s.score IS NOT NULL) t
WHERE rank <= {k}"""


def best_by_specialty_sql(score_sql: str, k: int = 10) -> str:
    return f"""WITH s AS ({score_sql}),
listing AS (
  SELECT DISTINCT ps.provider_id, ps.specialty_id, sp.specialty_denormalized_name AS slug
  FROM provider_specialties ps JOIN specialties sp ON ps.specialty_id = sp.specialty_id
  WHERE ps.provider_id IS NOT NULL AND ps.provider_id IN (SELECT provider_id FROM health_provider)
)
SELECT specialty_id, slug, rank, provider_id, score FROM (
  SELECT l.specialty_id, l.slug,
         CAST(row_number() OVER (PARTITION BY l.specialty_id ORDER BY s.score DESC, s.provider_id) AS INT) AS rank,
         l.provider_id, s.score
  FROM listing l JOIN s ON l.provider_id = s.provider_id WHERE s.score IS NOT NULL) t
WHERE rank <= {k}"""


def radius_sql(score_sql: str, lat0: float, lon0: float, radius_km: float, k: int = 20) -> str:
    return f"""WITH s AS ({score_sql}),
near AS (
  SELECT provider_id, provider_name, {_haversine_sql(lat0, lon0)} AS distance_km
  FROM health_provider WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY s.score DESC, n.provider_id) AS INT) AS rank,
       n.provider_id, n.provider_name, n.distance_km, s.score
FROM near n JOIN s ON n.provider_id = s.provider_id
WHERE s.score IS NOT NULL AND n.distance_km <= {radius_km}
ORDER BY s.score DESC, n.provider_id LIMIT {k}"""


def nearest_sql(score_sql: str, lat0: float, lon0: float, slug: str, k: int = 10) -> str:
    return f"""WITH s AS ({score_sql}),
near AS (
  SELECT provider_id, {_haversine_sql(lat0, lon0)} AS distance_km
  FROM health_provider
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND provider_id IN (
    SELECT ps.provider_id FROM provider_specialties ps JOIN specialties sp ON ps.specialty_id = sp.specialty_id
    WHERE sp.specialty_denormalized_name = '{slug}')
)
SELECT CAST(row_number() OVER (ORDER BY n.distance_km, n.provider_id) AS INT) AS rank,
       n.provider_id, n.distance_km, s.score
FROM near n LEFT JOIN s ON n.provider_id = s.provider_id
ORDER BY n.distance_km, n.provider_id LIMIT {k}"""


def _score_sql() -> str:
    from clinirank.plans.scoring import PROVIDER_SCORE_SQL

    return PROVIDER_SCORE_SQL


# Reference SQL (DuckDB) for the rankings, with the parameters the jobs use.
BEST_PROVIDERS_BY_STATE_SQL = best_by_state_sql(_score_sql(), 5)
BEST_PROVIDERS_BY_SPECIALTY_SQL = best_by_specialty_sql(_score_sql(), 10)
RANK_WITHIN_RADIUS_SQL = radius_sql(_score_sql(), -13.0, -62.5, 300.0, 20)
NEAREST_SPECIALISTS_SQL = nearest_sql(_score_sql(), -13.0, -62.5, "pediatria", 10)
