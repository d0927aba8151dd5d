"""One nested document per provider: specialties with price ranges, certifications, accommodations and latest score.

Each child table is reduced to one array per provider before it joins, so no child multiplies the rows of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.plans.ranking import listed_specialties
from clinirank.plans.score_runs import LATEST_RUN_SQL, scores_of_latest_run
from clinirank.plans.scoring import clean_cost

_SPECIALTY = "struct<specialty_id: bigint, slug: string, n_prices: bigint, min_cost: double, max_cost: double>"
SCHEMA = (f"provider_id bigint, provider_name string, zip_code string, uf int, online_service boolean, weekend_service boolean, "
          f"specialties array<{_SPECIALTY}>, certifications array<string>, accommodations array<string>, score double")


def _names(links: DataFrame, dimension: DataFrame, key: str, name: str, out: str) -> DataFrame:
    """Per provider the distinct names that its links lead to, in code-point order."""
    linked = links.select("provider_id", key).distinct().join(dimension.select(key, name), key)
    return linked.groupBy("provider_id").agg(F.array_sort(F.collect_set(name)).alias(out))


def _priced_specialties(tables: dict[str, DataFrame]) -> DataFrame:
    """Per provider its specialties in id order, each with the number and range of its prices."""
    slug = F.lower(F.regexp_replace("specialty_name", r"^\s+|\s+$", "")).alias("slug")
    cost = clean_cost(F.col("service_cost"))
    prices = tables["health_provider_services"].filter("provider_id IS NOT NULL").groupBy("provider_id", slug).agg(
        F.count(cost).alias("n_prices"), F.min(cost).alias("min_cost"), F.max(cost).alias("max_cost"))
    listed = listed_specialties(tables["provider_specialties"], tables["specialties"]).join(prices, ["provider_id", "slug"], "left")
    one = F.struct("specialty_id", "slug", F.coalesce("n_prices", F.lit(0).cast("long")).alias("n_prices"), "min_cost", "max_cost")
    return listed.groupBy("provider_id").agg(F.array_sort(F.collect_list(one)).alias("specialties"))


def provider_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """The documents, one per provider of the master table; what a provider lacks is an empty array."""
    parts = {
        "specialties": _priced_specialties(tables),
        "certifications": _names(tables["provider_certification"], tables["certification"], "certification_id", "certification_name", "certifications"),
        "accommodations": _names(tables["provider_accommodation"], tables["accommodation"], "accommodation_id", "accommodation_name", "accommodations"),
    }
    profiles = tables["health_provider"].select("provider_id", "provider_name", "zip_code", "uf", "online_service", "weekend_service")
    for part in parts.values():
        profiles = profiles.join(part, "provider_id", "left")
    profiles = profiles.join(scores_of_latest_run(tables["provider_score"]), "provider_id", "left")
    return profiles.withColumns({name: F.coalesce(name, F.array()) for name in parts})


# Reference SQL (DuckDB).
PROVIDER_PROFILES_SQL = f"""
WITH s AS ({LATEST_RUN_SQL}),
p AS (
  SELECT provider_id, lower(regexp_replace(specialty_name, '^\\s+|\\s+$', '', 'g')) AS slug, count(service_cost) AS n,
         min(service_cost) AS low, max(service_cost) AS high FROM health_provider_services GROUP BY 1, 2),
l AS (
  SELECT provider_id, list((specialty_id, slug, coalesce(n, 0), low, high) ORDER BY specialty_id) AS specialties
  FROM (SELECT DISTINCT provider_id, specialty_id, specialty_denormalized_name AS slug FROM provider_specialties JOIN specialties USING (specialty_id))
  LEFT JOIN p USING (provider_id, slug) GROUP BY provider_id),
c AS (
  SELECT provider_id, list(DISTINCT certification_name ORDER BY certification_name) AS certifications
  FROM provider_certification JOIN certification USING (certification_id) GROUP BY provider_id),
a AS (
  SELECT provider_id, list(DISTINCT accommodation_name ORDER BY accommodation_name) AS accommodations
  FROM provider_accommodation JOIN accommodation USING (accommodation_id) GROUP BY provider_id)
SELECT provider_id, provider_name, zip_code, uf, online_service, weekend_service, coalesce(specialties, []) AS specialties,
       coalesce(certifications, []) AS certifications, coalesce(accommodations, []) AS accommodations, score
FROM health_provider LEFT JOIN l USING (provider_id) LEFT JOIN c USING (provider_id) LEFT JOIN a USING (provider_id) LEFT JOIN s USING (provider_id)
"""
