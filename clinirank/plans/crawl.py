"""Crawl results against the registry and the provider table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.functions.text import collapse_blanks, postcode8
from clinirank.sources import api
from clinirank.plans import registry as registry_plan


def reconcile_crawl_with_registry(establishments: DataFrame, registry: DataFrame) -> DataFrame:
    """Codes in the crawl, the registry or both, and whether names and postcodes agree."""
    left = establishments.select(
        "provider_id", F.col("provider_name").alias("_api_name"), F.col("postcode").alias("_api_cep"),
        F.lit(True).alias("in_api"),
    )
    right = registry.select(
        F.col("co_cnes").alias("provider_id"), F.col("no_fantasia").alias("_reg_name"),
        F.col("co_cep").alias("_reg_cep"), F.lit(True).alias("in_registry"),
    )
    both = left.join(right, "provider_id", "full_outer")
    in_api = F.coalesce(F.col("in_api"), F.lit(False))
    in_reg = F.coalesce(F.col("in_registry"), F.lit(False))

    def name_key(c):
        return F.lower(collapse_blanks(c))

    name_match = F.coalesce(name_key(F.col("_api_name")) == name_key(F.col("_reg_name")), F.lit(False))
    cep_match = F.coalesce(postcode8(F.col("_api_cep")) == postcode8(F.col("_reg_cep")), F.lit(False))
    paired = in_api & in_reg
    return both.select(
        "provider_id",
        in_api.alias("in_api"),
        in_reg.alias("in_registry"),
        F.when(paired, name_match).alias("name_match"),
        F.when(paired, cep_match).alias("postcode_match"),
    )


def providers_by_region(health_provider: DataFrame, states: DataFrame) -> DataFrame:
    """Provider counts per (region, state), per region and in total: a ROLLUP of the counts per state."""
    with_region = health_provider.groupBy("uf").agg(F.count(F.lit(1)).alias("n")).join(
        states.select(F.col("uf_id").alias("uf"), "region_id"), "uf", "left"
    )
    rolled = with_region.rollup("region_id", "uf").agg(
        F.sum("n").alias("n_providers"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "state").when(F.col("_g") == 1, "region").otherwise("total")
    return rolled.select(level.alias("level"), F.col("region_id").cast("int"), F.col("uf").cast("int"), "n_providers")


def reconcile_sql() -> str:
    return f"""WITH e AS ({api.FLATTEN_ESTABLISHMENTS_SQL}), r AS ({registry_plan.DEDUPE_REGISTRY_SQL})
SELECT coalesce(e.provider_id, r.co_cnes) AS provider_id, e.provider_id IS NOT NULL AS in_api,
       r.co_cnes IS NOT NULL AS in_registry,
       CASE WHEN e.provider_id IS NOT NULL AND r.co_cnes IS NOT NULL THEN
         coalesce(lower(trim(regexp_replace(e.provider_name, '\\s+', ' ', 'g')))
                  = lower(trim(regexp_replace(r.no_fantasia, '\\s+', ' ', 'g'))), false) END AS name_match,
       CASE WHEN e.provider_id IS NOT NULL AND r.co_cnes IS NOT NULL THEN
         coalesce(lpad(regexp_replace(e.postcode, '[^0-9]', '', 'g'), CAST(greatest(8, length(regexp_replace(e.postcode, '[^0-9]', '', 'g'))) AS INT), '0')
                  = lpad(regexp_replace(r.co_cep, '[^0-9]', '', 'g'), CAST(greatest(8, length(regexp_replace(r.co_cep, '[^0-9]', '', 'g'))) AS INT), '0'), false) END AS postcode_match
FROM e FULL OUTER JOIN r ON e.provider_id = r.co_cnes"""


RECONCILE_CRAWL_WITH_REGISTRY_SQL = reconcile_sql()

PROVIDERS_BY_REGION_SQL = f"""
WITH st AS ({api.FLATTEN_STATES_SQL}),
h AS (SELECT hp.uf, st.region_id FROM health_provider hp LEFT JOIN st ON hp.uf = st.uf_id)
SELECT CASE grouping(region_id, uf) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region_id, uf, count(*) AS n_providers
FROM h GROUP BY ROLLUP (region_id, uf)
"""
