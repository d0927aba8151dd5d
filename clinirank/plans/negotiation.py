"""Where to negotiate prices: what providers charge above the usual price of the same service in their state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.operators.profiling import with_group_median
from clinirank.plans.pricing import PRICE_LINE_COLUMNS
from clinirank.plans.scoring import clean_cost


def negotiation_targets(services: DataFrame, health_provider: DataFrame) -> DataFrame:
    """Per provider: its price lines, how many lie above the usual price, and by how much in all.

    The usual price is the median over all lines for the same service name in the state, the provider's own included.
    Lines sent again under another id count once; lines without a price above zero and those of unknown providers
    don't count. Lines below the usual price offset nothing.
    """
    priced = services.withColumn("service_cost", clean_cost(F.col("service_cost"))).filter("service_cost > 0")
    lines = priced.select(*PRICE_LINE_COLUMNS).distinct().join(health_provider.select("provider_id", "uf"), "provider_id")
    usual = with_group_median(lines.select("provider_id", "uf", "service_name", "service_cost"), ["uf", "service_name"], "service_cost", "usual_cost")
    above = F.greatest(F.col("service_cost") - F.col("usual_cost"), F.lit(0.0))
    return usual.groupBy("provider_id", "uf").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(above > 0).alias("n_above"), F.sum("service_cost").alias("total_cost"),
        F.sum("usual_cost").alias("usual_cost"), F.sum(above).alias("excess_cost"))


# Reference SQL (DuckDB).
NEGOTIATION_TARGETS_SQL = """
WITH l AS (
  SELECT DISTINCT provider_id, uf, service_id, service_name, service_cost, specialty_name
  FROM health_provider_services JOIN health_provider USING (provider_id) WHERE service_cost > 0 AND NOT isnan(service_cost)),
m AS (SELECT uf, service_name, median(service_cost) AS usual FROM l GROUP BY uf, service_name)
SELECT provider_id, l.uf, count(*) AS n_lines, count(*) FILTER (WHERE service_cost > usual) AS n_above, sum(service_cost) AS total_cost,
       sum(usual) AS usual_cost, sum(greatest(service_cost - usual, 0)) AS excess_cost
FROM l JOIN m ON l.uf IS NOT DISTINCT FROM m.uf AND l.service_name = m.service_name GROUP BY provider_id, l.uf
"""
