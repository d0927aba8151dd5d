"""Price-line analyses: peer benchmarks, state price index, distributions and line hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.operators.numbering import dense_sequence
from clinirank.operators.profiling import describe
from clinirank.plans.scoring import clean_cost

PRICE_LINE_COLUMNS = ["provider_id", "service_id", "service_name", "service_cost", "specialty_name"]


def specialty_mean_cost(services: DataFrame) -> DataFrame:
    """Per exact specialty_name: lines, priced lines and the mean price (every line weighted once)."""
    cost = clean_cost(F.col("service_cost"))
    return services.groupBy("specialty_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(cost).alias("n_priced"), F.avg(cost).alias("mean_cost")
    )


def specialty_price_index_by_state(services: DataFrame, health_provider: DataFrame) -> DataFrame:
    """Mean price per (state, specialty) against the specialty's national mean over all lines.

    Lines are summed per (provider, specialty) before the provider join, so a
    provider holding a large share of the lines reaches the join as a few rows.
    """
    cost = clean_cost(F.col("service_cost"))
    national = specialty_mean_cost(services).select("specialty_name", F.col("mean_cost").alias("national_mean_cost"))
    per_provider = services.filter(F.col("provider_id").isNotNull()).groupBy("provider_id", "specialty_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(cost).alias("_priced"), F.sum(cost).alias("_sum")
    )
    by_state = (
        per_provider.join(health_provider.select("provider_id", "uf"), "provider_id")
        .groupBy("uf", "specialty_name")
        .agg(F.sum("_rows").alias("n_rows"), (F.sum("_sum") / F.sum("_priced")).alias("mean_cost"))
    )
    return by_state.join(national, "specialty_name").select(
        "uf", "specialty_name", "n_rows", "mean_cost", "national_mean_cost",
        F.when(F.col("national_mean_cost") != 0, F.col("mean_cost") / F.col("national_mean_cost")).alias("price_index"),
    )


def resent_price_lines(services: DataFrame) -> DataFrame:
    """Groups of identical price lines (NULL equal to NULL) sent under two or more ids.

    Lines are counted first, and ids are collected only for those found
    repeatedly, which is bounded by how often one line was re-sent.
    """
    counts = services.groupBy(*PRICE_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") >= 2)
    repeated = counts.select(*(F.col(c).alias(f"_{c}") for c in PRICE_LINE_COLUMNS), "n_rows")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PRICE_LINE_COLUMNS]
    return services.join(repeated, same).groupBy(*PRICE_LINE_COLUMNS).agg(
        F.max("n_rows").alias("n_rows"), F.array_sort(F.collect_list("id")).alias("ids")
    )


def specialty_slug_mismatches(services: DataFrame, specialties: DataFrame) -> DataFrame:
    """Specialty names on price lines matching no slug exactly, with their trimmed lower-case match."""
    slugs = specialties.select(F.col("specialty_denormalized_name").alias("slug")).distinct()
    names = services.groupBy("specialty_name").agg(F.count(F.lit(1)).alias("n_rows"))
    unmatched = names.join(slugs, names["specialty_name"] == slugs["slug"], "left_anti")
    return unmatched.join(slugs, F.lower(F.regexp_replace(unmatched["specialty_name"], r"^\s+|\s+$", "")) == slugs["slug"], "left").select(
        "specialty_name", "n_rows", F.col("slug").alias("normalized_match")
    )


def describe_services_per_provider(services: DataFrame) -> DataFrame:
    per_provider = services.filter(F.col("provider_id").isNotNull()).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    return describe(per_provider, [], "n_lines", integral=True)


def describe_costs_by_specialty(services: DataFrame) -> DataFrame:
    priced = services.select("specialty_name", clean_cost(F.col("service_cost")).alias("service_cost"))
    return describe(priced, ["specialty_name"], "service_cost")


def approx_distinct_providers_by_specialty(services: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HLL sketch per specialty: list mode keeps small counts exact, ~0.8% error beyond."""
    return services.groupBy("specialty_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("provider_id"), lg_config_k)).alias("approx_providers")
    )


def approx_cost_quantiles_by_specialty(services: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 price per specialty from a bounded-size quantile summary."""
    cost = clean_cost(F.col("service_cost"))
    q = F.percentile_approx(cost, [0.5, 0.9, 0.99], accuracy)
    return services.groupBy("specialty_name").agg(F.count(cost).alias("n"), q.alias("_q")).select(
        "specialty_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def number_service_rows(services: DataFrame) -> DataFrame:
    """Dense 1-based line numbers by provider_id (NULL last), service_id, then id."""
    order = [F.col("provider_id").asc_nulls_last(), F.col("service_id").asc_nulls_last(), F.col("id").asc_nulls_last()]
    return dense_sequence(services.select("id", "provider_id", "service_id"), order, out="row_no").select("id", "row_no")


SPECIALTY_MEAN_COST_SQL = """
SELECT specialty_name, count(*) AS n_rows, count(service_cost) AS n_priced, avg(service_cost) AS mean_cost
FROM health_provider_services GROUP BY specialty_name
"""

SPECIALTY_PRICE_INDEX_BY_STATE_SQL = f"""
WITH national AS ({SPECIALTY_MEAN_COST_SQL}),
by_state AS (
  SELECT hp.uf, s.specialty_name, count(*) AS n_rows, avg(s.service_cost) AS mean_cost
  FROM health_provider_services s JOIN health_provider hp ON s.provider_id = hp.provider_id
  GROUP BY hp.uf, s.specialty_name
)
SELECT b.uf, b.specialty_name, b.n_rows, b.mean_cost, n.mean_cost AS national_mean_cost,
       CASE WHEN n.mean_cost <> 0 THEN b.mean_cost / n.mean_cost END AS price_index
FROM by_state b JOIN national n ON b.specialty_name = n.specialty_name
"""

RESENT_PRICE_LINES_SQL = """
SELECT provider_id, service_id, service_name, service_cost, specialty_name, count(*) AS n_rows,
       list(id ORDER BY id) AS ids
FROM health_provider_services
GROUP BY provider_id, service_id, service_name, service_cost, specialty_name
HAVING count(*) >= 2
"""

SPECIALTY_SLUG_MISMATCHES_SQL = """
WITH names AS (SELECT specialty_name, count(*) AS n_rows FROM health_provider_services GROUP BY specialty_name),
slugs AS (SELECT DISTINCT specialty_denormalized_name AS slug FROM specialties)
SELECT n.specialty_name, n.n_rows, m.slug AS normalized_match
FROM names n LEFT JOIN slugs m ON lower(trim(n.specialty_name)) = m.slug
WHERE n.specialty_name NOT IN (SELECT slug FROM slugs)
"""

DESCRIBE_SERVICES_PER_PROVIDER_SQL = """
WITH v AS (SELECT provider_id, count(*) AS x FROM health_provider_services
           WHERE provider_id IS NOT NULL GROUP BY provider_id)
SELECT count(x) AS n, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM v
"""

DESCRIBE_COSTS_BY_SPECIALTY_SQL = """
SELECT specialty_name, count(service_cost) AS n, avg(service_cost) AS mean,
       CASE WHEN count(service_cost) >= 2 THEN stddev_samp(service_cost) END AS stddev,
       min(service_cost) AS min_value, quantile_cont(service_cost, 0.25) AS q1,
       quantile_cont(service_cost, 0.5) AS median, quantile_cont(service_cost, 0.75) AS q3,
       max(service_cost) AS max_value
FROM health_provider_services GROUP BY specialty_name
"""

NUMBER_SERVICE_ROWS_SQL = """
SELECT id, row_number() OVER (ORDER BY provider_id NULLS LAST, service_id, id) AS row_no
FROM health_provider_services
"""
