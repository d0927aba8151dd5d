"""State-level summaries: specialty coverage, certification mix, score summary, rating trend.

Each is a grouped aggregate over provider-grain facts. Provider-to-specialty
and provider-to-certification links are made distinct first (a repeated pair
counts once), and only providers of the master table count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def specialty_coverage_by_state(health_provider: DataFrame, provider_specialties: DataFrame,
                                specialties: DataFrame) -> DataFrame:
    """Counts per (state, specialty) are aggregated on ids first; names are attached to the small result."""
    links = (
        provider_specialties.filter(F.col("provider_id").isNotNull() & F.col("specialty_id").isNotNull())
        .select("provider_id", "specialty_id")
        .distinct()
        .join(specialties.select("specialty_id"), "specialty_id", "left_semi")
    )
    hp = health_provider.select("provider_id", "uf", "online_service", "weekend_service")
    counts = (
        links.join(hp, "provider_id")
        .groupBy("uf", "specialty_id")
        .agg(
            F.count(F.lit(1)).alias("n_providers"),
            F.count_if(F.coalesce(F.col("online_service"), F.lit(False))).alias("n_online"),
            F.count_if(F.coalesce(F.col("weekend_service"), F.lit(False))).alias("n_weekend"),
        )
    )
    return counts.join(specialties.select("specialty_id", "specialty_name"), "specialty_id").select(
        "uf", "specialty_id", "specialty_name", "n_providers", "n_online", "n_weekend"
    )


def certification_mix_by_state(health_provider: DataFrame, provider_certification: DataFrame,
                               certification: DataFrame) -> DataFrame:
    """Holders per (state, certification) over the state's provider count; names attached last."""
    hp = health_provider.select("provider_id", "uf")
    state_sizes = hp.groupBy("uf").agg(F.count(F.lit(1)).alias("_state_rows"))
    holders = (
        provider_certification.filter(F.col("provider_id").isNotNull() & F.col("certification_id").isNotNull())
        .select("provider_id", "certification_id")
        .distinct()
        .join(certification.select("certification_id"), "certification_id", "left_semi")
        .join(hp, "provider_id")
        .groupBy("uf", "certification_id")
        .agg(F.count(F.lit(1)).alias("n_providers"))
    )
    return (
        holders.join(state_sizes, "uf")
        .join(certification.select("certification_id", "certification_name"), "certification_id")
        .select("uf", "certification_id", "certification_name", "n_providers",
                (F.col("n_providers") / F.col("_state_rows")).alias("share"))
    )


def score_summary_by_state(health_provider: DataFrame, scores: DataFrame) -> DataFrame:
    joined = health_provider.select("provider_id", "uf").join(scores.select("provider_id", "score"), "provider_id", "left")
    return joined.groupBy("uf").agg(
        F.count(F.lit(1)).alias("n_providers"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def monthly_rating_trend(ratings: DataFrame, health_provider: DataFrame) -> DataFrame:
    """Monthly mean rating per state; ratings are summed per (provider, month) before the provider join."""
    q, f, a = F.col("score_quality"), F.col("score_facilites"), F.col("score_attendance")
    complete = q.isNotNull() & f.isNotNull() & a.isNotNull()
    per_provider = (
        ratings.filter(F.col("provider_id").isNotNull())
        .withColumn("month", F.trunc(F.col("evaluated_at"), "month"))
        .groupBy("provider_id", "month")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(complete).alias("_complete"),
            F.sum(F.when(complete, (q + f + a).cast("double") / F.lit(3.0))).alias("_sum"),
        )
    )
    return (
        per_provider.join(health_provider.select("provider_id", "uf"), "provider_id")
        .groupBy("uf", "month")
        .agg(
            F.sum("_n").alias("n_ratings"),
            F.sum("_complete").alias("n_complete"),
            (F.sum("_sum") / F.sum("_complete")).alias("mean_rating"),
        )
    )


SPECIALTY_COVERAGE_BY_STATE_SQL = """
WITH links AS (
  SELECT DISTINCT provider_id, specialty_id FROM provider_specialties
  WHERE provider_id IS NOT NULL AND specialty_id IS NOT NULL
)
SELECT hp.uf, l.specialty_id, any_value(sp.specialty_name) AS specialty_name, count(*) AS n_providers,
       count(*) FILTER (WHERE hp.online_service) AS n_online, count(*) FILTER (WHERE hp.weekend_service) AS n_weekend
FROM links l JOIN specialties sp ON l.specialty_id = sp.specialty_id
JOIN health_provider hp ON l.provider_id = hp.provider_id
GROUP BY hp.uf, l.specialty_id
"""

CERTIFICATION_MIX_BY_STATE_SQL = """
WITH links AS (
  SELECT DISTINCT provider_id, certification_id FROM provider_certification
  WHERE provider_id IS NOT NULL AND certification_id IS NOT NULL
), sizes AS (SELECT uf, count(*) AS n FROM health_provider GROUP BY uf)
SELECT hp.uf, l.certification_id, any_value(c.certification_name) AS certification_name, count(*) AS n_providers,
       count(*) / any_value(sizes.n) AS share
FROM links l JOIN certification c ON l.certification_id = c.certification_id
JOIN health_provider hp ON l.provider_id = hp.provider_id
JOIN sizes ON hp.uf = sizes.uf
GROUP BY hp.uf, l.certification_id
"""

MONTHLY_RATING_TREND_SQL = """
SELECT hp.uf, CAST(date_trunc('month', se.evaluated_at) AS DATE) AS month, count(*) AS n_ratings,
       count(*) FILTER (WHERE score_quality IS NOT NULL AND score_facilites IS NOT NULL
                        AND score_attendance IS NOT NULL) AS n_complete,
       avg((score_quality + score_facilites + score_attendance) / 3.0) AS mean_rating
FROM service_evaluation se JOIN health_provider hp ON se.provider_id = hp.provider_id
GROUP BY hp.uf, month
"""


def score_summary_sql(score_sql: str) -> str:
    return f"""WITH s AS ({score_sql})
SELECT hp.uf, count(*) AS n_providers, count(s.score) AS n_scored, avg(s.score) AS mean_score,
       min(s.score) AS min_score, max(s.score) AS max_score
FROM health_provider hp LEFT JOIN s ON hp.provider_id = s.provider_id
GROUP BY hp.uf"""


def _score_sql() -> str:
    from clinirank.plans.scoring import PROVIDER_SCORE_SQL

    return PROVIDER_SCORE_SQL


SCORE_SUMMARY_BY_STATE_SQL = score_summary_sql(_score_sql())
