"""The score history by month: every provider's score as it stood at each month's end.

Only ratings have dates. They are summed per provider and month in one pass; running totals then give the mean rating
at every month's end, and each month is scaled over its own providers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinirank.plans import scoring

_SCHEMA = "provider_id long, rating_comp double, score double, month date"


def ratings_by_month_end(ratings: DataFrame) -> DataFrame:
    """(``month``, ``provider_id``, ``rating_comp``): the mean of all complete ratings until each month's end.

    Months are those with any rating, of any provider. A provider has a row from its first rated month on.
    """
    month = F.trunc("evaluated_at", "month")
    # One row per calendar month, so sending it to every task is safe.
    rated = F.broadcast(ratings.filter("evaluated_at IS NOT NULL").select(month.alias("month")).distinct())
    total = scoring.first_rating_total(*[F.col(c) for c in ("score_quality", "score_facilites", "score_attendance")])
    monthly = (
        ratings.filter("provider_id IS NOT NULL AND evaluated_at IS NOT NULL").withColumn("total", total).filter("total IS NOT NULL")
        .groupBy("provider_id", month.alias("since")).agg(F.sum("total").alias("total"), F.count("total").alias("n"))
    )
    own = Window.partitionBy("provider_id").orderBy("since")
    running = monthly.select("provider_id", "since", F.lead("since").over(own).alias("until"), F.sum("total").over(own).alias("total"), F.sum("n").over(own).alias("n"))
    last = F.coalesce(F.add_months("until", -1), ratings.agg(F.max(month)).scalar())
    held = F.explode(F.sequence(F.col("since"), last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    return running.select(held, "provider_id", (F.col("total") / (3 * F.col("n"))).alias("rating_comp")).join(rated, "month", "left_semi")


def monthly_scores(tables: dict[str, DataFrame]) -> DataFrame:
    """(``month``, ``provider_id``, ``rating_comp``, ``score``) by the documented formula, for every provider with a score then."""
    facts = scoring.provider_facts(tables["provider_specialties"], tables["provider_certification"], tables["health_provider"],
                                   tables["health_provider_services"])
    fixed = facts.filter("n_specialty_rows > 0").select(
        "provider_id", (scoring.service_comp_expr(True).cast("double") + scoring.cost_comp_expr(True)).alias("fixed"))
    raw = ratings_by_month_end(tables["service_evaluation"]).join(fixed.filter("fixed IS NOT NULL"), "provider_id").withColumn(
        "raw", F.col("fixed") + F.col("rating_comp"))
    # One row per calendar month, so sending it to every task is safe.
    bounds = F.broadcast(raw.groupBy("month").agg(F.min("raw").alias("low"), F.max("raw").alias("high")))
    score = F.when(F.col("high") > F.col("low"), (F.col("raw") - F.col("low")) / (F.col("high") - F.col("low"))).otherwise(0.0)
    return raw.join(bounds, "month").select("month", "provider_id", "rating_comp", score.alias("score"))


def write_months(scores: DataFrame, path: str) -> None:
    """Store monthly scores in one folder per month; months that are there already are replaced, others stay."""
    scores.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """The stored monthly scores; a filter on ``month`` reads only its folders."""
    return spark.read.schema(_SCHEMA).parquet(path).select("month", "provider_id", "rating_comp", "score")


# Reference SQL (DuckDB): every month on its own.
MONTHLY_SCORES_SQL = f"""
WITH s AS ({scoring.PROVIDER_SCORE_DOCUMENTED_SQL}),
months AS (SELECT DISTINCT CAST(date_trunc('month', evaluated_at) AS DATE) AS month FROM service_evaluation WHERE evaluated_at IS NOT NULL),
r AS (
  SELECT month, provider_id, avg((score_quality + score_facilites + score_attendance) / 3.0) AS rating_comp
  FROM months JOIN service_evaluation ON evaluated_at < month + INTERVAL 1 MONTH GROUP BY month, provider_id),
raw AS (
  SELECT month, provider_id, r.rating_comp, s.service_comp + s.cost_comp + r.rating_comp AS raw FROM r JOIN s USING (provider_id)
  WHERE s.service_comp + s.cost_comp + r.rating_comp IS NOT NULL)
SELECT month, provider_id, rating_comp,
       CASE WHEN max(raw) OVER w = min(raw) OVER w THEN 0.0 ELSE (raw - min(raw) OVER w) / (max(raw) OVER w - min(raw) OVER w) END AS score
FROM raw WINDOW w AS (PARTITION BY month)
"""
