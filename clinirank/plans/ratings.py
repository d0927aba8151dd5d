"""Per-provider rating totals: counts, mean scores and the span of rating times.

The batch form is one grouped aggregate; the streaming form in
``clinirank.streaming.jobs`` keeps the same totals in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rating_summary(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("provider_id").isNotNull()).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("score_quality").alias("mean_quality"),
        F.avg("score_facilites").alias("mean_facilities"),
        F.avg("score_attendance").alias("mean_attendance"),
        F.min("evaluated_at").alias("first_evaluated_at"),
        F.max("evaluated_at").alias("last_evaluated_at"),
    )


RATING_SUMMARY_SQL = """
SELECT provider_id, count(*) AS n_ratings, avg(score_quality) AS mean_quality,
       avg(score_facilites) AS mean_facilities, avg(score_attendance) AS mean_attendance,
       min(evaluated_at) AS first_evaluated_at, max(evaluated_at) AS last_evaluated_at
FROM service_evaluation WHERE provider_id IS NOT NULL GROUP BY provider_id
"""
