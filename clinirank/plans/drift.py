"""How provider scores moved between the two latest runs of the score history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.operators.numbering import dense_sequence

COMPONENTS = ["service", "cost", "rating"]


def score_drift(history: DataFrame, health_provider: DataFrame) -> DataFrame:
    """Providers scored in both of the two latest runs, ranked by how far their score moved.

    A run is all rows of one ``inserted_at``; of a provider's rows in a run the
    one with the greatest id counts. With fewer than two runs there are no rows.
    """
    runs = history.select("inserted_at").distinct().orderBy(F.col("inserted_at").desc()).limit(2)
    row = F.struct("score", *[f"{c}_comp" for c in COMPONENTS])
    per_run = (
        history.filter(F.col("provider_id").isNotNull())
        .join(runs, "inserted_at", "left_semi")
        .groupBy("provider_id", "inserted_at")
        .agg(F.max_by(row, F.col("id")).alias("_row"))
        .filter(F.col("_row.score").isNotNull())
    )
    both = (
        per_run.groupBy("provider_id")
        .agg(F.count(F.lit(1)).alias("_runs"), F.min_by("_row", "inserted_at").alias("_old"),
             F.max_by("_row", "inserted_at").alias("_new"))
        .filter(F.col("_runs") == 2)
    )
    moved = both.join(health_provider.select("provider_id", "provider_name"), "provider_id", "left").select(
        "provider_id", "provider_name",
        F.col("_old.score").alias("previous_score"), F.col("_new.score").alias("latest_score"),
        (F.col("_new.score") - F.col("_old.score")).alias("drift"),
        *[(F.col(f"_new.{c}_comp") - F.col(f"_old.{c}_comp")).alias(f"{c}_drift") for c in COMPONENTS],
    ).withColumn("_size", F.abs("drift"))
    return dense_sequence(moved, [F.col("_size").desc(), F.col("provider_id").asc()], out="drift_rank").drop("_size")


SCORE_DRIFT_SQL = """
WITH runs AS (SELECT DISTINCT inserted_at FROM provider_score ORDER BY inserted_at DESC LIMIT 2),
kept AS (
  SELECT * FROM provider_score WHERE provider_id IS NOT NULL AND inserted_at IN (SELECT inserted_at FROM runs)
  QUALIFY row_number() OVER (PARTITION BY provider_id, inserted_at ORDER BY id DESC) = 1
)
SELECT n.provider_id, hp.provider_name, o.score AS previous_score, n.score AS latest_score, n.score - o.score AS drift,
       n.service_comp - o.service_comp AS service_drift, n.cost_comp - o.cost_comp AS cost_drift,
       n.rating_comp - o.rating_comp AS rating_drift,
       row_number() OVER (ORDER BY abs(n.score - o.score) DESC, n.provider_id) AS drift_rank
FROM kept n JOIN kept o ON n.provider_id = o.provider_id AND n.inserted_at > o.inserted_at
LEFT JOIN health_provider hp ON n.provider_id = hp.provider_id
WHERE n.score IS NOT NULL AND o.score IS NOT NULL
"""
