"""Score history: each scoring run is appended with fresh ids and its insertion time.

The history is partitioned by ``run_id``; readers of the latest run prune to
one partition. Earlier runs are kept, so a repeated append adds a run rather
than duplicating providers inside one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinirank.sources.catalog import append_with_ids, partition_values, table_exists

SCORE_COLUMNS = ["provider_id", "service_comp", "cost_comp", "rating_comp", "score"]


def record_score_run(scores: DataFrame, history_path: str) -> int:
    """Append one run of ``scores`` to the history; returns its ``run_id``.

    Runs are numbered from the ``run_id=`` folders, and ids continue after the
    largest id of the latest run, which is the largest overall because each run
    starts above the one before; so the cost of a run does not grow with the
    history.
    """
    spark = scores.sparkSession
    runs = partition_values(spark, history_path, "run_id")
    last = runs[-1] if runs else 0
    start = 1
    if runs:
        latest = spark.read.parquet(f"{history_path}/run_id={last}")
        start = int(latest.agg(F.max("id")).first()[0] or 0) + 1
    run = scores.select(*SCORE_COLUMNS).withColumn("inserted_at", F.current_timestamp()).withColumn(
        "run_id", F.lit(last + 1).cast("long")
    )
    append_with_ids(run, history_path, [F.col("provider_id").asc_nulls_last()], partition_by=["run_id"], start=start)
    return last + 1


def read_run(spark: SparkSession, history_path: str, run_id: int | None = None) -> DataFrame:
    """Rows of one run (the latest by default), with their history ids and insertion time."""
    if run_id is None:
        run_id = partition_values(spark, history_path, "run_id")[-1]
    return spark.read.parquet(history_path).filter(F.col("run_id") == F.lit(run_id))


def latest_scores(spark: SparkSession, history_path: str) -> DataFrame | None:
    """The latest run's scores, or None when nothing has been recorded yet."""
    if not table_exists(spark, history_path):
        return None
    return read_run(spark, history_path).select(*SCORE_COLUMNS)


def scores_of_latest_run(history: DataFrame) -> DataFrame:
    """(``provider_id``, ``score``) of the run with the greatest ``inserted_at``; of a provider's rows there the greatest id counts."""
    latest = history.agg(F.max("inserted_at")).scalar()
    run = history.filter(F.col("provider_id").isNotNull() & (F.col("inserted_at") == latest))
    return run.groupBy("provider_id").agg(F.max_by(F.struct("score"), "id")["score"].alias("score"))


# Reference SQL (DuckDB) for the scores of the latest run.
LATEST_RUN_SQL = """
  SELECT provider_id, score FROM provider_score
  WHERE provider_id IS NOT NULL AND inserted_at = (SELECT max(inserted_at) FROM provider_score)
  QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY id DESC) = 1
"""
