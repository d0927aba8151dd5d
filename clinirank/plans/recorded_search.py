"""Provider search over recorded scores: a stored table with each specialty's providers, best first.

The table has one folder per specialty slug, so a search reads its own specialty alone. It names the score run that it was
built from, and a search that finds a newer run recorded builds it anew first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinirank.operators.numbering import rank_within_groups
from clinirank.plans.directory import ANY, flag_filter, provider_specialty_lists
from clinirank.plans.ranking import listed_specialties
from clinirank.plans.score_runs import LATEST_RUN_SQL, scores_of_latest_run
from clinirank.sources.catalog import latest_snapshot, snapshot_versions

COLUMNS = ["specialty_id", "slug", "rank", "provider_id", "provider_name", "zip_code", "online_service", "weekend_service", "score", "specialties"]
_SCHEMA = ("specialty_id long, rank long, provider_id long, provider_name string, zip_code string, online_service boolean, "
           "weekend_service boolean, score double, specialties string, slug string")


def ranked_by_specialty(history: DataFrame, health_provider: DataFrame, provider_specialties: DataFrame, specialties: DataFrame) -> DataFrame:
    """Each specialty's providers by their latest recorded score, those without one last, then by id."""
    scored = health_provider.select("provider_id", "provider_name", "zip_code", "online_service", "weekend_service").join(
        scores_of_latest_run(history), "provider_id", "left").join(provider_specialty_lists(provider_specialties, specialties).select("provider_id", "specialties"), "provider_id", "left")
    listed = listed_specialties(provider_specialties, specialties).join(scored, "provider_id")
    best_first = listed.withColumn("_unscored", F.col("score").isNull()).withColumn("_below", -F.col("score"))
    ranked = rank_within_groups(best_first, ["specialty_id"], ["_unscored", "_below", "provider_id"])
    return ranked.withColumn("rank", F.col("_rank") + 1).select(*COLUMNS)


def latest_run_number(history: DataFrame) -> int:
    """The time of the latest recorded run in microseconds, 0 without any; it numbers the table's versions."""
    return history.agg(F.unix_micros(F.max("inserted_at"))).first()[0] or 0


def store_search_table(ranked: DataFrame, root: str, run: int) -> None:
    """Store the table as built from score run ``run``, replacing an earlier one of the same run."""
    ranked.repartition("slug", F.pmod("rank", F.lit(16))).sortWithinPartitions("slug", "rank").write.mode("overwrite").partitionBy("slug").parquet(f"{root}/version={run}")


def is_current(spark: SparkSession, root: str, run: int) -> bool:
    """Whether the stored table was built from run ``run`` or a later one."""
    return any(version >= run for version in snapshot_versions(spark, root))


def read_search_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(latest_snapshot(spark, root)).select(*COLUMNS)


def search(table: DataFrame, slug: str, online=ANY, weekend=ANY) -> DataFrame:
    """The providers of one specialty with the wanted flags (True, False or ``'any'``), best first."""
    wanted = (F.col("slug") == slug) & flag_filter("online_service", online) & flag_filter("weekend_service", weekend)
    return table.filter(wanted).orderBy("rank")


# Reference SQL (DuckDB).
RECORDED_SEARCH_SQL = f"""
WITH s AS ({LATEST_RUN_SQL}),
lists AS (
  SELECT provider_id, string_agg(specialty_name, ',' ORDER BY specialty_id, specialty_name) AS specialties
  FROM provider_specialties JOIN specialties USING (specialty_id) GROUP BY provider_id),
l AS (SELECT DISTINCT provider_id, specialty_id, specialty_denormalized_name AS slug FROM provider_specialties JOIN specialties USING (specialty_id))
SELECT specialty_id, slug, row_number() OVER (PARTITION BY specialty_id ORDER BY score DESC NULLS LAST, provider_id) AS rank,
       provider_id, provider_name, zip_code, online_service, weekend_service, score, specialties
FROM l JOIN health_provider USING (provider_id) LEFT JOIN s USING (provider_id) LEFT JOIN lists USING (provider_id)
"""
