"""Streaming jobs: establishments, registry history, task priorities, rating totals and incremental scores.

Each job reads newly landed Parquet files from a landing folder with Structured
Streaming, records its progress in a checkpoint folder (so a stopped job
resumes without losing or repeating input) and keeps a keyed table current by
appending each batch's changes (``ChangeTable``). Runs use ``availableNow``:
everything landed so far is processed in micro-batches, then the job stops and
merges the stored changes if they have grown enough; scheduling the same call
again continues from the checkpoint.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinirank.operators.ranking import latest_per_key
from clinirank.plans import registry_history, scoring, tasks
from clinirank.session import stored
from clinirank.sources import api
from clinirank.streaming.changes import ChangeTable
from clinirank.tables import SCHEMAS

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source(spark: SparkSession, landing: str, table: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing)


def _run(stream: DataFrame, process, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---- establishments ----------------------------------------------------------------------------------------


def establishments_table(root: str) -> ChangeTable:
    order = ["fetched_at", "response_id", "_pos"]
    return ChangeTable(os.path.join(root, "establishments"), lambda rows: latest_per_key(rows, ["provider_id"], order))


def stream_establishments(spark: SparkSession, landing: str, root: str, max_files: int | None = 1) -> DataFrame:
    """Keep the establishments table current from landed API responses; returns the table.

    Each micro-batch is deduplicated by response_id; error and malformed
    responses are set aside per epoch under ``quarantine``, and every item of
    the good establishment pages is stored, the latest response winning.
    """
    table = establishments_table(root)

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.dropDuplicates(["response_id"]).persist()
        try:
            parsed = api.parsed_items(batch)
            bad = parsed.filter(F.col("outcome") != api.OK).select(
                "response_id", "endpoint", "uf_id", "municipio_id", "page", "status_code", "fetched_at", "outcome"
            )
            bad.write.mode("overwrite").parquet(os.path.join(root, "quarantine", f"epoch={epoch_id}"))
            table.append(api.establishment_items(batch), epoch_id)
        finally:
            batch.unpersist()

    _run(_source(spark, landing, "api_responses", max_files), process, os.path.join(root, "_checkpoints", "establishments"))
    table.compact(spark)
    current = table.read(spark)
    if current is None:
        return spark.createDataFrame([], api.ESTABLISHMENTS_SCHEMA)
    return current.select(*api.ESTABLISHMENT_COLUMNS)


# ---- task priorities ---------------------------------------------------------------------------------------


def task_event_log(root: str) -> ChangeTable:
    return ChangeTable(os.path.join(root, "task_event_log"), lambda rows: rows.select(*tasks.EVENT_COLUMNS).distinct())


def stream_task_state(spark: SparkSession, landing: str, root: str, max_files: int | None = 1) -> DataFrame:
    """Keep the log of distinct task events from arriving ones; returns one current row per task.

    The state is the latest event by the tie-break order, with the number of
    distinct events and the first event time, so neither a repeated nor a late
    event ever leaves a wrong state.
    """
    log = task_event_log(root)
    _run(_source(spark, landing, "task_events", max_files), log.append, os.path.join(root, "_checkpoints", "tasks"))
    log.compact(spark)
    events = log.read(spark)
    return tasks.current_task_state(spark.createDataFrame([], SCHEMAS["task_events"]) if events is None else events)


def stream_task_priorities(spark: SparkSession, landing: str, root: str, max_files: int | None = 1) -> DataFrame:
    """Keep the task event log current from arriving events; returns the ranked open tasks."""
    return tasks.prioritize(stream_task_state(spark, landing, root, max_files))


# ---- registry history --------------------------------------------------------------------------------------


def registry_updates(root: str) -> ChangeTable:
    """The stored updates of the registry, from which its versions and its state at any time follow."""
    return ChangeTable(os.path.join(root, "registry_updates"), registry_history.one_row_per_update)


def stream_registry_history(spark: SparkSession, landing: str, root: str, max_files: int | None = 1) -> DataFrame:
    """Keep every update of the registry as it arrives, in any order and however often; returns all versions."""
    table = registry_updates(root)
    _run(_source(spark, landing, "registry_raw", max_files), table.append, os.path.join(root, "_checkpoints", "registry"))
    table.compact(spark)
    updates = table.read(spark)
    return registry_history.registry_versions(spark.createDataFrame([], SCHEMAS["registry_raw"]) if updates is None else updates)


# ---- rating totals -----------------------------------------------------------------------------------------


_RATING_TOTALS = ("provider_id long, n_ratings long, sum_quality long, n_quality long, sum_facilities long, n_facilities long, "
                  "sum_attendance long, n_attendance long, first_evaluated_at timestamp, last_evaluated_at timestamp")


def rating_totals_table(root: str) -> ChangeTable:
    return ChangeTable(os.path.join(root, "rating_totals"), lambda rows: latest_per_key(rows, ["provider_id"], ["_epoch"]))


def stream_rating_summary(spark: SparkSession, landing: str, root: str, max_files: int | None = 1) -> DataFrame:
    """Per-provider rating totals maintained by a streaming aggregation; returns the summary.

    Spark's state store holds the running totals and commits them with the
    checkpoint, so a restart neither loses nor double counts a rating. No
    watermark is set: a rating arriving days late still counts. Each batch's
    updated totals replace the stored rows of those providers.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    table = rating_totals_table(root)
    q, f, a = F.col("score_quality"), F.col("score_facilites"), F.col("score_attendance")
    totals = (
        _source(spark, landing, "service_evaluation", max_files)
        .filter(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.sum(q).alias("sum_quality"), F.count(q).alias("n_quality"),
            F.sum(f).alias("sum_facilities"), F.count(f).alias("n_facilities"),
            F.sum(a).alias("sum_attendance"), F.count(a).alias("n_attendance"),
            F.min("evaluated_at").alias("first_evaluated_at"),
            F.max("evaluated_at").alias("last_evaluated_at"),
        )
    )

    def process(batch: DataFrame, epoch_id: int) -> None:
        table.append(batch.withColumn("_epoch", F.lit(epoch_id).cast("long")), epoch_id)

    _run(totals, process, os.path.join(root, "_checkpoints", "ratings"), output_mode="update")
    table.compact(spark)
    state = table.read(spark)
    if state is None:
        state = spark.createDataFrame([], _RATING_TOTALS)
    return state.select(
        "provider_id", "n_ratings",
        (F.col("sum_quality") / F.col("n_quality")).alias("mean_quality"),
        (F.col("sum_facilities") / F.col("n_facilities")).alias("mean_facilities"),
        (F.col("sum_attendance") / F.col("n_attendance")).alias("mean_attendance"),
        "first_evaluated_at", "last_evaluated_at",
    )


# ---- incremental scores ------------------------------------------------------------------------------------

SCORE_INPUTS = ("provider_specialties", "provider_certification", "health_provider", "health_provider_services",
                "service_evaluation")


def _deltas(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    """The five input streams projected onto one row type of additive per-provider deltas."""
    streams = []
    for table in SCORE_INPUTS:
        src = _source(spark, os.path.join(landing, table), table, max_files)
        one = F.lit(1).cast("long")
        cols = {
            "provider_id": F.col("provider_id"),
            "spec_rows": one if table == "provider_specialties" else None,
            "cert_rows": one if table == "provider_certification" else None,
            "hp_rows": one if table == "health_provider" else None,
            "online_service": F.col("online_service") if table == "health_provider" else None,
            "weekend_service": F.col("weekend_service") if table == "health_provider" else None,
            "rating_id": F.col("id") if table == "service_evaluation" else None,
            "score_quality": F.col("score_quality") if table == "service_evaluation" else None,
            "score_facilites": F.col("score_facilites") if table == "service_evaluation" else None,
            "score_attendance": F.col("score_attendance") if table == "service_evaluation" else None,
            "specialty_name": F.col("specialty_name") if table == "health_provider_services" else None,
            "line_rows": one if table == "health_provider_services" else None,
            "service_cost": scoring.clean_cost(F.col("service_cost")) if table == "health_provider_services" else None,
        }
        types = {"provider_id": "long", "spec_rows": "long", "cert_rows": "long", "hp_rows": "long",
                 "online_service": "boolean", "weekend_service": "boolean", "rating_id": "long",
                 "score_quality": "int", "score_facilites": "int", "score_attendance": "int",
                 "specialty_name": "string", "line_rows": "long", "service_cost": "double"}
        streams.append(src.select(*[(c if c is not None else F.lit(None)).cast(types[n]).alias(n)
                                    for n, c in cols.items()]))
    return reduce(DataFrame.unionByName, streams).filter(F.col("provider_id").isNotNull())


_FACTS = ("provider_id long, n_specialty_rows long, n_certification_rows long, n_provider_rows long, "
          "online_service boolean, weekend_service boolean, n_ratings long, first_rating_total int, first_rating_id long")


def _merge_facts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("provider_id").agg(
        F.sum("n_specialty_rows").alias("n_specialty_rows"),
        F.sum("n_certification_rows").alias("n_certification_rows"),
        F.sum("n_provider_rows").alias("n_provider_rows"),
        F.max("online_service").alias("online_service"),
        F.max("weekend_service").alias("weekend_service"),
        F.sum("n_ratings").alias("n_ratings"),
        F.min_by("first_rating_total", "first_rating_id").alias("first_rating_total"),
        F.min("first_rating_id").alias("first_rating_id"),
    )


def _merge_pairs(rows: DataFrame) -> DataFrame:
    return rows.groupBy("provider_id", "specialty_name").agg(
        F.sum("n_rows").alias("n_rows"), *[F.sum(c).alias(c) for c in scoring.PRICE_SUMS]
    )


def incremental_scores(spark: SparkSession, landing: str, root: str, max_files: int | None = 1) -> DataFrame:
    """Keep provider scores current as rows of the five inputs arrive under ``landing/<table>/``.

    Per-provider counts, flags and first ratings, and per-(provider, specialty)
    price sums, are additive and kept in two keyed tables, to which an increment
    adds only its own sums. Peer means and the score range are
    global, so once all increments are in, the scores are recomputed from those
    pre-aggregated tables (one row per provider or pair), never from raw lines.
    """
    facts = ChangeTable(os.path.join(root, "facts"), _merge_facts)
    pairs = ChangeTable(os.path.join(root, "pairs"), _merge_pairs)
    scores_path = os.path.join(root, "scores")
    q, f, a = F.col("score_quality"), F.col("score_facilites"), F.col("score_attendance")

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            fact_delta = batch.filter(F.col("line_rows").isNull()).groupBy("provider_id").agg(
                F.count("spec_rows").alias("n_specialty_rows"),
                F.count("cert_rows").alias("n_certification_rows"),
                F.count("hp_rows").alias("n_provider_rows"),
                F.max("online_service").alias("online_service"),
                F.max("weekend_service").alias("weekend_service"),
                F.count("rating_id").alias("n_ratings"),
                F.min_by(scoring.first_rating_total(q, f, a), F.col("rating_id")).alias("first_rating_total"),
                F.min("rating_id").alias("first_rating_id"),
            )
            pair_delta = batch.filter(F.col("line_rows").isNotNull()).groupBy("provider_id", "specialty_name").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count("service_cost").alias("n_costs"),
                *scoring.price_sums(F.col("service_cost")),
            )
            facts.append(fact_delta, epoch_id)
            pairs.append(pair_delta, epoch_id)
        finally:
            batch.unpersist()

    _run(_deltas(spark, landing, max_files), process, os.path.join(root, "_checkpoints", "scores"))
    for table in (facts, pairs):
        table.compact(spark)
    current_scores(spark, facts, pairs).write.mode("overwrite").parquet(scores_path)
    return spark.read.parquet(scores_path)


def current_scores(spark: SparkSession, facts: ChangeTable, pairs: ChangeTable) -> DataFrame:
    """Scores from the stored per-provider facts and per-pair price sums."""
    fact_rows = facts.read(spark)
    if fact_rows is None:
        # Price lines can arrive before anything else is known of a provider.
        fact_rows = spark.createDataFrame([], _FACTS)
    pair_rows = pairs.read(spark)
    if pair_rows is not None:
        cost = scoring.cheap_from_pairs(pair_rows).groupBy("provider_id").agg(
            F.count(F.lit(1)).alias("n_priced_specialties"),
            F.sum(F.col("is_cheap").cast("int")).alias("n_cheap"),
            F.sum("n_rows").alias("n_service_rows"),
        )
        fact_rows = fact_rows.join(cost, "provider_id", "left")
    else:
        fact_rows = fact_rows.select("*", F.lit(None).cast("long").alias("n_priced_specialties"),
                                     F.lit(None).cast("long").alias("n_cheap"),
                                     F.lit(None).cast("long").alias("n_service_rows"))
    fact_rows = fact_rows.withColumn("mean_rating", F.lit(None).cast("double"))
    # Stored, since the score range and the scaled scores both need them.
    return scoring.scale_scores(stored(scoring.components_from_facts(fact_rows), "components"))
