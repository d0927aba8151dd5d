"""Score history and published tables: runs append with fresh ids, readers see the latest run."""

from __future__ import annotations

import json
import os
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clinirank import jobs
from folders import data_root


def test_score_runs_append_with_unique_ids(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    first = jobs.score_providers(spark, data_dir).count()
    jobs.score_providers(spark, data_dir)
    history = spark.read.parquet(jobs.history_path(spark, data_dir))
    runs = [r.run_id for r in history.select("run_id").distinct().orderBy("run_id").collect()]
    assert len(runs) >= 2
    assert history.select("id").distinct().count() == history.count()
    latest = history.filter(F.col("run_id") == runs[-1])
    assert latest.count() == first
    assert latest.select("inserted_at").distinct().count() == 1


def test_directory_is_replaced_from_the_latest_run(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    jobs.provider_directory(spark, data_dir)
    stored = jobs.provider_directory(spark, data_dir)
    history = spark.read.parquet(jobs.history_path(spark, data_dir))
    latest = history.agg(F.max("run_id")).first()[0]
    run = history.filter(F.col("run_id") == latest).select("provider_id", F.col("score").alias("run_score"))
    joined = stored.join(run, "provider_id", "left")
    assert joined.filter(~F.col("score").eqNullSafe(F.col("run_score"))).count() == 0
    assert stored.count() == spark.read.parquet(jobs.directory_path(spark, data_dir)).count()


def test_each_score_run_replaces_the_stored_directory(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    jobs.provider_directory(spark, data_dir)
    before = set(spark.read.parquet(jobs.directory_path(spark, data_dir)).inputFiles())
    jobs.score_providers(spark, data_dir)
    after = set(spark.read.parquet(jobs.directory_path(spark, data_dir)).inputFiles())
    assert after and not before & after


def test_refresh_is_idempotent(spark):
    data_dir = os.path.join(data_root(), "odd")
    once = {r.provider_id: r for r in jobs.refresh_provider_master(spark, data_dir).collect()}
    twice = {r.provider_id: r for r in jobs.refresh_provider_master(spark, data_dir).collect()}
    assert once == twice


def test_ingest_writes_the_location_tables_and_quarantine(spark):
    from clinirank.sources import api
    from clinirank.tables import read_table

    data_dir = os.path.join(data_root(), "odd")
    classified = jobs.ingest_api_responses(spark, data_dir)
    root = jobs.dataset_path(spark, data_dir, "ingest")
    responses = read_table(spark, data_dir, "api_responses")
    for name, want in [("states", api.flatten_states(responses)),
                       ("establishments", api.flatten_establishments(responses))]:
        got = spark.read.parquet(os.path.join(root, name))
        assert got.exceptAll(want.select(*got.columns)).count() == 0
        assert want.count() == got.count()
    quarantine = spark.read.parquet(os.path.join(root, "quarantine"))
    bad = classified.filter(F.col("outcome") != "ok")
    assert quarantine.count() == bad.count() > 0
    assert quarantine.filter(F.col("body").isNull()).count() == 0


def _partition_filter(df):
    """By what a scan picks the folders that it reads."""
    plan = re.sub(r"#\d+", "", df._jdf.queryExecution().executedPlan().toString())
    return re.search(r"PartitionFilters: \[(.*?)\]", plan).group(1)


def _search_folder(spark, folder, runs):
    """A made-up data folder: two specialties, four providers, and the given recorded scores (id, provider, score, time)."""
    from clinirank.tables import SCHEMAS, table_path

    def write(name, rows):
        full = [tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.mode("overwrite").parquet(table_path(folder, name))

    write("specialties", [{"specialty_id": k, "specialty_name": n, "specialty_denormalized_name": n.lower()} for k, n in ((1, "Hand"), (2, "Foot"))])
    write("health_provider", [{"provider_id": k, "provider_name": f"p{k}", "online_service": k != 3, "weekend_service": None if k == 4 else True} for k in range(1, 5)])
    write("provider_specialties", [{"id": k, "provider_id": p, "specialty_id": s} for k, (p, s) in enumerate([(1, 1), (2, 1), (2, 1), (3, 1), (4, 1), (4, 2), (9, 1), (1, 7)])])
    write("provider_score", [{"id": k, "provider_id": p, "score": s, "inserted_at": datetime(2025, 1, day)} for k, p, s, day in runs])


def test_a_search_reads_its_own_specialty_and_follows_the_latest_run(spark, tmp_path):
    folder, first = str(tmp_path), [(1, 1, 0.9, 1), (2, 2, 0.1, 1), (3, 2, 0.95, 1), (4, 3, 0.5, 1)]
    found = lambda **flags: [(r["rank"], r.provider_id, r.score) for r in jobs.find_recorded(spark, folder, "hand", **flags).collect()]
    _search_folder(spark, folder, first)
    assert found() == [(1, 2, 0.95), (2, 1, 0.9), (3, 3, 0.5), (4, 4, None)]
    assert found(online=True, weekend=True) == [(1, 2, 0.95), (2, 1, 0.9)]
    stored = jobs.find_recorded(spark, folder, "hand").inputFiles()
    assert _partition_filter(jobs.find_recorded(spark, folder, "hand")) == "isnotnull(slug), (slug = hand)"
    assert jobs.find_recorded(spark, folder, "hand").inputFiles() == stored
    _search_folder(spark, folder, first + [(5, 4, 0.7, 2), (6, 1, 0.2, 2)])
    assert found() == [(1, 4, 0.7), (2, 1, 0.2), (3, 2, None), (4, 3, None)]


def test_a_second_backfill_replaces_its_months(spark, tmp_path):
    from clinirank.plans import monthly_scores

    rows = lambda month, score: spark.createDataFrame([(month, k, 4.0, score) for k in range(3)], "month string, provider_id long, rating_comp double, score double").withColumn(
        "month", F.to_date("month"))
    path = str(tmp_path / "months")
    for month, score in (("2025-01-01", 0.1), ("2025-02-01", 0.2), ("2025-02-01", 0.3)):
        monthly_scores.write_months(rows(month, score), path)
    assert [(str(r.month), r.n, r.score) for r in monthly_scores.read_months(spark, path).groupBy("month").agg(F.count("*").alias("n"), F.max("score").alias("score")).orderBy("month").collect()] == [
        ("2025-01-01", 3, 0.1), ("2025-02-01", 3, 0.3)]
    assert "month" in _partition_filter(monthly_scores.read_months(spark, path).filter("month = '2025-02-01'"))


def test_the_last_month_equals_the_documented_score(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    months = jobs.backfill_monthly_scores(spark, data_dir)
    last = {r.provider_id: r.score for r in months.filter(F.col("month") == months.agg(F.max("month")).first()[0]).collect()}
    now = {r.provider_id: r.score for r in jobs.score_providers_documented(spark, data_dir).filter("score IS NOT NULL").collect()}
    assert last == pytest.approx(now)


def test_profiles_are_one_json_document_per_line_with_empty_arrays(spark):
    data_dir = os.path.join(data_root(), "odd")
    count = jobs.publish_provider_profiles(spark, data_dir).count()
    assert jobs.publish_provider_profiles(spark, data_dir).filter("specialties IS NULL OR certifications IS NULL OR accommodations IS NULL").count() == 0
    lines = [json.loads(r.value) for r in spark.read.text(jobs.dataset_path(spark, data_dir, "exports", "provider_profiles")).collect()]
    assert len(lines) == count and any(d["specialties"] == [] for d in lines) and all("score" in d for d in lines)
