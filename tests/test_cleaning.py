"""Repair of the provider tables: every row is either kept or set aside."""

from __future__ import annotations

from pyspark.sql import functions as F

from clinirank.plans import cleaning
from clinirank.tables import SCHEMAS, read_tables


def test_clean_tables_and_rows_set_aside_share_out_every_row(spark, odd, tmp_path):
    tables = read_tables(spark, odd, "health_provider", *cleaning.REFERENCES.values(), *cleaning.CLEANED)
    cleaning.write_judged(tables, str(tmp_path))
    aside = cleaning.set_aside(spark, str(tmp_path))
    for name in cleaning.CLEANED:
        kept = cleaning.read_clean(spark, str(tmp_path), name)
        ids = kept.select("id").union(aside.filter(F.col("table_name") == name).select("id"))
        assert sorted(r.id for r in ids.collect()) == sorted(r.id for r in tables[name].select("id").collect())
        assert kept.select(*tables[name].columns).exceptAll(tables[name]).count() == 0
    slugs = {r.specialty_denormalized_name for r in tables["specialties"].collect()}
    assert {r.specialty_slug for r in cleaning.read_clean(spark, str(tmp_path), "health_provider_services").collect()} <= slugs


def test_repeated_price_lines_are_told_apart_without_gathering_their_texts(spark):
    provider, name = 7, "cardiologia"
    tables = {
        "health_provider": spark.createDataFrame([(provider, *[None] * 8)], SCHEMAS["health_provider"]),
        "specialties": spark.createDataFrame([(1, "Cardiologia", name)], SCHEMAS["specialties"]),
    }
    lines = [(1, "a", None, 5.0, name), (2, None, "a", 5.0, name), (3, "a", None, 5.0, f" {name.upper()} "), (4, "a", None, 6.0, name),
             (5, None, "a", 5.0, name), (6, "a", None, -1.0, name), (6, "a", None, -1.0, name)]
    rows = [(i, provider, *rest) for i, *rest in lines]
    tables["health_provider_services"] = spark.createDataFrame(rows, SCHEMAS["health_provider_services"])
    judged = cleaning.judge_rows(tables, "health_provider_services")
    assert sorted((r.id, r.outcome) for r in judged.collect()) == [
        (1, "kept"), (2, "kept"), (3, "repeated"), (4, "kept"), (5, "repeated"), (6, "bad_value"), (6, "bad_value")]
    # An aggregate over all columns would hold every row of a task in memory.
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "service_name" in line]
