"""Tables of appended changes: an additive merge applied once per epoch, however often the epoch runs; the registry's history."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clinirank.plans import registry_history
from clinirank.streaming.changes import ChangeTable
from clinirank.tables import read_table
from compare import assert_same_rows, duck
from folders import data_root


def _add(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def _totals(table, spark):
    return {r.k: r.n for r in table.read(spark).collect()}


def _stored(table):
    return {os.path.join(folder, name) for folder, _, names in os.walk(table.root) for name in names}


def test_replayed_epoch_is_applied_once(spark, tmp_path):
    table = ChangeTable(str(tmp_path / "totals"), _add)
    assert table.read(spark) is None
    first = spark.createDataFrame([(1, 10), (2, 5), (1, 1)], "k long, n long")
    table.append(first, 0)
    table.append(first, 0)
    assert _totals(table, spark) == {1: 11, 2: 5}
    second = spark.createDataFrame([(2, 1), (3, 7)], "k long, n long")
    table.append(second, 1)
    table.append(second, 1)
    assert _totals(table, spark) == {1: 11, 2: 6, 3: 7}
    assert table.compact(spark)
    table.append(second, 1)
    assert _totals(table, spark) == {1: 11, 2: 6, 3: 7}


def test_batch_writes_only_its_own_rows(spark, tmp_path):
    table = ChangeTable(str(tmp_path / "totals"), _add)
    table.append(spark.range(20_000).selectExpr("id AS k", "1L AS n"), 0)
    before = _stored(table)
    table.append(spark.createDataFrame([(7, 1)], "k long, n long"), 1)
    new = _stored(table) - before
    assert before < _stored(table) and sum(os.path.getsize(p) for p in new) < sum(os.path.getsize(p) for p in before) / 20
    assert _totals(table, spark)[7] == 2


def test_unfinished_writes_do_not_count(spark, tmp_path):
    table = ChangeTable(str(tmp_path / "totals"), _add)
    table.append(spark.createDataFrame([(1, 3)], "k long, n long"), 0)
    spark.createDataFrame([(1, 100)], "k long, n long").write.parquet(f"{table.root}/changes/1-stopped")
    os.remove(f"{table.root}/changes/1-stopped/_SUCCESS")
    assert _totals(table, spark) == {1: 3}
    table.append(spark.createDataFrame([(1, 4)], "k long, n long"), 1)
    assert _totals(table, spark) == {1: 7}


def test_base_is_rewritten_only_when_changes_outweigh_it(spark, tmp_path):
    table = ChangeTable(str(tmp_path / "totals"), _add)
    for epoch in range(2):
        table.append(spark.range(5000).selectExpr("id AS k", "1L AS n"), epoch)
    assert table.compact(spark)
    for epoch in range(2, 4):
        table.append(spark.createDataFrame([(1, 1)], "k long, n long"), epoch)
    assert not table.compact(spark)
    assert _totals(table, spark)[1] == 4 and _totals(table, spark)[2] == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registry_versions_match_reference_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    updates = registry_history.one_row_per_update(read_table(spark, data_dir, "registry_raw"))
    got = registry_history.registry_versions(updates)
    assert_same_rows(got, duck(data_dir).sql(registry_history.REGISTRY_HISTORY_SQL).fetchall(), got.columns, ["co_cnes", "version"])


def test_registry_as_of_a_time(spark):
    # Made-up entries: code 1 is renamed twice, once back and forth; code 2 appears later.
    rows = [(1, "a", 1), (1, "a", 2), (1, "b", 3), (1, "a", 40), (2, "c", 41)]
    raw = spark.createDataFrame(rows, "co_cnes long, no_fantasia string, day int").selectExpr(
        "co_cnes", "no_fantasia", "'1' AS co_cep", "double('NaN') AS nu_longitude", "double(NULL) AS nu_latitude", "1 AS co_estado_gestor",
        "1L AS co_municipio_gestor", "1 AS tp_unidade", "timestamp_seconds(day * 86400L) AS dt_atualizacao")
    updates = registry_history.one_row_per_update(raw.union(raw))
    versions = registry_history.registry_versions(updates).orderBy("co_cnes", "version").collect()
    assert [(r.co_cnes, r.version, r.no_fantasia, r.changed, r.valid_to is None) for r in versions] == [
        (1, 1, "a", [], False), (1, 2, "b", ["no_fantasia"], False), (1, 3, "a", ["no_fantasia"], True), (2, 1, "c", [], True)]
    at = lambda day: {r.co_cnes: r.no_fantasia for r in registry_history.registry_as_of(updates, datetime(1970, 2, day)).collect()}
    assert at(1) == {1: "b"} and at(20) == {1: "a", 2: "c"}
