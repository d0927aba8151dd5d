"""Numbering and sampling on tables large enough for many range partitions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clinirank import jobs
from clinirank.operators.numbering import dense_sequence
from clinirank.operators.sampling import sample_exact, sample_stratified
from folders import data_root


def test_numbers_have_no_gap_with_columns_outside_the_order(spark, tmp_path):
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("k"), F.col("id").alias("other"), F.lit("x").alias("more"))
    dense_sequence(rows, [F.col("k")]).write.parquet(str(tmp_path / "numbered"))
    got = spark.read.parquet(str(tmp_path / "numbered"))
    assert tuple(got.agg(F.count("*"), F.countDistinct("row_no"), F.min("row_no"), F.max("row_no")).first()) == (1_000_000, 1_000_000, 1, 1_000_000)
    ends = got.groupBy(F.floor((F.col("row_no") - 1) / 1000).alias("g")).agg(F.min("k").alias("lo"), F.max("k").alias("hi")).orderBy("g").collect()
    assert all(a.hi < b.lo for a, b in zip(ends, ends[1:]))


def test_exact_sample_of_two_million(spark):
    rows = spark.range(2_000_000).withColumnRenamed("id", "k")
    assert sample_exact(rows, "k", 200_000, 7).distinct().count() == 200_000


def test_strata_get_their_floor(spark):
    rows = spark.range(600_000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("s"))
    sizes = {r.s: r.n for r in rows.groupBy("s").agg(F.count("*").alias("n")).collect()}
    got = {r.s: r.n for r in sample_stratified(rows, "k", ["s"], 299_999, 3).groupBy("s").agg(F.count("*").alias("n")).collect()}
    assert got == {s: n * 299_999 // 600_000 for s, n in sizes.items()}


def test_task_ranks_are_unique(spark):
    ranks = jobs.prioritize_tasks(spark, os.path.join(data_root(), "sf0.1")).select("priority_rank")
    assert tuple(ranks.agg(F.count("*") - F.countDistinct("priority_rank"), F.max("priority_rank") - F.count("*")).first()) == (0, 0)
