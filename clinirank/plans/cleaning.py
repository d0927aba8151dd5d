"""Repair of the provider tables before scoring: good rows are kept, bad ones set aside in full with the reason."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinirank.session import stored
from clinirank.tables import SCHEMAS

#: Link tables with the column that names the linked row. Price lines are linked by specialty name, ratings only to providers.
LINKS = {"provider_specialties": "specialty_id", "provider_certification": "certification_id", "provider_accommodation": "accommodation_id"}
REFERENCES = {"specialty_id": "specialties", "certification_id": "certification", "accommodation_id": "accommodation"}
CLEANED = (*LINKS, "health_provider_services", "service_evaluation")
KEPT, ASIDE = "kept", "set_aside"


def _bad_value(table: str) -> Column:
    if table == "health_provider_services":
        cost = F.col("service_cost")
        return ~F.coalesce((cost >= 0) & (cost < float("inf")), F.lit(False))
    if table == "service_evaluation":
        quality, others = F.col("score_quality"), [F.col("score_facilites"), F.col("score_attendance")]
        fits = quality.between(1, 5)
        for score in others:
            fits = fits & score.between(1, 5) & (quality <= score)
        return ~F.coalesce(fits, F.lit(False))
    return F.lit(False)


def _mark_repeated(judged: DataFrame, same: list[str]) -> DataFrame:
    """``judged`` with the outcome ``repeated`` for good rows that equal one with a smaller id in the columns ``same``.

    Rows are told apart by 128 bits of hashes, so that a task holds some bytes for each row instead of its texts, and a row
    sent very often costs each task one entry. The repeated ones are listed first: a short list goes to the rows, which
    then need not be moved or sorted.
    """
    # Hashes pass over nulls: what is missing is hashed as well.
    values = [*same, *(F.col(c).isNull() for c in same)]
    judged = judged.withColumns({"_hash": F.xxhash64(*values), "_hash2": F.xxhash64(F.lit(1), *values)})
    key = ["_hash", "_hash2"]
    good = stored(judged.filter("outcome IS NULL AND id IS NOT NULL").select("id", *key), "good-rows")
    firsts = stored(good.groupBy(*key).agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1"), "first-rows")
    again = stored(good.join(firsts, key).filter("id > first").select("id", *key).distinct(), "repeated-rows").withColumn("_again", F.lit(True))
    repeated = F.col("_again").isNotNull() | F.col("id").isNull()
    return judged.join(again, ["id", *key], "left").withColumn("outcome", F.coalesce("outcome", F.when(repeated, "repeated")))


def judge_rows(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """The rows of one table with ``outcome``: ``kept``, or the first reason to set the row aside.

    ``no_provider`` and ``no_reference``: what the row links to is missing. ``bad_value``: a price below zero or none at
    all, a score outside 1 to 5, or a quality above another score. ``repeated``: equal, but for the id, to a good row
    with a smaller id; certifications may be held several times. Price lines also get the ``specialty_slug`` they match.
    """
    rows = tables[name]
    providers = tables["health_provider"].select("provider_id", F.lit(True).alias("_provider"))
    if name in LINKS:
        link = LINKS[name]
        linked = tables[REFERENCES[link]].select(link, F.lit(True).alias("_linked"))
    elif name == "health_provider_services":
        link = "specialty_slug"
        rows = rows.withColumn(link, F.lower(F.trim("specialty_name")))
        linked = tables["specialties"].select(F.col("specialty_denormalized_name").alias(link)).distinct().withColumn("_linked", F.lit(True))
    else:
        link = linked = None
    columns = rows.columns
    seen = rows.join(providers, "provider_id", "left")
    seen = seen.join(linked, link, "left") if linked is not None else seen.withColumn("_linked", F.lit(True))
    early = F.when(F.col("_provider").isNull(), "no_provider").when(F.col("_linked").isNull(), "no_reference").when(_bad_value(name), "bad_value")
    judged = seen.withColumn("outcome", early).select(*columns, "outcome")
    if name != "provider_certification":
        judged = _mark_repeated(judged, [c for c in columns if c not in ("id", "specialty_name")])
    return judged.select(*columns, F.coalesce("outcome", F.lit(KEPT)).alias("outcome"))


def write_judged(tables: dict[str, DataFrame], root: str) -> None:
    """Write each table to ``root``: its kept rows in one folder, those set aside with their ``outcome`` in another.

    Each folder is written by itself, so that no task has to sort its rows by outcome first.
    """
    for name in CLEANED:
        judged = judge_rows(tables, name)
        judged.filter(F.col("outcome") == KEPT).drop("outcome").write.parquet(os.path.join(root, name, KEPT))
        judged.filter(F.col("outcome") != KEPT).write.parquet(os.path.join(root, name, ASIDE))


def read_clean(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The kept rows of one written table, with its declared columns and, for price lines, ``specialty_slug``."""
    extra = ", specialty_slug string" if name == "health_provider_services" else ""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name]) + extra
    return spark.read.schema(schema).parquet(os.path.join(root, name, KEPT))


def set_aside(spark: SparkSession, root: str) -> DataFrame:
    """(``table_name``, ``id``, ``reason``) of every row that was not kept."""
    found = None
    for name in CLEANED:
        rows = spark.read.schema("id long, outcome string").parquet(os.path.join(root, name, ASIDE))
        part = rows.select(F.lit(name).alias("table_name"), "id", F.col("outcome").alias("reason"))
        found = part if found is None else found.unionByName(part)
    return found


def _set_aside_sql() -> str:
    rules = {name: (f"{link} IS NULL OR {link} NOT IN (SELECT {link} FROM {REFERENCES[link]})", "false", f"provider_id, {link}") for name, link in LINKS.items()}
    rules["health_provider_services"] = (
        "specialty_name IS NULL OR lower(trim(specialty_name)) NOT IN (SELECT specialty_denormalized_name FROM specialties)",
        "service_cost IS NULL OR isnan(service_cost) OR isinf(service_cost) OR service_cost < 0",
        "provider_id, service_id, service_name, service_cost, lower(trim(specialty_name))")
    scores = ("score_quality", "score_facilites", "score_attendance")
    rules["service_evaluation"] = (
        "false", " OR ".join([f"{s} IS NULL OR {s} NOT BETWEEN 1 AND 5" for s in scores] + [f"score_quality > {s}" for s in scores[1:]]),
        f"provider_id, {', '.join(scores)}, evaluated_at")
    parts = []
    for name, (missing, bad, same) in rules.items():
        again = "false" if name == "provider_certification" else f"row_number() OVER (PARTITION BY early, {same} ORDER BY id) > 1"
        parts.append(f"""
SELECT '{name}' AS table_name, id, coalesce(early, CASE WHEN again THEN 'repeated' END) AS reason FROM (SELECT *, {again} AS again FROM (
  SELECT *, CASE WHEN provider_id IS NULL OR provider_id NOT IN (SELECT provider_id FROM health_provider) THEN 'no_provider'
                 WHEN {missing} THEN 'no_reference' WHEN {bad} THEN 'bad_value' END AS early FROM {name}))
WHERE early IS NOT NULL OR again""")
    return "\nUNION ALL".join(parts)


# Reference SQL (DuckDB).
ROWS_SET_ASIDE_SQL = _set_aside_sql()
