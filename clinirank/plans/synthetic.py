"""Dimension tables and repeatable synthetic child tables, derived from an entity table of any size.

Every random choice is a keyed draw (see ``clinirank.functions.draws``), so the
same seed gives the same rows whatever the partitioning, and a recomputed
partition after a lost executor reproduces its rows exactly. Nothing loops
over rows in Python: subsets come from sorting a small array per row by keyed
draws, counts from ``sequence`` + ``explode``, normal prices from Box–Muller.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.functions.draws import keyed_int, keyed_normal, keyed_uniform
from clinirank.functions.text import slug
from clinirank.operators.numbering import dense_sequence

# Accommodation labels offered by providers.
ACCOMMODATION_LABELS = ["Enfermaria", "Apartamento"]

# Rating quality weights: P(q) is proportional to sqrt(q) + 0.3 for q in 1..min(facilities, attendance).
_QUALITY_WEIGHTS = [math.sqrt(q) + 0.3 for q in range(1, 6)]
_QUALITY_CUMULATIVE = [sum(_QUALITY_WEIGHTS[:q]) for q in range(1, 6)]


def build_dimension(labels: DataFrame, label_col: str, id_col: str, name_col: str, slug_col: str) -> DataFrame:
    """Distinct non-NULL labels numbered from 1 in code-point order, with their slugs."""
    distinct = labels.select(F.col(label_col).alias(name_col)).filter(F.col(name_col).isNotNull()).distinct()
    numbered = dense_sequence(distinct, [F.col(name_col).asc()], out=id_col)
    return numbered.select(F.col(id_col).cast("long"), name_col, slug(F.col(name_col)).alias(slug_col))


def build_specialty_dimension(specialties: DataFrame) -> DataFrame:
    return build_dimension(specialties, "specialty_name", "specialty_id", "specialty_name", "specialty_denormalized_name")


def build_certification_dimension(certification: DataFrame) -> DataFrame:
    """One row per certification name; 'provider' wins over 'professional'; provider names numbered first."""
    labels = certification.filter(F.col("certification_type").isin("provider", "professional"))
    by_name = labels.groupBy("certification_name").agg(
        F.max((F.col("certification_type") == "provider").cast("int")).alias("_is_provider")
    )
    numbered = dense_sequence(
        by_name, [F.col("_is_provider").desc(), F.col("certification_name").asc()], out="certification_id"
    )
    return numbered.select(
        F.col("certification_id").cast("long"),
        F.when(F.col("_is_provider") == 1, "provider").otherwise("professional").alias("certification_type"),
        "certification_name",
        F.lower(F.col("certification_name")).alias("certification_denormalized_name"),
    )


def assign_subsets(entities: DataFrame, key: str, dimension: DataFrame, dim_key: str, low: int, high: int, seed: int,
                   tag: str) -> DataFrame:
    """For each entity a uniform size on ``low..high`` and a uniform subset of that many dimension ids.

    The dimension's ids are gathered into one array (a dimension is small), a
    scalar subquery that every entity row reads; each row sorts that array by
    keyed draws and keeps the first ``size`` ids, so no entity × dimension
    pair table is built.
    """
    ids = dimension.agg(F.array_sort(F.collect_set(F.col(dim_key)))).scalar()
    size = keyed_int(seed, f"{tag}/size", low, high, key)
    draw = F.transform(
        F.col("_ids"), lambda i: F.struct(keyed_uniform(seed, f"{tag}/pick", F.col(key), i).alias("u"), i.alias("id"))
    )
    chosen = F.slice(F.array_sort(draw), 1, F.least(size, F.size(F.col("_ids"))))
    with_ids = entities.select(key, ids.alias("_ids"))
    return with_ids.select(key, F.explode(chosen).alias("_c")).select(key, F.col("_c.id").alias(dim_key))


def assign_specialties(health_provider: DataFrame, specialties: DataFrame, seed: int = 42) -> DataFrame:
    return assign_subsets(health_provider, "provider_id", specialties, "specialty_id", 1, 5, seed, "specialties")


def synthesize_ratings(health_provider: DataFrame, seed: int = 42) -> DataFrame:
    """One rating per provider; quality drawn on 1..min(facilities, attendance) with weight sqrt(q) + 0.3."""
    key = "provider_id"
    facilities = keyed_int(seed, "facilities", 1, 5, key)
    attendance = keyed_int(seed, "attendance", 1, 5, key)
    base = health_provider.select(key, facilities.alias("score_facilites"), attendance.alias("score_attendance"))
    top = F.least(F.col("score_facilites"), F.col("score_attendance"))
    total = F.when(top == 1, F.lit(_QUALITY_CUMULATIVE[0]))
    for q in range(2, 6):
        total = total.when(top == q, F.lit(_QUALITY_CUMULATIVE[q - 1]))
    target = keyed_uniform(seed, "quality", key) * total
    quality = F.when(target <= F.lit(_QUALITY_CUMULATIVE[0]), F.lit(1))
    for q in range(2, 6):
        quality = quality.when(target <= F.lit(_QUALITY_CUMULATIVE[q - 1]), F.lit(q))
    quality = F.least(quality.otherwise(top), top)
    return base.select(key, quality.cast("int").alias("score_quality"), "score_facilites", "score_attendance")


def synthesize_costs(provider_specialties: DataFrame, specialties: DataFrame, price_params: DataFrame,
                     health_provider: DataFrame, seed: int = 42, max_services: int = 8) -> tuple[DataFrame, DataFrame]:
    """Priced services per (provider, specialty) pair, and the specialties listed without price parameters.

    Per pair, offsets a ~ U(0, 2.1) and b ~ U(0, 1.2) and a count m on 1..max
    are drawn once; each of its m lines costs exp(mu + a + (sigma + b)·z).
    """
    pairs = (
        provider_specialties.filter(F.col("provider_id").isNotNull() & F.col("specialty_id").isNotNull())
        .select("provider_id", "specialty_id")
        .distinct()
        .join(health_provider.select("provider_id"), "provider_id", "left_semi")
        .join(specialties.select("specialty_id", F.col("specialty_denormalized_name").alias("slug")), "specialty_id")
    )
    params = price_params.select(F.col("specialty_slug").alias("slug"), "mu", "sigma")
    priced = pairs.join(params, "slug")
    missing = (
        pairs.join(params, "slug", "left_anti").groupBy("slug").agg(F.count(F.lit(1)).alias("n_pairs"))
    )
    a = keyed_uniform(seed, "cost/a", "provider_id", "slug") * F.lit(2.1)
    b = keyed_uniform(seed, "cost/b", "provider_id", "slug") * F.lit(1.2)
    m = keyed_int(seed, "cost/m", 1, max_services, "provider_id", "slug")
    lines = priced.select(
        "provider_id", "slug", "mu", "sigma", a.alias("_a"), b.alias("_b"),
        F.explode(F.sequence(F.lit(1), m)).alias("i"),
    )
    z = keyed_normal(seed, "cost/z", "provider_id", "slug", "i")
    costs = lines.select(
        "provider_id",
        F.concat_ws("_", F.lit("service"), F.col("provider_id").cast("string"), "slug", F.col("i").cast("string"))
        .alias("service_id"),
        F.concat(F.lit("service_"), F.col("i").cast("string")).alias("service_name"),
        F.exp(F.col("mu") + F.col("_a") + (F.col("sigma") + F.col("_b")) * z).alias("service_cost"),
        F.col("slug").alias("specialty_name"),
    )
    return costs, missing
