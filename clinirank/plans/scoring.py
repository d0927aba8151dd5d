"""Provider scoring: service breadth, cost against specialty peers, and ratings.

For each provider listed in ``provider_specialties`` (the scored population):

* ``service_comp`` = specialty rows + 2 × certification rows + weekend + online;
* ``cost_comp``    = cheap (provider, specialty) pairs / the provider's service rows,
  a pair being cheap when its mean price is at or below the specialty's mean
  over all price lines, the provider's own included;
* ``rating_comp``  = (quality + facilities + attendance) div 3 on its lowest-id rating;
* ``score``        = the sum, min-max scaled to [0, 1] over the non-NULL sums.

Rows are counted as rows: repeated pairs and NULL dimension ids count. A
component is NULL when its input is missing, and a NULL component makes the
score NULL. The ``documented`` formula instead takes the true mean of all
complete ratings, divides the cheap pairs by the distinct priced specialties,
and counts a provider without certifications as 0.

Plan shape. Every per-provider fact is projected onto one wide row type and
the inputs are stacked with ``UNION ALL``, so a single ``groupBy(provider_id)``
(one shuffle, with map-side partial aggregation) assembles all components,
instead of a chain of joins that would shuffle and sort each input. The only
other shuffles are the (provider, specialty) price aggregate and its
per-specialty peer totals; the peer table has one row per specialty name, and
adaptive execution broadcasts it once its measured size is known. Peer means
are compared exactly, from sums of whole units and of fractions to sixteen
decimal places (which hold every double from 1 up in full), so summation order
cannot flip a tie.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinirank.operators.scaling import minmax_scale

#: Prices from here on are summed as doubles: decimals cannot hold them with their fractions.
HUGE_COST = 1e22

# The shared per-provider fact row: name and SQL type of each column.
_FACT_FIELDS: list[tuple[str, str]] = [
    ("provider_id", "BIGINT"),
    ("spec_row", "INT"),
    ("cert_row", "INT"),
    ("hp_row", "INT"),
    ("online_service", "BOOLEAN"),
    ("weekend_service", "BOOLEAN"),
    ("pair_row", "INT"),
    ("pair_cheap", "INT"),
    ("pair_lines", "BIGINT"),
    ("rating_id", "BIGINT"),
    ("score_quality", "INT"),
    ("score_facilites", "INT"),
    ("score_attendance", "INT"),
]


def _facts(df: DataFrame, **exprs: str) -> DataFrame:
    """Project one input onto the shared fact row (SQL expressions), NULL where it has nothing to say.

    One ``selectExpr`` builds the whole projection in a single call.
    """
    return df.selectExpr(*[f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {name}" for name, dtype in _FACT_FIELDS])


def clean_cost(col: Column) -> Column:
    """Price as a double with NaN turned into NULL."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def price_sums(cost: Column) -> list[Column]:
    """The exact sum of prices, as the sums of their whole units and of their fractions.

    Prices from ``HUGE_COST`` up, infinities included, are summed apart, as doubles.
    """
    fits = F.abs(cost) < HUGE_COST
    exact = F.when(fits, cost).cast("decimal(38,16)")
    return [F.sum(F.floor(exact)).cast("decimal(38,0)").alias("sum_whole"), F.sum(F.pmod(exact, F.lit(1))).cast("decimal(38,16)").alias("sum_part"),
            F.sum(F.when(~fits, cost)).alias("sum_huge")]


PRICE_SUMS = ("n_costs", "sum_whole", "sum_part", "sum_huge")


def price_pairs(services: DataFrame) -> DataFrame:
    """Per (provider, exact specialty_name): line count, priced count and exact price sums.

    Lines with NULL provider_id are left out. The aggregate is partial on the
    map side, so a provider holding a tenth of all lines sends one row per
    specialty from each task.
    """
    cost = clean_cost(F.col("service_cost"))
    return (
        services.filter(F.col("provider_id").isNotNull())
        .groupBy("provider_id", "specialty_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(cost).alias("n_costs"),
            *price_sums(cost),
        )
    )


def cheap_pairs(services: DataFrame) -> DataFrame:
    """Each (provider, specialty) with its mean, the specialty's mean, and the exact cheap flag."""
    return cheap_from_pairs(price_pairs(services))


# Salt values for the join of pairs to their specialty's peer totals.
PEER_SALTS = 16


def cheap_from_pairs(pairs: DataFrame, salts: int = PEER_SALTS) -> DataFrame:
    """The cheap test on pre-aggregated (provider, specialty) rows of n_rows, n_costs and price sums.

    There are few specialties, so a join on the name alone would send all pairs
    of a large specialty to one task whenever the peer table is not broadcast.
    Each pair gets a salt from its provider and the peer table (one row per
    name) is repeated once per salt, so the pairs of one specialty spread over
    ``salts`` tasks either way.
    """
    peers = pairs.groupBy("specialty_name").agg(*[F.sum(c).alias(f"all_{c}") for c in PRICE_SUMS])
    salted_peers = peers.select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    salted_pairs = pairs.withColumn("_salt", F.pmod(F.xxhash64("provider_id"), F.lit(salts)).cast("int"))
    joined = salted_pairs.join(salted_peers, ["specialty_name", "_salt"])
    cheap = (F.col("n_costs") > 0) & _mean_at_most("", "all_")
    return joined.select(
        "provider_id",
        "specialty_name",
        "n_rows",
        _mean("").alias("provider_mean_cost"),
        _mean("all_").alias("specialty_mean_cost"),
        F.coalesce(cheap, F.lit(False)).alias("is_cheap"),
    )


def _mean(side: str) -> Column:
    """The mean price from the sums whose names begin with ``side``, as a double; NULL without prices."""
    total = reduce(Column.__add__, [F.coalesce(F.col(f"{side}{c}").cast("double"), F.lit(0.0)) for c in PRICE_SUMS[1:]])
    return F.try_divide(total, F.col(f"{side}n_costs").cast("double"))


def _mean_at_most(side: str, other: str) -> Column:
    """Whether the mean price of one side is at most that of the other, without rounding.

    Both means are split into whole units, what is left of them after dividing, and fractions. Whole units decide first;
    the rest is less than the number of prices, so its products fit a decimal. Huge prices outweigh all others.
    """
    def parts(s: str) -> tuple[str, str, str, str]:
        n = f"CAST({s}n_costs AS DECIMAL(19,0))"
        total = f"(coalesce({s}sum_whole, 0) + floor(coalesce({s}sum_part, 0)))"
        rest = f"CAST(pmod({total}, {n}) AS DECIMAL(19,0))"
        return n, f"(({total} - {rest}) / {n})", rest, f"CAST(pmod(coalesce({s}sum_part, 0), 1) AS DECIMAL(17,16))"

    (n, whole, rest, part), (n2, whole2, rest2, part2) = parts(side), parts(other)
    exact = f"{whole} < {whole2} OR ({whole} = {whole2} AND {rest} * {n2} - {rest2} * {n} <= floor({part2} * {n} - {part} * {n2}))"
    huge = f"coalesce({side}sum_huge, 0) / {side}n_costs <= {other}sum_huge / {other}n_costs"
    return F.expr(f"CASE WHEN {side}n_costs = 0 THEN false WHEN {other}sum_huge IS NOT NULL THEN {huge} ELSE {exact} END")


def first_rating_total(q: Column, f: Column, a: Column) -> Column:
    """quality + facilities + attendance as a long, NULL when any is NULL.

    Carrying this one number (rather than a struct of the three scores) keeps
    the per-provider aggregate a hash aggregate with a fixed-width buffer.
    """
    return q.cast("long") + f.cast("long") + a.cast("long")


def provider_facts(
    provider_specialties: DataFrame | None = None,
    provider_certification: DataFrame | None = None,
    health_provider: DataFrame | None = None,
    services: DataFrame | None = None,
    ratings: DataFrame | None = None,
) -> DataFrame:
    """All per-provider counts and flags in one shuffle; pass only the inputs needed."""
    parts = []
    if provider_specialties is not None:
        parts.append(_facts(provider_specialties, provider_id="provider_id", spec_row="1"))
    if provider_certification is not None:
        parts.append(_facts(provider_certification, provider_id="provider_id", cert_row="1"))
    if health_provider is not None:
        parts.append(_facts(health_provider, provider_id="provider_id", hp_row="1", online_service="online_service",
                            weekend_service="weekend_service"))
    if services is not None:
        parts.append(_facts(cheap_pairs(services), provider_id="provider_id", pair_row="1",
                            pair_cheap="CAST(is_cheap AS INT)", pair_lines="n_rows"))
    if ratings is not None:
        parts.append(_facts(ratings, provider_id="provider_id", rating_id="id", score_quality="score_quality",
                            score_facilites="score_facilites", score_attendance="score_attendance"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.union(p)
    q, f, a = F.col("score_quality"), F.col("score_facilites"), F.col("score_attendance")
    complete = q.isNotNull() & f.isNotNull() & a.isNotNull()
    return (
        stacked.filter(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.count("spec_row").alias("n_specialty_rows"),
            F.count("cert_row").alias("n_certification_rows"),
            F.count("hp_row").alias("n_provider_rows"),
            F.max("online_service").alias("online_service"),
            F.max("weekend_service").alias("weekend_service"),
            F.count("pair_row").alias("n_priced_specialties"),
            F.sum("pair_cheap").alias("n_cheap"),
            F.sum("pair_lines").alias("n_service_rows"),
            F.count("rating_id").alias("n_ratings"),
            F.min_by(first_rating_total(q, f, a), F.col("rating_id")).alias("first_rating_total"),
            F.avg(F.when(complete, (q + f + a).cast("double") / F.lit(3.0))).alias("mean_rating"),
        )
    )


def service_comp_expr(documented: bool) -> Column:
    certs = F.col("n_certification_rows")
    if not documented:
        certs = F.when(certs > 0, certs)
    in_master = F.col("n_provider_rows") > 0
    total = (
        F.col("n_specialty_rows")
        + F.lit(2) * certs
        + F.col("weekend_service").cast("int")
        + F.col("online_service").cast("int")
    )
    return F.when(in_master, total).cast("long")


def cost_comp_expr(documented: bool) -> Column:
    denominator = F.col("n_priced_specialties") if documented else F.col("n_service_rows")
    return F.when(denominator > 0, F.col("n_cheap").cast("double") / denominator.cast("double"))


def rating_comp_expr(documented: bool) -> Column:
    if documented:
        return F.col("mean_rating")
    return F.when(F.col("n_ratings") > 0, F.expr("first_rating_total div 3"))


def components_from_facts(facts: DataFrame, formula: str = "coded") -> DataFrame:
    """Unscaled components and raw sum from per-provider facts, for listed providers only."""
    documented = formula == "documented"
    comps = facts.filter(F.col("n_specialty_rows") > 0).select(
        "provider_id",
        service_comp_expr(documented).cast("double").alias("service_comp"),
        cost_comp_expr(documented).cast("double").alias("cost_comp"),
        rating_comp_expr(documented).cast("double").alias("rating_comp"),
    )
    return comps.withColumn("raw", F.col("service_comp") + F.col("cost_comp") + F.col("rating_comp"))


def scale_scores(comps: DataFrame) -> DataFrame:
    return minmax_scale(comps, "raw", "score").select("provider_id", "service_comp", "cost_comp", "rating_comp", "score")


def score_components(tables: dict[str, DataFrame], formula: str = "coded") -> DataFrame:
    """Unscaled components and raw sum for every provider listed in provider_specialties."""
    if formula not in ("coded", "documented"):
        raise ValueError("formula must be 'coded' or 'documented'")
    facts = provider_facts(
        tables["provider_specialties"],
        tables["provider_certification"],
        tables["health_provider"],
        tables["health_provider_services"],
        tables["service_evaluation"],
    )
    return components_from_facts(facts, formula)


def score_providers(tables: dict[str, DataFrame], formula: str = "coded") -> DataFrame:
    """provider_id, service_comp, cost_comp, rating_comp and the scaled score."""
    return scale_scores(score_components(tables, formula))


def service_component(provider_specialties: DataFrame, provider_certification: DataFrame,
                      health_provider: DataFrame) -> DataFrame:
    """Service breadth per listed provider, with its counted terms."""
    facts = provider_facts(provider_specialties, provider_certification, health_provider)
    return facts.filter(F.col("n_specialty_rows") > 0).select(
        "provider_id",
        "n_specialty_rows",
        F.when(F.col("n_certification_rows") > 0, F.col("n_certification_rows")).alias("n_certification_rows"),
        "weekend_service",
        "online_service",
        service_comp_expr(False).alias("service_comp"),
    )


def rating_component(ratings: DataFrame) -> DataFrame:
    """Truncated mean of the three scores on each rated provider's lowest-id rating row."""
    facts = provider_facts(ratings=ratings)
    return facts.select("provider_id", rating_comp_expr(False).cast("long").alias("rating_comp"), "n_ratings")


def cost_component(services: DataFrame) -> DataFrame:
    """Cheap pairs over service rows, per priced provider."""
    facts = provider_facts(services=services)
    return facts.select(
        "provider_id",
        F.col("n_cheap").cast("long").alias("n_cheap"),
        F.col("n_service_rows").cast("long").alias("n_service_rows"),
        cost_comp_expr(False).alias("cost_comp"),
    )


def cheap_specialty_count(services: DataFrame) -> DataFrame:
    """Per (provider, specialty): both means and whether the provider is at or below its peers."""
    return cheap_pairs(services).select(
        "provider_id", "specialty_name", "provider_mean_cost", "specialty_mean_cost", "is_cheap"
    )


def scored_providers(health_provider: DataFrame, scores: DataFrame) -> DataFrame:
    """Every master-table provider with its components and score (NULL when unscored)."""
    return health_provider.select("provider_id", "provider_name", "uf", "online_service", "weekend_service").join(
        scores, "provider_id", "left"
    )


def unscored_providers(tables: dict[str, DataFrame]) -> DataFrame:
    """Master-table providers without a score, and which input is missing for each.

    Scaling keeps NULLs, so a provider is unscored exactly when it is not
    listed or one of its components is NULL; the facts aggregate answers both
    without computing the scaled score.
    """
    facts = provider_facts(
        tables["provider_specialties"],
        tables["provider_certification"],
        tables["health_provider"],
        tables["health_provider_services"],
        tables["service_evaluation"],
    )
    raw = service_comp_expr(False) + cost_comp_expr(False) + rating_comp_expr(False)
    unscored = (F.col("n_specialty_rows") == 0) | raw.isNull()
    return facts.filter((F.col("n_provider_rows") > 0) & unscored).select(
        "provider_id",
        (F.col("n_specialty_rows") == 0).alias("no_specialty_rows"),
        (F.col("n_certification_rows") == 0).alias("no_certification_rows"),
        (F.col("online_service").isNull() | F.col("weekend_service").isNull()).alias("null_flag"),
        (F.coalesce(F.col("n_service_rows"), F.lit(0)) == 0).alias("no_service_rows"),
        (F.col("n_ratings") == 0).alias("no_rating_row"),
        ((F.col("n_ratings") > 0) & F.col("first_rating_total").isNull()).alias("null_rating"),
    )


# Reference SQL (DuckDB) for the coded score, over the tables registered as views.
PROVIDER_SCORE_SQL = """
WITH ps AS (
  SELECT provider_id, count(*) AS n_spec FROM provider_specialties
  WHERE provider_id IS NOT NULL GROUP BY provider_id
), pc AS (
  SELECT provider_id, count(*) AS n_cert FROM provider_certification
  WHERE provider_id IS NOT NULL GROUP BY provider_id
), svc AS (
  SELECT ps.provider_id,
         ps.n_spec + 2 * pc.n_cert + CAST(hp.weekend_service AS INT) + CAST(hp.online_service AS INT) AS service_comp
  FROM ps LEFT JOIN pc ON ps.provider_id = pc.provider_id
  LEFT JOIN health_provider hp ON ps.provider_id = hp.provider_id
), pairs AS (
  SELECT provider_id, specialty_name, count(*) AS n_rows, count(service_cost) AS n_costs,
         sum(CAST(service_cost AS DECIMAL(24,6))) AS sum_cost
  FROM health_provider_services WHERE provider_id IS NOT NULL GROUP BY provider_id, specialty_name
), peers AS (
  SELECT specialty_name, CAST(sum(n_costs) AS BIGINT) AS n_all, sum(sum_cost) AS sum_all
  FROM pairs GROUP BY specialty_name
), cost AS (
  SELECT p.provider_id,
         sum(CASE WHEN p.n_costs > 0 AND p.sum_cost * q.n_all <= q.sum_all * p.n_costs THEN 1 ELSE 0 END) AS n_cheap,
         sum(p.n_rows) AS n_rows
  FROM pairs p JOIN peers q ON p.specialty_name = q.specialty_name GROUP BY p.provider_id
), rating AS (
  SELECT provider_id,
         CAST(trunc((score_quality + score_facilites + score_attendance) / 3) AS BIGINT) AS rating_comp
  FROM (SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY id) AS rn
        FROM service_evaluation WHERE provider_id IS NOT NULL) t
  WHERE rn = 1
), comps AS (
  SELECT svc.provider_id,
         CAST(svc.service_comp AS DOUBLE) AS service_comp,
         CAST(cost.n_cheap AS DOUBLE) / CAST(cost.n_rows AS DOUBLE) AS cost_comp,
         CAST(rating.rating_comp AS DOUBLE) AS rating_comp
  FROM svc LEFT JOIN cost ON svc.provider_id = cost.provider_id
  LEFT JOIN rating ON svc.provider_id = rating.provider_id
), raw AS (
  SELECT *, service_comp + cost_comp + rating_comp AS raw FROM comps
), bounds AS (
  SELECT min(raw) AS lo, max(raw) AS hi FROM raw
)
SELECT provider_id, service_comp, cost_comp, rating_comp,
       CASE WHEN raw IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (raw - lo) / (hi - lo) END AS score
FROM raw, bounds
"""

# Reference SQL (DuckDB) for the documented score.
PROVIDER_SCORE_DOCUMENTED_SQL = """
WITH ps AS (
  SELECT provider_id, count(*) AS n_spec FROM provider_specialties
  WHERE provider_id IS NOT NULL GROUP BY provider_id
), pc AS (
  SELECT provider_id, count(*) AS n_cert FROM provider_certification
  WHERE provider_id IS NOT NULL GROUP BY provider_id
), svc AS (
  SELECT ps.provider_id,
         CASE WHEN hp.provider_id IS NULL THEN NULL ELSE
           ps.n_spec + 2 * coalesce(pc.n_cert, 0) + CAST(hp.weekend_service AS INT) + CAST(hp.online_service AS INT)
         END AS service_comp
  FROM ps LEFT JOIN pc ON ps.provider_id = pc.provider_id
  LEFT JOIN health_provider hp ON ps.provider_id = hp.provider_id
), pairs AS (
  SELECT provider_id, specialty_name, count(*) AS n_rows, count(service_cost) AS n_costs,
         sum(CAST(service_cost AS DECIMAL(24,6))) AS sum_cost
  FROM health_provider_services WHERE provider_id IS NOT NULL GROUP BY provider_id, specialty_name
), peers AS (
  SELECT specialty_name, CAST(sum(n_costs) AS BIGINT) AS n_all, sum(sum_cost) AS sum_all
  FROM pairs GROUP BY specialty_name
), cost AS (
  SELECT p.provider_id,
         sum(CASE WHEN p.n_costs > 0 AND p.sum_cost * q.n_all <= q.sum_all * p.n_costs THEN 1 ELSE 0 END) AS n_cheap,
         count(*) AS n_specialties
  FROM pairs p JOIN peers q ON p.specialty_name = q.specialty_name GROUP BY p.provider_id
), rating AS (
  SELECT provider_id, avg((score_quality + score_facilites + score_attendance) / 3.0) AS rating_comp
  FROM service_evaluation
  WHERE provider_id IS NOT NULL AND score_quality IS NOT NULL AND score_facilites IS NOT NULL
    AND score_attendance IS NOT NULL
  GROUP BY provider_id
), comps AS (
  SELECT svc.provider_id,
         CAST(svc.service_comp AS DOUBLE) AS service_comp,
         CAST(cost.n_cheap AS DOUBLE) / CAST(cost.n_specialties AS DOUBLE) AS cost_comp,
         CAST(rating.rating_comp AS DOUBLE) AS rating_comp
  FROM svc LEFT JOIN cost ON svc.provider_id = cost.provider_id
  LEFT JOIN rating ON svc.provider_id = rating.provider_id
), raw AS (
  SELECT *, service_comp + cost_comp + rating_comp AS raw FROM comps
), bounds AS (
  SELECT min(raw) AS lo, max(raw) AS hi FROM raw
)
SELECT provider_id, service_comp, cost_comp, rating_comp,
       CASE WHEN raw IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (raw - lo) / (hi - lo) END AS score
FROM raw, bounds
"""

SERVICE_COMPONENT_SQL = """
WITH ps AS (
  SELECT provider_id, count(*) AS n_specialty_rows FROM provider_specialties
  WHERE provider_id IS NOT NULL GROUP BY provider_id
), pc AS (
  SELECT provider_id, count(*) AS n_certification_rows FROM provider_certification
  WHERE provider_id IS NOT NULL GROUP BY provider_id
)
SELECT ps.provider_id, ps.n_specialty_rows, pc.n_certification_rows, hp.weekend_service, hp.online_service,
       ps.n_specialty_rows + 2 * pc.n_certification_rows + CAST(hp.weekend_service AS INT)
         + CAST(hp.online_service AS INT) AS service_comp
FROM ps LEFT JOIN pc ON ps.provider_id = pc.provider_id
LEFT JOIN health_provider hp ON ps.provider_id = hp.provider_id
"""

RATING_COMPONENT_SQL = """
SELECT provider_id,
       CAST(trunc(max(CASE WHEN rn = 1 THEN score_quality + score_facilites + score_attendance END) / 3) AS BIGINT)
         AS rating_comp,
       count(*) AS n_ratings
FROM (SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY id) AS rn
      FROM service_evaluation WHERE provider_id IS NOT NULL) t
GROUP BY provider_id
"""

CHEAP_SPECIALTY_COUNT_SQL = """
WITH pairs AS (
  SELECT provider_id, specialty_name, count(service_cost) AS n_costs,
         sum(CAST(service_cost AS DECIMAL(24,6))) AS sum_cost
  FROM health_provider_services WHERE provider_id IS NOT NULL GROUP BY provider_id, specialty_name
), peers AS (
  SELECT specialty_name, CAST(sum(n_costs) AS BIGINT) AS n_all, sum(sum_cost) AS sum_all
  FROM pairs GROUP BY specialty_name
)
SELECT p.provider_id, p.specialty_name,
       CAST(p.sum_cost AS DOUBLE) / p.n_costs AS provider_mean_cost,
       CAST(q.sum_all AS DOUBLE) / q.n_all AS specialty_mean_cost,
       coalesce(p.n_costs > 0 AND q.n_all > 0 AND p.sum_cost * q.n_all <= q.sum_all * p.n_costs, false) AS is_cheap
FROM pairs p JOIN peers q ON p.specialty_name = q.specialty_name
"""

COST_COMPONENT_SQL = f"""
WITH cheap AS ({CHEAP_SPECIALTY_COUNT_SQL}),
lines AS (
  SELECT provider_id, count(*) AS n_service_rows FROM health_provider_services
  WHERE provider_id IS NOT NULL GROUP BY provider_id
)
SELECT l.provider_id, CAST(sum(CASE WHEN c.is_cheap THEN 1 ELSE 0 END) AS BIGINT) AS n_cheap,
       l.n_service_rows,
       sum(CASE WHEN c.is_cheap THEN 1 ELSE 0 END) / l.n_service_rows AS cost_comp
FROM lines l JOIN cheap c ON l.provider_id = c.provider_id
GROUP BY l.provider_id, l.n_service_rows
"""

SCORED_PROVIDERS_SQL = f"""
WITH s AS ({PROVIDER_SCORE_SQL})
SELECT hp.provider_id, hp.provider_name, hp.uf, hp.online_service, hp.weekend_service,
       s.service_comp, s.cost_comp, s.rating_comp, s.score
FROM health_provider hp LEFT JOIN s ON hp.provider_id = s.provider_id
"""

TOP_PROVIDERS_SQL = f"""
WITH s AS ({PROVIDER_SCORE_SQL})
SELECT CAST(row_number() OVER (ORDER BY s.score DESC, s.provider_id) AS INT) AS rank,
       s.provider_id, hp.provider_name, s.score
FROM s LEFT JOIN health_provider hp ON s.provider_id = hp.provider_id
WHERE s.score IS NOT NULL
ORDER BY s.score DESC, s.provider_id
LIMIT 20
"""

SCORE_HISTOGRAM_SQL = f"""
WITH s AS ({PROVIDER_SCORE_SQL}),
v AS (SELECT score FROM s WHERE score IS NOT NULL),
b AS (
  SELECT CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
         CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi
  FROM v
), grid AS (
  SELECT CAST(range AS INT) AS bin, b.lo + (range - 1) * ((b.hi - b.lo) / 20.0) AS lower,
         b.lo + range * ((b.hi - b.lo) / 20.0) AS upper
  FROM range(1, 21), b
)
SELECT grid.bin, grid.lower, grid.upper, CAST(count(v.score) AS BIGINT) AS n
FROM grid LEFT JOIN v ON v.score >= grid.lower AND (v.score < grid.upper OR grid.bin = 20)
GROUP BY grid.bin, grid.lower, grid.upper
"""

UNSCORED_PROVIDERS_SQL = f"""
WITH s AS ({PROVIDER_SCORE_SQL}),
first_rating AS (
  SELECT provider_id, score_quality, score_facilites, score_attendance
  FROM (SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY id) AS rn
        FROM service_evaluation WHERE provider_id IS NOT NULL) t WHERE rn = 1
)
SELECT hp.provider_id,
       hp.provider_id NOT IN (SELECT provider_id FROM provider_specialties WHERE provider_id IS NOT NULL)
         AS no_specialty_rows,
       hp.provider_id NOT IN (SELECT provider_id FROM provider_certification WHERE provider_id IS NOT NULL)
         AS no_certification_rows,
       (hp.online_service IS NULL OR hp.weekend_service IS NULL) AS null_flag,
       hp.provider_id NOT IN (SELECT provider_id FROM health_provider_services WHERE provider_id IS NOT NULL)
         AS no_service_rows,
       fr.provider_id IS NULL AS no_rating_row,
       (fr.provider_id IS NOT NULL AND (fr.score_quality IS NULL OR fr.score_facilites IS NULL
         OR fr.score_attendance IS NULL)) AS null_rating
FROM health_provider hp
LEFT JOIN s ON hp.provider_id = s.provider_id
LEFT JOIN first_rating fr ON hp.provider_id = fr.provider_id
WHERE s.score IS NULL
"""


def preview(df: DataFrame, key: str = "provider_id", n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``key`` order: a look at the table, not a ranking."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(int(n))


PREVIEW_SCORED_PROVIDERS_SQL = f"""
SELECT * FROM ({SCORED_PROVIDERS_SQL}) t ORDER BY provider_id LIMIT 20
"""
