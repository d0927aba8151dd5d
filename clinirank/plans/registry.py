"""Registry cleaning: latest versions, state shares, quality checks, duplicates, the provider base.

The registry extract carries one row per establishment version, with exact
repeats, renamed later versions and the same establishment under two codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.functions.draws import keyed_uniform
from clinirank.functions.text import is_blank, normalized_name, postcode8, slug
from clinirank.operators.ranking import latest_per_key
from clinirank.operators.sampling import sample_by_quota

# Tie-break order for the latest version of a code, after the update time.
VERSION_ORDER = ["dt_atualizacao", "no_fantasia", "co_cep", "nu_latitude", "nu_longitude", "co_estado_gestor",
                 "co_municipio_gestor", "tp_unidade"]

REGISTRY_COLUMNS = ["co_cnes", "no_fantasia", "co_cep", "nu_longitude", "nu_latitude", "co_estado_gestor",
                    "co_municipio_gestor", "tp_unidade", "dt_atualizacao"]


def _nan_to_null(col):
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def prepare_registry(raw: DataFrame) -> DataFrame:
    """Registry rows with a longitude, renamed for the provider table; names lower-cased."""
    lon = F.col("nu_longitude")
    return raw.filter(lon.isNotNull() & ~F.isnan(lon)).select(
        F.col("co_cnes").alias("provider_id"),
        F.lower(F.col("no_fantasia")).alias("provider_name"),
        F.col("co_cep").alias("zip_code"),
        lon.alias("longitude"),
        _nan_to_null(F.col("nu_latitude")).alias("latitude"),
        F.col("co_estado_gestor").alias("uf"),
    )


def dedupe_registry(raw: DataFrame) -> DataFrame:
    """The latest version of each code, with the number of distinct versions seen."""
    latest = latest_per_key(raw.select(*REGISTRY_COLUMNS), ["co_cnes"], VERSION_ORDER, count_distinct_as="n_versions")
    return latest.select(*REGISTRY_COLUMNS, "n_versions")


def state_share(registry: DataFrame) -> DataFrame:
    """Each state's share of the deduplicated establishments."""
    counts = registry.groupBy(F.col("co_estado_gestor").alias("uf")).agg(F.count(F.lit(1)).alias("n_codes"))
    total = counts.agg(F.sum("n_codes")).scalar()
    return counts.select("uf", "n_codes", (F.col("n_codes") / total).alias("share"))


QUALITY_CHECKS = ["missing_longitude", "missing_latitude", "outside_country", "missing_name", "untrimmed_name",
                  "bad_postcode", "repeated_row", "multiple_versions"]


def registry_quality_report(raw: DataFrame) -> DataFrame:
    """Rows failing each data-quality check; all checks appear, with 0 when none fail.

    Row-level checks are one pass. Repeats and multi-version codes come from
    two aggregates: copies per distinct row, then distinct rows per code.
    """
    lon, lat, name, cep = F.col("nu_longitude"), F.col("nu_latitude"), F.col("no_fantasia"), F.col("co_cep")
    missing_lon = lon.isNull() | F.isnan(lon)
    missing_lat = lat.isNull() | F.isnan(lat)
    outside = ~missing_lon & ~missing_lat & ((lat < -34) | (lat > 6) | (lon < -74) | (lon > -34))
    blank = is_blank(name)
    untrimmed = ~blank & (name.rlike(r"^\s|\s$"))
    bad_cep = cep.isNull() | ~cep.rlike(r"\A[0-9]{8}\z")
    row_checks = raw.agg(
        F.count_if(missing_lon).alias("missing_longitude"),
        F.count_if(missing_lat).alias("missing_latitude"),
        F.count_if(outside).alias("outside_country"),
        F.count_if(blank).alias("missing_name"),
        F.count_if(untrimmed).alias("untrimmed_name"),
        F.count_if(bad_cep).alias("bad_postcode"),
    )
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_code = copies.groupBy("co_cnes").agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
    repeats = copies.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0))).scalar()
    versions = per_code.agg(F.coalesce(F.sum(F.when(F.col("_versions") >= 2, F.col("_rows"))), F.lit(0))).scalar()
    wide = row_checks.select("*", repeats.alias("repeated_row"), versions.alias("multiple_versions"))
    stacked = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in QUALITY_CHECKS)
    return wide.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stacked}) AS (check_name, n_rows)")


def establishment_keys(registry: DataFrame) -> DataFrame:
    """The normalised name and postcode by which establishments are matched, with the code; rows without either are left out."""
    return registry.filter(~is_blank(F.col("no_fantasia")) & F.col("co_cep").isNotNull()).select(
        normalized_name(F.col("no_fantasia")).alias("norm_name"),
        postcode8(F.col("co_cep")).alias("zip_code"),
        "co_cnes",
    )


def duplicate_establishments(registry: DataFrame) -> DataFrame:
    """(normalised name, postcode) pairs registered under two or more codes.

    Most pairs have one code, so codes are collected only for those that turn out to have more.
    """
    keyed, pair = establishment_keys(registry), ["norm_name", "zip_code"]
    shared = keyed.groupBy(*pair).agg(F.min("co_cnes").alias("first"), F.max("co_cnes").alias("last")).filter("first < last")
    codes = keyed.join(shared.select(*pair), pair, "left_semi").groupBy(*pair).agg(F.array_sort(F.collect_set("co_cnes")).alias("codes"))
    return codes.select(*pair, F.size("codes").cast("long").alias("n_codes"), "codes")


def provider_name_slugs(health_provider: DataFrame) -> DataFrame:
    return health_provider.select("provider_id", slug(F.col("provider_name")).alias("slug"))


def refresh_provider_master(health_provider: DataFrame, registry: DataFrame) -> DataFrame:
    """The provider table with names, postcodes, coordinates and state taken from the latest registry versions.

    A NULL registry value (or a blank name) keeps the current value; flags and
    creation times never change, and no provider is added or removed.
    """
    latest = registry.select(
        F.col("co_cnes").alias("provider_id"),
        F.when(~is_blank(F.col("no_fantasia")), F.lower(F.col("no_fantasia"))).alias("_name"),
        postcode8(F.col("co_cep")).alias("_zip"),
        F.col("nu_latitude").alias("_lat"),
        F.col("nu_longitude").alias("_lon"),
        F.col("co_estado_gestor").alias("_uf"),
    )
    merged = health_provider.join(latest, "provider_id", "left")
    return merged.select(
        "provider_id",
        F.coalesce("_name", "provider_name").alias("provider_name"),
        F.coalesce("_zip", "zip_code").alias("zip_code"),
        F.coalesce("_lat", "latitude").alias("latitude"),
        F.coalesce("_lon", "longitude").alias("longitude"),
        F.coalesce("_uf", "uf").alias("uf"),
        "online_service",
        "weekend_service",
        "provider_created_at",
    )


def assign_service_flags(df: DataFrame, key: str, seed: int, p_online: float = 0.4, p_weekend: float = 0.6) -> DataFrame:
    """Independent keyed Bernoulli flags: online with ``p_online``, weekend with ``p_weekend``."""
    return df.withColumn("online_service", keyed_uniform(seed, "online", key) < F.lit(p_online)).withColumn(
        "weekend_service", keyed_uniform(seed, "weekend", key) < F.lit(p_weekend)
    )


def build_provider_base(raw: DataFrame, n: int | None = 1000, seed: int = 42, fraction: float | None = None) -> DataFrame:
    """Sample the registry into the provider table, proportional to state sizes, with service flags.

    Shares count every deduplicated code; rows are drawn from the eligible ones
    (with a longitude and a non-blank name). Each state yields
    ``min(floor(codes × n / all codes), eligible)`` rows, or with ``fraction``
    ``min(floor(codes × fraction), eligible)``.
    """
    if fraction is None and (n is None or n <= 0):
        raise ValueError("n must be positive")
    if fraction is not None and not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    registry = dedupe_registry(raw)
    lon = F.col("nu_longitude")
    eligible_flag = lon.isNotNull() & ~F.isnan(lon) & ~is_blank(F.col("no_fantasia"))
    sizes = registry.groupBy("co_estado_gestor").agg(
        F.count(F.lit(1)).alias("_codes"), F.count_if(eligible_flag).alias("size")
    )
    if fraction is not None:
        quota = F.floor(F.col("_codes") * F.lit(float(fraction))).cast("long")
    else:
        total = sizes.agg(F.sum("_codes")).scalar()
        quota = F.call_function("div", F.col("_codes").cast("decimal(20,0)") * F.lit(int(n)), total.cast("decimal(20,0)"))
    quotas = sizes.select("co_estado_gestor", "size", quota.alias("quota"))
    eligible = registry.filter(eligible_flag)
    drawn = sample_by_quota(eligible, "co_cnes", ["co_estado_gestor"], quotas, seed, "provider_base")
    base = drawn.select(
        F.col("co_cnes").alias("provider_id"),
        F.lower(F.col("no_fantasia")).alias("provider_name"),
        postcode8(F.col("co_cep")).alias("zip_code"),
        _nan_to_null(F.col("nu_latitude")).alias("latitude"),
        lon.alias("longitude"),
        F.col("co_estado_gestor").alias("uf"),
    )
    return assign_service_flags(base, "provider_id", seed)


PREPARE_REGISTRY_SQL = """
SELECT co_cnes AS provider_id, lower(no_fantasia) AS provider_name, co_cep AS zip_code, nu_longitude AS longitude,
       CASE WHEN isnan(nu_latitude) THEN NULL ELSE nu_latitude END AS latitude, co_estado_gestor AS uf
FROM registry_raw WHERE nu_longitude IS NOT NULL AND NOT isnan(nu_longitude)
"""

DEDUPE_REGISTRY_SQL = """
WITH d AS (SELECT DISTINCT * FROM registry_raw),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY co_cnes ORDER BY dt_atualizacao DESC NULLS LAST,
           no_fantasia DESC NULLS LAST, co_cep DESC NULLS LAST, nu_latitude DESC NULLS LAST,
           nu_longitude DESC NULLS LAST, co_estado_gestor DESC NULLS LAST, co_municipio_gestor DESC NULLS LAST,
           tp_unidade DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY co_cnes) AS n_versions
  FROM d
)
SELECT co_cnes, no_fantasia, co_cep, nu_longitude, nu_latitude, co_estado_gestor, co_municipio_gestor, tp_unidade,
       dt_atualizacao, n_versions
FROM ranked WHERE rn = 1
"""

STATE_SHARE_SQL = f"""
WITH r AS ({DEDUPE_REGISTRY_SQL})
SELECT co_estado_gestor AS uf, count(*) AS n_codes, count(*) / sum(count(*)) OVER () AS share
FROM r GROUP BY co_estado_gestor
"""

REGISTRY_QUALITY_REPORT_SQL = """
WITH copies AS (SELECT *, count(*) AS c FROM registry_raw GROUP BY ALL),
codes AS (SELECT co_cnes, count(*) AS v, sum(c) AS r FROM copies GROUP BY co_cnes),
checks AS (
  SELECT
    count(*) FILTER (WHERE nu_longitude IS NULL OR isnan(nu_longitude)) AS missing_longitude,
    count(*) FILTER (WHERE nu_latitude IS NULL OR isnan(nu_latitude)) AS missing_latitude,
    count(*) FILTER (WHERE nu_longitude IS NOT NULL AND NOT isnan(nu_longitude) AND nu_latitude IS NOT NULL
                     AND NOT isnan(nu_latitude) AND (nu_latitude < -34 OR nu_latitude > 6
                     OR nu_longitude < -74 OR nu_longitude > -34)) AS outside_country,
    count(*) FILTER (WHERE no_fantasia IS NULL OR regexp_replace(no_fantasia, '\\s', '', 'g') = '') AS missing_name,
    count(*) FILTER (WHERE NOT (no_fantasia IS NULL OR regexp_replace(no_fantasia, '\\s', '', 'g') = '')
                     AND no_fantasia <> trim(no_fantasia)) AS untrimmed_name,
    count(*) FILTER (WHERE co_cep IS NULL OR NOT regexp_full_match(co_cep, '[0-9]{8}')) AS bad_postcode
  FROM registry_raw
)
SELECT 'missing_longitude' AS check_name, missing_longitude AS n_rows FROM checks
UNION ALL SELECT 'missing_latitude', missing_latitude FROM checks
UNION ALL SELECT 'outside_country', outside_country FROM checks
UNION ALL SELECT 'missing_name', missing_name FROM checks
UNION ALL SELECT 'untrimmed_name', untrimmed_name FROM checks
UNION ALL SELECT 'bad_postcode', bad_postcode FROM checks
UNION ALL SELECT 'repeated_row', CAST(coalesce((SELECT sum(c - 1) FROM copies), 0) AS BIGINT)
UNION ALL SELECT 'multiple_versions', CAST(coalesce((SELECT sum(r) FROM codes WHERE v >= 2), 0) AS BIGINT)
"""

_FOLD_SQL = "translate(lower({x}), 'áàâãäéêèíóôõöúüç', 'aaaaaeeeioooouuc')"

#: Name and postcode keys of the registry rows in ``{source}``.
DUPLICATE_KEYS_SQL = f"""
  SELECT {_FOLD_SQL.format(x="trim(regexp_replace(no_fantasia, '\\s+', ' ', 'g'))")} AS norm_name,
         lpad(regexp_replace(co_cep, '[^0-9]', '', 'g'), CAST(greatest(8, length(regexp_replace(co_cep, '[^0-9]', '', 'g'))) AS INT), '0') AS zip_code, co_cnes
  FROM {{source}} WHERE no_fantasia IS NOT NULL AND regexp_replace(no_fantasia, '\\s', '', 'g') <> '' AND co_cep IS NOT NULL
"""

DUPLICATE_ESTABLISHMENTS_SQL = f"""
WITH r AS ({DEDUPE_REGISTRY_SQL}),
k AS ({DUPLICATE_KEYS_SQL.format(source="r")})
SELECT norm_name, zip_code, count(DISTINCT co_cnes) AS n_codes, list(DISTINCT co_cnes ORDER BY co_cnes) AS codes
FROM k GROUP BY norm_name, zip_code HAVING count(DISTINCT co_cnes) >= 2
"""

PROVIDER_NAME_SLUGS_SQL = """
SELECT provider_id,
       translate(translate(lower(provider_name), 'áàâãäéêèíóôõöúüç', 'aaaaaeeeioooouuc'), ' -', '__') AS slug
FROM health_provider
"""

REFRESH_PROVIDER_MASTER_SQL = f"""
WITH r AS ({DEDUPE_REGISTRY_SQL})
SELECT hp.provider_id,
       coalesce(CASE WHEN regexp_replace(r.no_fantasia, '\\s', '', 'g') <> '' THEN lower(r.no_fantasia) END,
                hp.provider_name) AS provider_name,
       coalesce(lpad(regexp_replace(r.co_cep, '[^0-9]', '', 'g'), CAST(greatest(8, length(regexp_replace(r.co_cep, '[^0-9]', '', 'g'))) AS INT), '0'), hp.zip_code) AS zip_code,
       coalesce(r.nu_latitude, hp.latitude) AS latitude,
       coalesce(r.nu_longitude, hp.longitude) AS longitude,
       coalesce(r.co_estado_gestor, hp.uf) AS uf,
       hp.online_service, hp.weekend_service, hp.provider_created_at
FROM health_provider hp LEFT JOIN r ON hp.provider_id = r.co_cnes
"""

# The registry extract read back from its delivered CSV form holds exactly the registry rows.
SCAN_REGISTRY_CSV_SQL = """
SELECT co_cnes, no_fantasia, co_cep, nu_longitude, nu_latitude, co_estado_gestor, co_municipio_gestor, tp_unidade,
       dt_atualizacao
FROM registry_raw
"""
