"""The provider directory and search over it.

The directory has one row per provider with its latest score and its specialty
names and slugs joined by ``,`` in ``specialty_id`` order. Search filters it by
specialty (exact slug membership, or a regular expression over the joined
slugs, as the dashboard does) and by the online and weekend flags, and ranks the
matches best score first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.operators.numbering import dense_sequence
from clinirank.operators.ranking import top_k

ANY = "any"

DIRECTORY_COLUMNS = ["provider_id", "provider_name", "zip_code", "uf", "latitude", "longitude", "online_service",
                     "weekend_service", "score", "specialties", "specialty_slugs"]


def provider_specialty_lists(provider_specialties: DataFrame, specialties: DataFrame) -> DataFrame:
    """Per provider: names and slugs of its resolvable specialty rows, in specialty_id order.

    A provider lists at most a few specialties, so each group is small; the
    dimension is tiny and broadcast by the planner from its file size.
    """
    resolved = provider_specialties.filter(F.col("provider_id").isNotNull()).join(
        specialties.select("specialty_id", "specialty_name", "specialty_denormalized_name"), "specialty_id"
    )
    return resolved.groupBy("provider_id").agg(
        F.expr("listagg(specialty_name, ',') WITHIN GROUP (ORDER BY specialty_id, specialty_name)").alias("specialties"),
        F.expr(
            "listagg(specialty_denormalized_name, ',') WITHIN GROUP (ORDER BY specialty_id, specialty_denormalized_name)"
        ).alias("specialty_slugs"),
    )


def provider_directory(health_provider: DataFrame, scores: DataFrame, provider_specialties: DataFrame,
                       specialties: DataFrame) -> DataFrame:
    """Every master-table provider with its score and specialty lists."""
    lists = provider_specialty_lists(provider_specialties, specialties)
    return (
        health_provider.join(scores.select("provider_id", "score"), "provider_id", "left")
        .join(lists, "provider_id", "left")
        .select(*DIRECTORY_COLUMNS)
    )


def providers_listing(provider_specialties: DataFrame, specialties: DataFrame, slug: str) -> DataFrame:
    """provider_id of every provider with a specialty row whose slug is ``slug``."""
    wanted = specialties.filter(F.col("specialty_denormalized_name") == F.lit(slug)).select("specialty_id")
    return provider_specialties.join(wanted, "specialty_id", "left_semi").select("provider_id").distinct()


def flag_filter(col: str, value) -> F.Column:
    if value is None or value == ANY:
        return F.lit(True)
    return F.coalesce(F.col(col) == F.lit(bool(value)), F.lit(False))


def _ranked(matches: DataFrame, limit: int | None) -> DataFrame:
    order = [F.col("score").desc_nulls_last(), F.col("provider_id").asc()]
    cols = ["provider_id", "provider_name", "zip_code", "score", "specialties"]
    if limit is not None:
        ranked = top_k(matches.select(*cols), order, limit)
    else:
        ranked = dense_sequence(matches.select(*cols), order, out="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), *cols)


def search_providers(directory: DataFrame, specialty: str | None, online=True, weekend=True,
                     limit: int | None = None) -> DataFrame:
    """Providers whose slugs include ``specialty`` exactly, with the requested flags, ranked.

    Flags are True, False or ``'any'``; a NULL flag never matches a given value.
    Without a limit every match is ranked, by a distributed sort.
    """
    cond = flag_filter("online_service", online) & flag_filter("weekend_service", weekend)
    if specialty is not None and specialty != ANY:
        cond = cond & F.coalesce(F.array_contains(F.split(F.col("specialty_slugs"), ","), F.lit(specialty)), F.lit(False))
    return _ranked(directory.filter(cond), limit)


def search_providers_regex(directory: DataFrame, pattern: str, online=True, weekend=ANY,
                           limit: int | None = None) -> DataFrame:
    """As ``search_providers``, matching ``pattern`` anywhere in the joined slugs (case-sensitive)."""
    cond = flag_filter("online_service", online) & flag_filter("weekend_service", weekend)
    cond = cond & F.coalesce(F.col("specialty_slugs").rlike(pattern), F.lit(False))
    return _ranked(directory.filter(cond), limit)


_DIR_CTE = """
lists AS (
  SELECT ps.provider_id,
         string_agg(sp.specialty_name, ',' ORDER BY sp.specialty_id, sp.specialty_name) AS specialties,
         string_agg(sp.specialty_denormalized_name, ',' ORDER BY sp.specialty_id, sp.specialty_denormalized_name)
           AS specialty_slugs
  FROM provider_specialties ps JOIN specialties sp ON ps.specialty_id = sp.specialty_id
  WHERE ps.provider_id IS NOT NULL
  GROUP BY ps.provider_id
), dir AS (
  SELECT hp.provider_id, hp.provider_name, hp.zip_code, hp.uf, hp.latitude, hp.longitude, hp.online_service,
         hp.weekend_service, s.score, l.specialties, l.specialty_slugs
  FROM health_provider hp LEFT JOIN s ON hp.provider_id = s.provider_id
  LEFT JOIN lists l ON hp.provider_id = l.provider_id
)"""


def directory_sql(score_sql: str) -> str:
    """Reference SQL (DuckDB) for the directory, given the score query."""
    return f"WITH s AS ({score_sql}),{_DIR_CTE}\nSELECT * FROM dir"


def search_sql(score_sql: str, where: str) -> str:
    """Reference SQL (DuckDB) for a search with the given match condition over ``dir``."""
    return f"""WITH s AS ({score_sql}),{_DIR_CTE}
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, provider_id) AS INT) AS rank,
       provider_id, provider_name, zip_code, score, specialties
FROM dir WHERE {where}"""


def _score_sql() -> str:
    from clinirank.plans.scoring import PROVIDER_SCORE_SQL

    return PROVIDER_SCORE_SQL


# Reference SQL (DuckDB) for the directory and the two searches, with the parameters the jobs use.
PROVIDER_DIRECTORY_SQL = directory_sql(_score_sql())
SEARCH_PROVIDERS_SQL = search_sql(
    _score_sql(),
    "list_contains(string_split(specialty_slugs, ','), 'cardiologia') AND online_service AND weekend_service",
)
SEARCH_PROVIDERS_REGEX_SQL = search_sql(_score_sql(), "regexp_matches(specialty_slugs, 'ped') AND online_service")
