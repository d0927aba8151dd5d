"""One golden record per real establishment, from all codes and versions of the registry.

Codes that ever shared a name and postcode belong together, also through further codes. Each field of the merged
record comes from the latest registry row that has a value for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinirank.functions.text import is_blank
from clinirank.operators.graph import linked_groups
from clinirank.plans.registry import DUPLICATE_KEYS_SQL, establishment_keys


def establishment_links(raw: DataFrame) -> DataFrame:
    """Pairs of codes (``a``, ``b``) that share a name and postcode in any rows: each with the smallest code of its key.

    A key shared by very many codes gives one link per code, not one per pair.
    """
    keys = establishment_keys(raw).distinct()
    first = keys.groupBy("norm_name", "zip_code").agg(F.min("co_cnes").alias("b"), F.max("co_cnes").alias("last")).filter("b < last")
    return keys.join(first, ["norm_name", "zip_code"]).select(F.col("co_cnes").alias("a"), "b").filter("a != b")


def _latest(value: Column, known: Column) -> Column:
    """The greatest value of the latest row where it is known."""
    return F.max(F.when(known, F.struct("dt_atualizacao", "co_cnes", value.alias("value"))))["value"]


def consolidate_registry(raw: DataFrame) -> DataFrame:
    """One row per establishment: its smallest code, all its codes, and the latest known value of each field.

    Blank text and NaN count as unknown; latitude and longitude come from one row that has both.
    """
    groups = linked_groups(establishment_links(raw)).select(F.col("id").alias("co_cnes"), "root")
    lat, lon = F.col("nu_latitude"), F.col("nu_longitude")
    place = _latest(F.struct(lat.alias("lat"), lon.alias("lon")), lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon))
    fields = {"no_fantasia": ~is_blank(F.col("no_fantasia")), "co_cep": ~is_blank(F.col("co_cep"))}
    fields |= {c: F.col(c).isNotNull() for c in ("co_estado_gestor", "co_municipio_gestor")}
    merged = (
        raw.join(groups, "co_cnes", "left")
        .groupBy(F.coalesce("root", "co_cnes").alias("establishment_id"))
        .agg(F.array_sort(F.collect_set("co_cnes")).alias("codes"), place.alias("place"),
             *[_latest(F.col(c), known).alias(c) for c, known in fields.items()])
    )
    return merged.select("establishment_id", "codes", "no_fantasia", "co_cep", F.col("place.lat").alias("nu_latitude"),
                         F.col("place.lon").alias("nu_longitude"), "co_estado_gestor", "co_municipio_gestor")


def _latest_sql(value: str, known: str) -> str:
    return f"arg_max({value}, (dt_atualizacao, co_cnes, {value})) FILTER (WHERE {known})"


_PLACE = "{'a': nu_latitude, 'b': nu_longitude}"

# Reference SQL (DuckDB).
CONSOLIDATE_REGISTRY_SQL = f"""
WITH RECURSIVE k AS ({DUPLICATE_KEYS_SQL.format(source="registry_raw")}),
link AS (SELECT DISTINCT x.co_cnes AS a, y.co_cnes AS b FROM k x JOIN k y USING (norm_name, zip_code)),
reach AS (SELECT DISTINCT co_cnes AS id, co_cnes AS root FROM registry_raw
          UNION SELECT link.b, reach.root FROM reach JOIN link ON link.a = reach.id),
g AS (SELECT id AS co_cnes, min(root) AS establishment_id FROM reach GROUP BY id)
SELECT establishment_id, list(DISTINCT co_cnes ORDER BY co_cnes) AS codes,
       {_latest_sql("no_fantasia", "regexp_replace(no_fantasia, '\\s', '', 'g') <> ''")} AS no_fantasia,
       {_latest_sql("co_cep", "regexp_replace(co_cep, '\\s', '', 'g') <> ''")} AS co_cep,
       ({_latest_sql(_PLACE, "NOT isnan(nu_latitude) AND NOT isnan(nu_longitude)")}).a AS nu_latitude,
       ({_latest_sql(_PLACE, "NOT isnan(nu_latitude) AND NOT isnan(nu_longitude)")}).b AS nu_longitude,
       {_latest_sql("co_estado_gestor", "co_estado_gestor IS NOT NULL")} AS co_estado_gestor,
       {_latest_sql("co_municipio_gestor", "co_municipio_gestor IS NOT NULL")} AS co_municipio_gestor
FROM registry_raw JOIN g USING (co_cnes) GROUP BY establishment_id
"""
