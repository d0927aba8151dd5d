"""Landed responses of the location and establishment API: classify, parse and flatten.

Each landed row is one HTTP response. A body counts only when the status is
200 and it parses as JSON of its endpoint's shape: an array of states, an array
of municipalities, or an object with an ``estabelecimentos`` array. Bodies are
parsed once to VARIANT and cast to the endpoint's typed shape with
``try_variant_get``, which gives NULL for plain text, truncated JSON or another
shape; all of it runs inside the JVM.

Every page of every municipality is used, whatever its number, and when the
same state, municipality or establishment arrives in several responses the
one fetched last wins (then the greater response id, then the later item).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.operators.ranking import latest_per_key

STATES_SHAPE = "array<struct<id:int,sigla:string,nome:string,regiao:struct<id:int,nome:string>>>"
MUNICIPALITIES_SHAPE = "array<struct<id:bigint,nome:string>>"
ESTABLISHMENTS_SHAPE = (
    "array<struct<codigo_cnes:bigint,nome_fantasia:string,codigo_cep_estabelecimento:string,"
    "latitude_estabelecimento_decimo_grau:double,longitude_estabelecimento_decimo_grau:double>>"
)

OK, HTTP_ERROR, MALFORMED = "ok", "http_error", "malformed"

ESTABLISHMENT_COLUMNS = ["provider_id", "provider_name", "postcode", "uf_id", "municipio_id", "latitude", "longitude"]
ESTABLISHMENTS_SCHEMA = ("provider_id bigint, provider_name string, postcode string, uf_id int, municipio_id string, "
                         "latitude double, longitude double")


def parsed_items(responses: DataFrame) -> DataFrame:
    """Add ``items`` (the typed array of the endpoint's shape, NULL when it does not parse) and ``outcome``."""
    states = F.expr(f"try_variant_get(try_parse_json(body), '$', '{STATES_SHAPE}')")
    munis = F.expr(f"try_variant_get(try_parse_json(body), '$', '{MUNICIPALITIES_SHAPE}')")
    ests = F.expr(f"try_variant_get(try_parse_json(body), '$.estabelecimentos', '{ESTABLISHMENTS_SHAPE}')")
    ok200 = F.col("status_code") == 200
    out = responses.withColumns(
        {
            "states_items": F.when(ok200 & (F.col("endpoint") == "states"), states),
            "municipality_items": F.when(ok200 & (F.col("endpoint") == "municipalities"), munis),
            "establishment_items": F.when(ok200 & (F.col("endpoint") == "establishments"), ests),
        }
    )
    n_items = F.coalesce(F.size("states_items"), F.size("municipality_items"), F.size("establishment_items"))
    n_items = F.when(
        F.col("states_items").isNotNull() | F.col("municipality_items").isNotNull()
        | F.col("establishment_items").isNotNull(),
        n_items,
    )
    outcome = F.when(~ok200, F.lit(HTTP_ERROR)).when(n_items.isNull(), F.lit(MALFORMED)).otherwise(F.lit(OK))
    return out.withColumn("n_items", n_items.cast("int")).withColumn("outcome", outcome)


def classify_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct response_id: endpoint, outcome and item count (when ok)."""
    distinct = responses.dropDuplicates(["response_id"])
    return parsed_items(distinct).select("response_id", "endpoint", "outcome", "n_items")


def flatten_states(responses: DataFrame) -> DataFrame:
    """One row per state id from the latest good state list."""
    return states_from_parsed(parsed_items(responses.filter(F.col("endpoint") == "states")))


def states_from_parsed(parsed: DataFrame) -> DataFrame:
    """Flattened states from responses that ``parsed_items`` has already parsed."""
    items = parsed.filter(F.col("states_items").isNotNull()).select("response_id", "fetched_at", F.posexplode("states_items").alias("_pos", "s"))
    flat = items.filter(F.col("s.id").isNotNull()).select(
        F.col("s.id").alias("uf_id"),
        F.col("s.sigla").alias("uf_sigla"),
        F.col("s.nome").alias("uf_name"),
        F.col("s.regiao.id").alias("region_id"),
        F.col("s.regiao.nome").alias("region_name"),
        "fetched_at", "response_id", "_pos",
    )
    latest = latest_per_key(flat, ["uf_id"], ["fetched_at", "response_id", "_pos"])
    return latest.select("uf_id", "uf_sigla", "uf_name", "region_id", "region_name")


def flatten_municipalities(responses: DataFrame, states: DataFrame) -> DataFrame:
    """One row per municipality from the latest good list holding it, with its state and region."""
    return municipalities_from_parsed(parsed_items(responses.filter(F.col("endpoint") == "municipalities")), states)


def municipalities_from_parsed(parsed: DataFrame, states: DataFrame) -> DataFrame:
    """Flattened municipalities from already parsed responses, named by the flattened states."""
    items = parsed.filter(F.col("municipality_items").isNotNull()).select("response_id", "fetched_at", "uf_id", F.posexplode("municipality_items").alias("_pos", "m"))
    flat = items.filter(F.col("m.id").isNotNull()).select(
        F.col("m.id").alias("municipio_id"), F.col("m.nome").alias("municipio_name"), "uf_id",
        "fetched_at", "response_id", "_pos",
    )
    latest = latest_per_key(flat, ["municipio_id"], ["fetched_at", "response_id", "_pos"])
    named = states.select(
        "uf_id", "uf_name", F.col("region_id").alias("uf_regiao_id"), F.col("region_name").alias("uf_regiao")
    )
    return latest.join(named, "uf_id", "left").select(
        "uf_id", "uf_name", "uf_regiao_id", "uf_regiao", "municipio_id", "municipio_name"
    )


def establishment_items(responses: DataFrame) -> DataFrame:
    """Every item of every good establishment page, with its response's order columns."""
    return establishment_items_from_parsed(parsed_items(responses.filter(F.col("endpoint") == "establishments")))


def establishment_items_from_parsed(parsed: DataFrame) -> DataFrame:
    """Establishment items from already parsed responses."""
    items = parsed.filter(F.col("establishment_items").isNotNull()).select(
        "response_id", "fetched_at", "uf_id", "municipio_id", F.posexplode("establishment_items").alias("_pos", "e")
    )
    return items.filter(F.col("e.codigo_cnes").isNotNull()).select(
        F.col("e.codigo_cnes").alias("provider_id"),
        F.col("e.nome_fantasia").alias("provider_name"),
        F.col("e.codigo_cep_estabelecimento").alias("postcode"),
        "uf_id",
        F.substring(F.col("municipio_id").cast("string"), 1, 6).alias("municipio_id"),
        F.col("e.latitude_estabelecimento_decimo_grau").alias("latitude"),
        F.col("e.longitude_estabelecimento_decimo_grau").alias("longitude"),
        "fetched_at", "response_id", "_pos",
    )


def latest_establishments(items: DataFrame) -> DataFrame:
    """One row per provider_id: the latest response, then greatest response id, then later item."""
    latest = latest_per_key(items, ["provider_id"], ["fetched_at", "response_id", "_pos"])
    return latest.select(*ESTABLISHMENT_COLUMNS)


def flatten_establishments(responses: DataFrame) -> DataFrame:
    return latest_establishments(establishment_items(responses))


def crawl_failures(responses: DataFrame) -> DataFrame:
    """Establishment requests (municipality, page) that never got an ok response."""
    parsed = parsed_items(responses.filter(F.col("endpoint") == "establishments"))
    last = F.max_by(
        F.struct("uf_id", "status_code", "fetched_at"), F.struct("fetched_at", "response_id")
    )
    per_request = parsed.groupBy("municipio_id", "page").agg(
        F.count_if(F.col("outcome") == OK).alias("_n_ok"),
        F.count_distinct("response_id").alias("attempts"),
        last.alias("_last"),
    )
    return per_request.filter(F.col("_n_ok") == 0).select(
        F.col("_last.uf_id").alias("uf_id"), "municipio_id", "page", "attempts",
        F.col("_last.status_code").alias("last_status"), F.col("_last.fetched_at").alias("last_fetched_at"),
    )


FLATTEN_STATES_SQL = """
WITH good AS (
  SELECT response_id, fetched_at, try_cast(body AS JSON) AS j FROM api_responses
  WHERE endpoint = 'states' AND status_code = 200 AND json_valid(body) AND json_type(try_cast(body AS JSON)) = 'ARRAY'
), items AS (
  SELECT response_id, fetched_at, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS pos, j FROM good
), flat AS (
  SELECT CAST(j->pos->>'id' AS INT) AS uf_id, j->pos->>'sigla' AS uf_sigla, j->pos->>'nome' AS uf_name,
         CAST(j->pos->'regiao'->>'id' AS INT) AS region_id, j->pos->'regiao'->>'nome' AS region_name,
         fetched_at, response_id, pos
  FROM items
)
SELECT uf_id, uf_sigla, uf_name, region_id, region_name FROM (
  SELECT *, row_number() OVER (PARTITION BY uf_id ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
  FROM flat WHERE uf_id IS NOT NULL) t
WHERE rn = 1
"""

FLATTEN_MUNICIPALITIES_SQL = f"""
WITH st AS ({FLATTEN_STATES_SQL}),
good AS (
  SELECT response_id, fetched_at, uf_id, try_cast(body AS JSON) AS j FROM api_responses
  WHERE endpoint = 'municipalities' AND status_code = 200 AND json_valid(body)
    AND json_type(try_cast(body AS JSON)) = 'ARRAY'
), items AS (
  SELECT response_id, fetched_at, uf_id, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS pos, j FROM good
), flat AS (
  SELECT CAST(j->pos->>'id' AS BIGINT) AS municipio_id, j->pos->>'nome' AS municipio_name, uf_id,
         fetched_at, response_id, pos
  FROM items
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY municipio_id ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
    FROM flat WHERE municipio_id IS NOT NULL) t
  WHERE rn = 1
)
SELECT l.uf_id, st.uf_name, st.region_id AS uf_regiao_id, st.region_name AS uf_regiao, l.municipio_id,
       l.municipio_name
FROM latest l LEFT JOIN st ON l.uf_id = st.uf_id
"""

FLATTEN_ESTABLISHMENTS_SQL = """
WITH good AS (
  SELECT response_id, fetched_at, uf_id, municipio_id, try_cast(body AS JSON)->'estabelecimentos' AS j
  FROM api_responses
  WHERE endpoint = 'establishments' AND status_code = 200 AND json_valid(body)
    AND json_type(try_cast(body AS JSON)->'estabelecimentos') = 'ARRAY'
), items AS (
  SELECT response_id, fetched_at, uf_id, municipio_id, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS pos, j FROM good
), flat AS (
  SELECT CAST(j->pos->>'codigo_cnes' AS BIGINT) AS provider_id, j->pos->>'nome_fantasia' AS provider_name,
         j->pos->>'codigo_cep_estabelecimento' AS postcode, uf_id,
         substr(CAST(municipio_id AS VARCHAR), 1, 6) AS municipio_id,
         CAST(j->pos->>'latitude_estabelecimento_decimo_grau' AS DOUBLE) AS latitude,
         CAST(j->pos->>'longitude_estabelecimento_decimo_grau' AS DOUBLE) AS longitude,
         fetched_at, response_id, pos
  FROM items
)
SELECT provider_id, provider_name, postcode, uf_id, municipio_id, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
  FROM flat WHERE provider_id IS NOT NULL) t
WHERE rn = 1
"""

INGEST_API_RESPONSES_SQL = """
WITH d AS (SELECT DISTINCT * FROM api_responses),
j AS (
  SELECT response_id, endpoint, status_code,
         CASE WHEN json_valid(body) THEN try_cast(body AS JSON) END AS doc
  FROM d
), shaped AS (
  SELECT response_id, endpoint, status_code,
         CASE WHEN endpoint IN ('states', 'municipalities') AND json_type(doc) = 'ARRAY' THEN json_array_length(doc)
              WHEN endpoint = 'establishments' AND json_type(doc->'estabelecimentos') = 'ARRAY'
                THEN json_array_length(doc->'estabelecimentos') END AS n
  FROM j
)
SELECT response_id, endpoint,
       CASE WHEN status_code <> 200 THEN 'http_error' WHEN n IS NULL THEN 'malformed' ELSE 'ok' END AS outcome,
       CAST(CASE WHEN status_code = 200 THEN n END AS INT) AS n_items
FROM shaped
"""

CRAWL_FAILURES_SQL = f"""
WITH c AS ({INGEST_API_RESPONSES_SQL}),
r AS (
  SELECT DISTINCT a.response_id, a.uf_id, a.municipio_id, a.page, a.status_code, a.fetched_at, c.outcome
  FROM api_responses a JOIN c ON a.response_id = c.response_id WHERE a.endpoint = 'establishments'
)
SELECT arg_max(uf_id, (fetched_at, response_id)) AS uf_id, municipio_id, page,
       count(DISTINCT response_id) AS attempts,
       arg_max(status_code, (fetched_at, response_id)) AS last_status,
       max(fetched_at) AS last_fetched_at
FROM r GROUP BY municipio_id, page
HAVING count(*) FILTER (WHERE outcome = 'ok') = 0
"""
