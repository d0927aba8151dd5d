"""Declared schemas of the provider tables and readers for a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers apply the declared schema by name, so files with extra columns or a
different column order still load correctly and column pruning reaches the scan.
Timestamps stored without a time zone read as UTC timestamps (sessions run in UTC).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, D, B, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "registry_raw": _schema(
        ("co_cnes", L), ("no_fantasia", S), ("co_cep", S), ("nu_longitude", D), ("nu_latitude", D),
        ("co_estado_gestor", I), ("co_municipio_gestor", L), ("tp_unidade", I), ("dt_atualizacao", TS),
    ),
    "api_responses": _schema(
        ("response_id", L), ("endpoint", S), ("uf_id", I), ("municipio_id", L), ("page", I),
        ("status_code", I), ("body", S), ("fetched_at", TS),
    ),
    "health_provider": _schema(
        ("provider_id", L), ("provider_name", S), ("zip_code", S), ("latitude", D), ("longitude", D),
        ("uf", I), ("online_service", B), ("weekend_service", B), ("provider_created_at", TS),
    ),
    "specialties": _schema(("specialty_id", L), ("specialty_name", S), ("specialty_denormalized_name", S)),
    "accommodation": _schema(("accommodation_id", L), ("accommodation_name", S), ("accommodation_denormalized_name", S)),
    "certification": _schema(
        ("certification_id", L), ("certification_type", S), ("certification_name", S),
        ("certification_denormalized_name", S), ("certification_description", S),
    ),
    "price_params": _schema(("specialty_slug", S), ("mu", D), ("sigma", D)),
    "provider_specialties": _schema(("id", L), ("specialty_id", L), ("provider_id", L)),
    "provider_certification": _schema(("id", L), ("certification_id", L), ("provider_id", L)),
    "provider_accommodation": _schema(("id", L), ("accommodation_id", L), ("provider_id", L)),
    "health_provider_services": _schema(
        ("id", L), ("provider_id", L), ("service_id", S), ("service_name", S), ("service_cost", D), ("specialty_name", S),
    ),
    "service_evaluation": _schema(
        ("id", L), ("provider_id", L), ("score_quality", I), ("score_facilites", I), ("score_attendance", I),
        ("evaluated_at", TS),
    ),
    "task_events": _schema(
        ("task_id", L), ("provider_id", L), ("title", S), ("severity", I), ("urgency", I), ("trend", I),
        ("status", S), ("event_at", TS), ("loaded_at", TS),
    ),
    "provider_score": _schema(
        ("id", L), ("provider_id", L), ("service_comp", D), ("cost_comp", D), ("rating_comp", D), ("score", D),
        ("inserted_at", TS),
    ),
}

# Primary key (first column), NOT NULL columns and foreign keys of the provider tables.
PRIMARY_KEYS: dict[str, str] = {
    "health_provider": "provider_id",
    "specialties": "specialty_id",
    "certification": "certification_id",
    "accommodation": "accommodation_id",
    "provider_specialties": "id",
    "provider_certification": "id",
    "provider_accommodation": "id",
    "health_provider_services": "id",
    "service_evaluation": "id",
    "provider_score": "id",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema.

    Parquet binds the declared columns by name (a missing column reads as
    NULL, extra columns are skipped), and no file footer has to be read to
    infer a schema while the plan is built.
    """
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
