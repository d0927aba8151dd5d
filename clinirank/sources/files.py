"""CSV and JSON readers and writers.

CSV files are read by header and cast by name to a declared schema: a CSV
schema binds by position, and files that list longitude before latitude would
otherwise swap them silently. Writers produce headed, quoted CSV (NULL as an
empty field, doubles at full precision) and JSON Lines split by a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}

# Timestamps are written with microseconds, the precision Spark keeps.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# A quoted empty field is read as this marker and turned back into '', so that
# it stays apart from an unquoted empty field, which means NULL.
_EMPTY = "\u0001empty\u0001"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",",
             encoding: str = "UTF-8", null_values: tuple[str, ...] = (), multi_line: bool = False) -> DataFrame:
    """Read headed CSV files; with ``schema``, columns are matched by header name and cast.

    Columns of the schema missing from the files come back NULL; extra columns
    are dropped. ``null_values`` lists extra text tokens that mean NULL.
    ``multi_line`` reads quoted fields holding line breaks, at the price of
    reading each file in a single task.
    """
    df = (
        spark.read.options(**CSV_OPTIONS).option("sep", sep).option("encoding", encoding)
        .option("multiLine", str(multi_line).lower()).option("nullValue", "").option("emptyValue", _EMPTY).csv(path)
    )
    if schema is None:
        return df.select(*[F.when(F.col(f"`{c}`") == _EMPTY, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c)
                           for c in df.columns])
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType.simpleString()).alias(f.name))
            continue
        c = F.col(f"`{src}`")
        c = F.when(c == _EMPTY, F.lit("")).otherwise(c)
        if null_values:
            c = F.when(F.trim(c).isin(*null_values), F.lit(None)).otherwise(c)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(F.trim(c).isin("1", "true", "True", "TRUE"), F.lit(True)).when(
                F.trim(c).isin("0", "false", "False", "FALSE"), F.lit(False)
            )
        cols.append(c.try_cast(f.dataType.simpleString()).alias(f.name) if not isinstance(f.dataType, T.StringType) else c.alias(f.name))
    return df.select(*cols)


# Registry extract columns used by the provider table, as named in the delivered file.
REGISTRY_CSV_COLUMNS = ["CO_CNES", "NO_FANTASIA", "CO_CEP", "NU_LONGITUDE", "NU_LATITUDE", "CO_ESTADO_GESTOR",
                        "CO_MUNICIPIO_GESTOR", "TP_UNIDADE", "DT_ATUALIZACAO"]


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``;``-separated, Latin-1 registry extract into the ``registry_raw`` schema."""
    from clinirank.tables import SCHEMAS

    schema = SCHEMAS["registry_raw"]
    raw = (
        spark.read.options(**CSV_OPTIONS).option("sep", ";").option("encoding", "ISO-8859-1")
        .option("nullValue", "").option("emptyValue", _EMPTY).csv(path)
    )
    upper = {c.upper(): c for c in raw.columns}
    cols = []
    for f in schema.fields:
        src = upper.get(f.name.upper())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType.simpleString()).alias(f.name))
            continue
        c = F.col(f"`{src}`")
        c = F.when(c == _EMPTY, F.lit("")).otherwise(c)
        cols.append((c if isinstance(f.dataType, T.StringType) else c.try_cast(f.dataType.simpleString())).alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed comma-separated files, replacing any earlier export in ``path``."""
    (
        df.write.mode("overwrite").options(**CSV_OPTIONS).option("nullValue", "").option("emptyValue", '""')
        .option("timestampFormat", TIMESTAMP_FORMAT).csv(path)
    )


def write_json_by(df: DataFrame, path: str, column: str) -> None:
    """Write JSON Lines with one folder per value of ``column``, replacing any earlier export.

    Rows are not shuffled by ``column`` first: a state holding a third of all
    rows would then be written by a single task.
    """
    df.write.mode("overwrite").partitionBy(column).option("encoding", "UTF-8").json(path)
