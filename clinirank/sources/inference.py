"""Tables from CSV files that nobody declared: column types from all values, and a catalogue of what was loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinirank.sources.catalog import replace_table
from clinirank.sources.files import CSV_OPTIONS

# A number written as a number: with a needless zero, a plus sign or blanks around it, it is text (a code, say).
WHOLE = r"\A(0|-?[1-9][0-9]*)\z"
NUMBER = r"\A(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Inf(inity)?)\z"
TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"

#: Column types in order of preference, and what all non-NULL values must be.
_TYPES = [("bigint", WHOLE), ("double", NUMBER), ("timestamp", TIME)]


def _name(column: str) -> Column:
    return F.col("`" + column.replace("`", "``") + "`")


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with every column as text; empty fields, quoted or not, are NULL.

    Quoted fields may hold line breaks, so each file is read as a whole by one task; large data comes as many files.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("enforceSchema", "false").csv(path)
    return raw.select(*[F.nullif(_name(c), F.lit("")).alias(c) for c in raw.columns])


def infer_types(text: DataFrame) -> dict[str, str]:
    """The type of every column, from all its values in one pass: BIGINT, DOUBLE, TIMESTAMP, or else text.

    Values must both look like the type and convert to it, so a whole number beyond 64 bits makes its column DOUBLE and
    a thirteenth month makes it text. A column without values is text.
    """
    checks = []
    for k, column in enumerate(text.columns):
        value = _name(column)
        checks.append(F.count(value).alias(f"n{k}"))
        checks += [F.count_if(value.rlike(pattern) & value.try_cast(dtype).isNotNull()).alias(f"{dtype}{k}") for dtype, pattern in _TYPES]
    seen = text.agg(*checks).first() if checks else {}
    return {column: next((dtype for dtype, _ in _TYPES if seen[f"n{k}"] and seen[f"{dtype}{k}"] == seen[f"n{k}"]), "string")
            for k, column in enumerate(text.columns)}


def load_new_table(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Create the table at ``target`` from the CSV file or folder of part files at ``path``, whatever its columns."""
    text = read_text_csv(spark, path)
    types = infer_types(text)
    replace_table(text.select(*[_name(c).cast(types[c]).alias(c) for c in text.columns]), target)
    return spark.read.parquet(target)


def describe_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a table: its position from 1, type, NULLs and longest text, with the table's row count."""
    sizes = [F.count("*").alias("n_rows")]
    rows = []
    for k, field in enumerate(table.schema.fields):
        is_text = isinstance(field.dataType, T.StringType)
        sizes.append(F.count(_name(field.name)).alias(f"n{k}"))
        sizes.append((F.max(F.length(_name(field.name))) if is_text else F.lit(None).cast("int")).alias(f"longest{k}"))
        rows.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.lit(k + 1).alias("position"),
            F.lit("BIGINT" if isinstance(field.dataType, T.LongType) else field.dataType.simpleString().upper()).alias("data_type"), "n_rows",
            (F.col("n_rows") - F.col(f"n{k}")).alias("n_nulls"), F.col(f"longest{k}").alias("max_length")))
    return table.agg(*sizes).select(F.inline(F.array(*rows)))


def catalogue(tables: dict[str, DataFrame]) -> DataFrame:
    """The columns of all ``tables``, as ``describe_columns`` gives them."""
    return reduce(DataFrame.unionByName, [describe_columns(table, name) for name, table in tables.items()])
