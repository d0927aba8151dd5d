"""Load a folder of headed CSV files into tables, by file name.

``3_health_provider.csv`` loads into ``health_provider``: a leading number and
underscore and the extension are stripped, then an alias map applies (for
example ``accommodation_table`` → ``accommodation``). Columns bind by header
name and are cast to the declared types, so a file listing longitude before
latitude still loads correctly. A source ``id`` column is dropped: tables keyed
by ``id`` get fresh ids after their current maximum, and a dimension's ``id``
becomes its own key, so that the bridges that reference it stay valid.

A file of any other name becomes a new table with the types that its values show.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinirank.sources.catalog import append_with_ids
from clinirank.sources.files import CSV_OPTIONS, read_csv
from clinirank.sources.inference import load_new_table
from clinirank.tables import PRIMARY_KEYS, SCHEMAS

DEFAULT_ALIASES = {"accommodation_table": "accommodation"}

_PREFIX = re.compile(r"^\d+_")


def table_for_file(file_name: str, aliases: dict[str, str] | None = None) -> str:
    """Table name implied by a file name: ``7_provider_certification.csv`` → ``provider_certification``."""
    stem = file_name[:-4] if file_name.lower().endswith(".csv") else file_name
    stem = _PREFIX.sub("", stem)
    return {**DEFAULT_ALIASES, **(aliases or {})}.get(stem, stem)


def list_csv_inputs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the CSV files (or folders of part files) in ``folder``, in name order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(n for n in names if n.lower().endswith(".csv"))


def load_file(spark: SparkSession, path: str, table: str, root: str) -> int:
    """Append one CSV input to its declared table under ``root``; returns the rows loaded.

    Quoted fields may hold line breaks, so each file is read by one task; large data comes as many files.
    """
    schema = SCHEMAS[table]
    key = PRIMARY_KEYS.get(table)
    header = {c.lower() for c in spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path).columns}
    if key and key != "id" and key not in header and "id" in header:
        # A dimension file numbers its rows in ``id``: that number is the dimension key.
        renamed = T.StructType([T.StructField("id", f.dataType) if f.name == key else f for f in schema.fields])
        df = read_csv(spark, path, renamed, multi_line=True).withColumnRenamed("id", key)
    else:
        df = read_csv(spark, path, schema, multi_line=True)
    target = os.path.join(root, table)
    if key == "id":
        body = df.drop("id")
        append_with_ids(body, target, [F.col(c).asc_nulls_last() for c in body.columns])
    else:
        df.write.mode("append").parquet(target)
    return df.count()


def load_directory(spark: SparkSession, folder: str, root: str, aliases: dict[str, str] | None = None) -> DataFrame:
    """Load every CSV input of ``folder`` into its table under ``root``; returns (file_name, table_name, n_rows).

    Declared tables grow by the file's rows; tables that are not declared are created anew from their file.
    """
    rows = []
    for name in list_csv_inputs(spark, folder):
        table, path = table_for_file(name, aliases), os.path.join(folder, name)
        rows.append((name, table, load_file(spark, path, table, root) if table in SCHEMAS else load_new_table(spark, path, os.path.join(root, table)).count()))
    return spark.createDataFrame(rows, "file_name string, table_name string, n_rows long")


def load_new_tables(spark: SparkSession, folder: str, root: str) -> dict[str, DataFrame]:
    """Create one table under ``root`` for every CSV input of ``folder``, named after the file, without any declaration."""
    names = {table_for_file(name): name for name in list_csv_inputs(spark, folder)}
    return {table: load_new_table(spark, os.path.join(folder, name), os.path.join(root, table)) for table, name in names.items()}
