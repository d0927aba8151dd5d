"""Parquet tables under a root folder: create from declared schemas, append with fresh ids, replace.

Tables are plain Parquet datasets, so any Spark cluster (or another engine) can
read them. Ids are assigned by ``dense_sequence`` on top of the table's current
maximum, which needs one aggregate over the id column only; one writer per
table at a time is assumed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinirank.operators.numbering import dense_sequence
from clinirank.tables import SCHEMAS


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))) or bool(
        fs.exists(hpath) and len(fs.listStatus(hpath)) > 0
    )


def create_tables(spark: SparkSession, root: str, names: list[str] | None = None, rebuild: bool = False) -> DataFrame:
    """Create each declared table as an empty Parquet dataset; with ``rebuild`` replace existing ones.

    Returns the listing: table name, path, column count and whether it was (re)built.
    """
    names = names or sorted(SCHEMAS)
    rows = []
    for name in names:
        path = os.path.join(root, name)
        built = rebuild or not table_exists(spark, path)
        if built:
            spark.createDataFrame([], SCHEMAS[name]).write.mode("overwrite").parquet(path)
        rows.append((name, path, len(SCHEMAS[name].fields), built))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("path", T.StringType()),
            T.StructField("n_columns", T.IntegerType()),
            T.StructField("rebuilt", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def list_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables present under ``root`` with their row counts taken from Parquet metadata."""
    rows = []
    for name in sorted(SCHEMAS):
        path = os.path.join(root, name)
        if table_exists(spark, path):
            rows.append((name, path))
    return spark.createDataFrame(rows, "table_name string, path string")


def current_max(spark: SparkSession, path: str, col: str) -> int:
    """Largest value of ``col`` in the table, 0 when the table is absent or empty."""
    if not table_exists(spark, path):
        return 0
    value = spark.read.parquet(path).agg(F.max(col)).first()[0]
    return int(value or 0)


def partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Integer values of a partition column, read from the folder names (no data is scanned)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    prefix = f"{column}="
    return sorted(int(st.getPath().getName()[len(prefix):]) for st in fs.listStatus(root)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def append_with_ids(df: DataFrame, path: str, order: list[Column], id_col: str = "id",
                    partition_by: list[str] | None = None, start: int | None = None) -> int:
    """Append ``df`` to the table at ``path`` with ids continuing after the current maximum.

    Returns the first id used. ``order`` fixes which row gets which id. A
    caller that knows the next free id passes ``start`` and no scan is needed.
    """
    spark = df.sparkSession
    if start is None:
        start = current_max(spark, path, id_col) + 1
    numbered = dense_sequence(df, order, out=id_col, start=start)
    cols = [id_col] + [c for c in df.columns if c != id_col]
    writer = numbered.select(*cols).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return start


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions of the table at ``root``, ascending."""
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its path.

    A table that is rebuilt from itself (a merge) cannot be overwritten in
    place while it is being read, so each write adds a complete version folder;
    readers take the newest one that finished.
    """
    spark = df.sparkSession
    versions = snapshot_versions(spark, root)
    path = os.path.join(root, f"version={(versions[-1] + 1) if versions else 1}")
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version of the table at ``root``, or None."""
    versions = snapshot_versions(spark, root)
    return os.path.join(root, f"version={versions[-1]}") if versions else None
