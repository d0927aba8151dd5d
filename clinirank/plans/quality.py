"""Constraint checks for the provider tables: primary keys, NOT NULL columns and foreign keys.

Parquet enforces none of these, so they run as a data-quality job. Each rule is
one aggregate or anti-join, and all violations come out as rows of a single
report with the table, rule, column, offending value (as text) and row count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.tables import PRIMARY_KEYS

# NOT NULL columns checked per table.
NOT_NULL_RULES: dict[str, list[str]] = {
    "health_provider": ["provider_name", "zip_code", "uf"],
    "certification": ["certification_id", "certification_type", "certification_name", "certification_denormalized_name",
                      "certification_description"],
    "health_provider_services": ["service_id", "service_name", "service_cost", "specialty_name"],
}

# (child table, column, parent table, parent key) foreign keys.
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("provider_specialties", "provider_id", "health_provider", "provider_id"),
    ("provider_certification", "provider_id", "health_provider", "provider_id"),
    ("health_provider_services", "provider_id", "health_provider", "provider_id"),
    ("service_evaluation", "provider_id", "health_provider", "provider_id"),
    ("provider_specialties", "specialty_id", "specialties", "specialty_id"),
    ("provider_certification", "certification_id", "certification", "certification_id"),
]

REPORT_COLUMNS = ["table_name", "rule", "column_name", "bad_value", "n_rows"]


def _report(df: DataFrame, table: str, rule: str, column: str, value, n) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
        value.cast("string").alias("bad_value"), n.cast("long").alias("n_rows"),
    )


def primary_key_violations(tables: dict[str, DataFrame]) -> list[DataFrame]:
    out = []
    for table, key in PRIMARY_KEYS.items():
        if table not in tables:
            continue
        dup = tables[table].groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        out.append(_report(dup, table, "primary_key", key, F.col(key), F.col("_n")))
    return out


def not_null_violations(tables: dict[str, DataFrame]) -> list[DataFrame]:
    out = []
    for table, cols in NOT_NULL_RULES.items():
        if table not in tables:
            continue
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
        long = counts.selectExpr(f"stack({len(cols)}, {stacked}) AS (_col, _n)").filter(F.col("_n") > 0)
        out.append(long.select(
            F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"), F.col("_col").alias("column_name"),
            F.lit(None).cast("string").alias("bad_value"), F.col("_n").cast("long").alias("n_rows"),
        ))
    return out


def foreign_key_violations(tables: dict[str, DataFrame]) -> list[DataFrame]:
    out = []
    for child, col, parent, key in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        refs = tables[child].filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        parents = tables[parent].select(F.col(key).alias(col)).filter(F.col(col).isNotNull()).distinct()
        missing = refs.join(parents, col, "left_anti")
        out.append(_report(missing, child, "foreign_key", col, F.col(col), F.col("_n")))
    return out


def validate_provider_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """All primary-key, not-null and foreign-key violations as one report."""
    parts = primary_key_violations(tables) + not_null_violations(tables) + foreign_key_violations(tables)
    return reduce(DataFrame.unionByName, parts).select(*REPORT_COLUMNS)


def _pk_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'primary_key' AS rule, '{key}' AS column_name, "
            f"CAST({key} AS VARCHAR) AS bad_value, count(*) AS n_rows FROM {table} GROUP BY {key} HAVING count(*) > 1")


def _nn_sql(table: str, col: str) -> str:
    return (f"SELECT '{table}', 'not_null', '{col}', CAST(NULL AS VARCHAR), count(*) FROM {table} "
            f"WHERE {col} IS NULL HAVING count(*) > 0")


def _fk_sql(child: str, col: str, parent: str, key: str) -> str:
    return (f"SELECT '{child}', 'foreign_key', '{col}', CAST({col} AS VARCHAR), count(*) FROM {child} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) "
            f"GROUP BY {col}")


_CHECKED_TABLES = ["health_provider", "specialties", "certification", "provider_specialties", "provider_certification",
                   "health_provider_services", "service_evaluation"]

VALIDATE_PROVIDER_TABLES_SQL = "\nUNION ALL\n".join(
    [_pk_sql(t, PRIMARY_KEYS[t]) for t in _CHECKED_TABLES]
    + [_nn_sql(t, c) for t, cols in NOT_NULL_RULES.items() for c in cols]
    + [_fk_sql(*fk) for fk in FOREIGN_KEYS]
)
