"""The registry's full history: what each establishment's entry said, and from when until when."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.operators.changes import change_points
from clinirank.operators.ranking import latest_per_key
from clinirank.plans.registry import REGISTRY_COLUMNS, VERSION_ORDER

#: What an entry says, apart from its code and update time.
_CONTENT = [c for c in REGISTRY_COLUMNS if c not in ("co_cnes", "dt_atualizacao")]


def one_row_per_update(rows: DataFrame) -> DataFrame:
    """Of rows with the same code and update time, the one that also wins as the latest version; applying it again changes nothing."""
    return latest_per_key(rows.select(*REGISTRY_COLUMNS), ["co_cnes", "dt_atualizacao"], VERSION_ORDER[1:])


def registry_versions(updates: DataFrame) -> DataFrame:
    """One row per version of each code, numbered from 1, with the time it held and the columns that changed.

    ``updates`` comes from ``one_row_per_update``. An update that changes nothing starts no version. ``valid_to`` is NULL
    for the version that still holds.
    """
    points = change_points(updates, "co_cnes", ["dt_atualizacao"], _CONTENT)
    differs = [F.when(F.col("before").isNotNull() & ~F.col(f"before.{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in _CONTENT]
    return points.select("co_cnes", F.col("number").cast("int").alias("version"), *_CONTENT, F.col("dt_atualizacao").alias("valid_from"),
                         F.col("next.dt_atualizacao").alias("valid_to"), F.array_compact(F.array(*differs)).alias("changed"))


def registry_as_of(updates: DataFrame, moment: datetime) -> DataFrame:
    """What the registry said at ``moment``: each code's latest update up to then; later codes are absent."""
    return latest_per_key(updates.filter(F.col("dt_atualizacao") <= F.lit(moment)), ["co_cnes"], VERSION_ORDER).select(*REGISTRY_COLUMNS)


# Reference SQL (DuckDB).
REGISTRY_HISTORY_SQL = f"""
WITH d AS (
  SELECT * FROM (SELECT DISTINCT * FROM registry_raw)
  QUALIFY row_number() OVER (PARTITION BY co_cnes, dt_atualizacao ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in VERSION_ORDER[1:])}) = 1),
b AS (
  SELECT *, row_number() OVER w AS place, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in _CONTENT)}
  FROM d WINDOW w AS (PARTITION BY co_cnes ORDER BY dt_atualizacao)),
c AS (
  SELECT *, list_filter([{", ".join(f"CASE WHEN place > 1 AND {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in _CONTENT)}],
                        lambda x: x IS NOT NULL) AS changed FROM b)
SELECT co_cnes, row_number() OVER w AS version, {", ".join(_CONTENT)}, dt_atualizacao AS valid_from,
       lead(dt_atualizacao) OVER w AS valid_to, changed
FROM c WHERE place = 1 OR len(changed) > 0 WINDOW w AS (PARTITION BY co_cnes ORDER BY dt_atualizacao)
"""
