"""Where the state of a key changes over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400


def change_points(df: DataFrame, key: str, order: Sequence[str], state: Sequence[str]) -> DataFrame:
    """The rows at which ``state`` differs from the key's row before, first rows included.

    Added are ``number`` (from 1 within the key), ``before`` (the state of the row before, NULL for the first) and
    ``next`` (the ``order`` and ``state`` columns of the key's next such row, NULL for the last). ``order`` starts with a
    timestamp and must tell a key's rows apart; NULL comes first, and equals NULL in states, as NaN equals NaN.

    Rows are compared within each day of a key, and days are linked by one row each, so a key that holds a large share
    of all rows is spread over as many tasks as it has days.
    """
    day = F.coalesce(F.floor(F.unix_seconds(order[0]) / _DAY), F.lit(-(2**62)))
    rows = df.withColumn("_day", day).withColumn("_at", F.struct(*order)).withColumn("_state", F.struct(*state))
    within = Window.partitionBy(key, "_day").orderBy("_at")
    days = Window.partitionBy(key).orderBy("_day")
    carried = rows.groupBy(key, "_day").agg(F.max_by("_state", "_at").alias("_last")).select(key, "_day", F.lag("_last").over(days).alias("_carried"))
    seen = rows.withColumn("_before", F.lag("_state").over(within)).join(carried, [key, "_day"])
    seen = seen.withColumn("before", F.coalesce("_before", "_carried")).drop("_before", "_carried")
    changed = seen.filter(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("_state")))
    changed = changed.withColumn("_row", F.struct(*dict.fromkeys([*order, *state])))
    totals = changed.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_n"), F.min_by("_row", "_at").alias("_first")).select(
        key, "_day", F.sum("_n").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"), F.lead("_first").over(days).alias("_following"))
    placed = changed.withColumn("_place", F.row_number().over(within)).withColumn("_next", F.lead("_row").over(within)).join(totals, [key, "_day"])
    return placed.select(*df.columns, (F.coalesce("_earlier", F.lit(0)) + F.col("_place")).alias("number"), "before",
                         F.coalesce("_next", "_following").alias("next"))
