"""Min-max scaling of a column against its own range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minmax_scale(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out = (col − min) / (max − min)`` over the non-NULL values of ``col``.

    NULL stays NULL, and a constant column scales to 0. The bounds are one
    scalar subquery (a single row), so no row moves for the scaling itself;
    its aggregation reuses the exchanges of the main plan.
    """
    bounds = df.agg(F.struct(F.min(col).alias("lo"), F.max(col).alias("hi")).alias("b")).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    scaled = F.when(F.col(col).isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
        (F.col(col) - lo) / (hi - lo)
    )
    return df.select(*[F.col(c) for c in df.columns], scaled.cast("double").alias(out))
