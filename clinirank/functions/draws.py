"""Keyed random draws that repeat whatever the partitioning.

``rand(seed)`` depends on partition layout, so a re-run on another cluster size,
or a recomputed partition after a lost executor, would draw differently. These
draws hash ``(seed, tag, key...)`` instead: the same row always gets the same
value, and a different ``tag`` gives an independent draw.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 1 << 52


def keyed_uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """Uniform draw on (0, 1) from the 52 low bits of ``xxhash64(seed, tag, keys)``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)
    return (F.pmod(h, F.lit(_MANTISSA)).cast("double") + F.lit(0.5)) / F.lit(float(_MANTISSA))


def keyed_normal(seed: int, tag: str, *keys: Column | str) -> Column:
    """Standard normal draw by the Box–Muller transform of two keyed uniforms."""
    u1 = keyed_uniform(seed, f"{tag}/r", *keys)
    u2 = keyed_uniform(seed, f"{tag}/t", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def keyed_int(seed: int, tag: str, low: int, high: int, *keys: Column | str) -> Column:
    """Uniform integer on ``low..high`` inclusive."""
    span = high - low + 1
    return (F.floor(keyed_uniform(seed, tag, *keys) * F.lit(span)) + F.lit(low)).cast("int")
