"""Snapping of threshold values to the allowed set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def snap_to_allowed(value: Column, allowed: Sequence[int]) -> Column:
    """Nearest allowed value; on a tie the lower one; NULL stays NULL.

    Uses higher-order functions over a literal array, so it stays inside
    generated code: the minimum of (distance, candidate) structs picks the
    closest candidate and, among equal distances, the smaller one.
    """
    candidates = F.array(*[F.lit(int(a)) for a in sorted(allowed)])
    best = F.array_min(F.transform(
        candidates,
        lambda c: F.struct(F.abs(c - value).alias("distance"), c.alias("candidate"))))
    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(best["candidate"])
