"""Top-k selections with list positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int | None,
          position: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order`` (all rows when n is None), numbered 1..n.

    ``orderBy().limit(n)`` plans as TakeOrderedAndProject: each task keeps its
    own n best rows and only those reach the final merge.  Positions are then
    numbered over at most n rows, so the un-partitioned window is bounded.
    Without n the ordering must already be small (callers only pass frames
    with one row per country or per year).
    """
    limited = df.orderBy(*order)
    if n is not None:
        limited = limited.limit(int(n))
    numbered = limited.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str) -> DataFrame:
    """Rows numbered 1..n within each group by ``order``.

    ``row_number() <= n`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so a group with very many rows sends at most n rows per map
    task to the final window.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
              .filter(F.col(rank_name) <= int(n)))


def check_n(n: int, upper: int | None = None) -> int:
    n = int(n)
    if n < 1 or (upper is not None and n > upper):
        raise ValueError(f"n must be between 1 and {upper}" if upper else "n must be positive")
    return n
