"""Duplicate handling on natural keys.

Three policies are offered:

* ``resolve_key_conflicts``: identical rows count once; a key that occurs with
  differing values is left out entirely.  One grouped aggregate (per column
  smallest value, largest value and non-NULL count) does both in a single
  shuffle; the partial aggregate before the shuffle folds repeated copies on
  the map side, so a key holding a large share of all rows does not land in
  one task as raw rows.
* ``resolve_columns``: the same for wide rows, column by column, before they are
  unpivoted, so that only wide rows are shuffled;
* ``keep_one_per_key``: one whole input row per key, chosen repeatably (the
  smallest row by a total order over all columns), also as a partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _agreement(values: Sequence[str]) -> tuple[list[Column], Column]:
    """Aggregates per value column and the condition that all rows agree.

    Rows of a key are identical exactly when every column is constant over
    them: either NULL in all rows, or non-NULL in all rows with min = max.
    Plain min/max/count keep the aggregate hash-based with fixed-width
    buffers (a min over a struct would force a sort-based aggregate).
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    agree = []
    for i, v in enumerate(values):
        aggs += [F.min(v).alias(f"__lo{i}"), F.max(v).alias(f"__hi{i}"),
                 F.count(v).alias(f"__n{i}")]
        lo, hi, n = F.col(f"__lo{i}"), F.col(f"__hi{i}"), F.col(f"__n{i}")
        agree.append((n == 0) | ((n == F.col("__rows")) & (lo == hi)))
    return aggs, reduce(lambda a, b: a & b, agree)


def resolve_key_conflicts(rows: DataFrame, key: Sequence[str],
                          values: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (resolved rows, keys with conflicting values).

    The resolved frame has one row per key whose rows all agree, with the
    columns ``key + values``.  The conflict frame lists the offending keys.
    One shuffle by key; the partial aggregate folds repeated copies before it.
    """
    aggs, agree = _agreement(values)
    grouped = rows.groupBy(*key).agg(*aggs).withColumn("__agree", agree)
    resolved = grouped.filter(F.col("__agree")).select(
        *key, *[F.col(f"__lo{i}").alias(v) for i, v in enumerate(values)])
    conflicts = grouped.filter(~F.col("__agree")).select(*key)
    return resolved, conflicts


def resolve_columns(wide: DataFrame, key: Sequence[str], shared: Sequence[str],
                    cells: dict[int, str]) -> DataFrame:
    """One row per key of wide rows: ``key``, ``shared``, ``agreed`` and ``differing``.

    ``cells`` maps labels to columns. ``agreed`` is an array of (label, value) of the columns in
    which all rows of the key have the same cell, given that they also have the same ``shared``
    values; ``differing`` lists the other labels.
    """
    def constant(column: str) -> Column:
        n = F.col(f"{column}__n")
        return (n == 0) | ((n == F.col("__rows"))
                           & (F.col(f"{column}__lo") == F.col(f"{column}__hi")))

    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in [*shared, *cells.values()]:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"),
                 F.count(c).alias(f"{c}__n")]
    same = reduce(lambda a, b: a & b, map(constant, shared), F.lit(True))
    marked = F.array(*[F.struct(F.lit(label).alias("label"), F.col(f"{c}__lo").alias("value"),
                                constant(c).alias("agree")) for label, c in cells.items()])
    return (wide.groupBy(*key).agg(*aggs)
            .select(*key, *[F.col(f"{c}__lo").alias(c) for c in shared], same.alias("__same"),
                    marked.alias("__cells"))
            .select(*key, *shared,
                    F.filter("__cells", lambda c: F.col("__same") & c["agree"]).alias("agreed"),
                    F.filter("__cells", lambda c: ~(F.col("__same") & c["agree"]))["label"]
                    .alias("differing")))


def rows_of_keys(rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Distinct rows of ``rows`` whose key is in ``keys`` (NULL-safe match)."""
    renamed = keys.select(*[F.col(k).alias("__k_" + k) for k in key])
    cond = reduce(lambda a, b: a & b,
                  [rows[k].eqNullSafe(renamed["__k_" + k]) for k in key])
    return rows.join(renamed, cond, "left_semi").distinct()


def keep_one_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One whole row per key (NULL equal to NULL), the same row on every run.

    The kept row is the smallest by the order of all non-key columns, taken as
    one struct so that every column comes from the same input row.
    """
    others = [c for c in df.columns if c not in key]
    if not others:
        return df.select(*key).distinct()
    picked = df.groupBy(*key).agg(F.min(F.struct(*others)).alias("__row"))
    return picked.select(*key, *[F.col("__row")[c].alias(c) for c in others]).select(*df.columns)
