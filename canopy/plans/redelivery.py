"""Bringing the written loss fact up to a re-issued sheet by redoing changed units only.

With the fact a digest of each unit's delivered rows is kept. When a sheet arrives again,
the digests tell which units changed, appeared or vanished; only their rows are resolved and
unpivoted anew, and only the years in which a row of theirs differs are written. The result
equals a full build of the new sheet. Rows of conflicting keys are kept beside the fact.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.operators.sieve import PASSES, mark_passing
from canopy.plans.facts import (LOSS_COLUMNS, LOSS_KEY, LOSS_VALUES, UNIT, WideRows, finish_loss,
                                loss_rows)
from canopy.session import checkpoint_root
from canopy.sources.tables import new_build_id
from canopy.sources.yearly import YearlyTable

REPORT = "rows_before", "rows_after", "changed_rows"


def unit_digests(rows: DataFrame) -> DataFrame:
    """(unit, digest): equal for the same rows in any order, with repeats counted."""
    columns = sorted(rows.columns)
    return rows.groupBy(*UNIT).agg(F.concat_ws(
        ":", F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")),
        F.bit_xor(F.xxhash64(F.lit(1), *columns))).alias("digest"))


def _same(left: list[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(prefix + c)) for c in left])


def _renamed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def _of_units(df: DataFrame, units: DataFrame, how: str) -> DataFrame:
    return df.join(_renamed(units, "__"), _same(UNIT, "__"), how)


def changed_units(before: DataFrame, after: DataFrame) -> DataFrame:
    """The units whose digests differ or that only one side has."""
    both = after.join(_renamed(before, "__"), _same(UNIT, "__"), "full_outer")
    return both.where(~F.col("digest").eqNullSafe(F.col("__digest"))).select(
        *[F.when(F.col("digest").isNull(), F.col("__" + c)).otherwise(F.col(c)).alias(c)
          for c in UNIT])


def _differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per unit and year: rows and loss on both sides, and how many keys differ."""
    old = _renamed(before.withColumn("there", F.lit(True)), "__")
    both = after.withColumn("there", F.lit(True)).join(old, _same(LOSS_KEY, "__"), "full_outer")
    alike = F.col("there") & F.col("__there") & _same(LOSS_COLUMNS, "__")
    key = [F.when(F.col("there"), F.col(c)).otherwise(F.col("__" + c)).alias(c)
           for c in [*UNIT, "year"]]
    return both.groupBy(*key).agg(
        F.count("__there").alias("rows_before"), F.count("there").alias("rows_after"),
        F.count(F.when(~F.coalesce(alike, F.lit(False)), 1)).alias("changed_rows"),
        F.sum("__tree_cover_loss_ha").alias("loss_before"),
        F.sum("tree_cover_loss_ha").alias("loss_after"))


def _conflicts(rows: WideRows) -> DataFrame:
    return rows.conflicting().select(*LOSS_KEY, *LOSS_VALUES).distinct()


def _keep(table: YearlyTable, frames: dict[str, DataFrame]) -> dict[str, str]:
    """Write frames beside the years of the table; the note will name their folders."""
    version = new_build_id()
    paths = {name: f"{table.root}/_{name}/{version}" for name in frames}
    for name, frame in frames.items():
        frame.write.parquet(paths[name])
    return paths


def quarantine(table: YearlyTable) -> DataFrame:
    """The rows that the fact leaves out because rows of the same key differ."""
    return table.spark.read.parquet(table.note["quarantine"])


def bring_up_to(table: YearlyTable, sheet: DataFrame, aliases: DataFrame) -> DataFrame:
    """Make the written fact equal to a full build of ``sheet``; list the units that changed.

    One row per unit whose fact rows differ from before: rows_before, rows_after,
    changed_rows, loss_before and loss_after. A sheet that was delivered already, in whatever
    row order, writes nothing.
    """
    spark = table.spark
    checkpoint_root(spark)
    rows = loss_rows(sheet, aliases)
    digests = unit_digests(rows.rows)
    if not table.exists():
        fact = finish_loss(rows.resolved(for_writing=True))
        note = _keep(table, {"digests": digests, "quarantine": _conflicts(rows)})
        table.update(fact, None, note, as_dealt=True)
        differing = _differences(table.read().limit(0), table.read())
    else:
        known = spark.read.parquet(table.note["digests"])
        changed = changed_units(known, digests).checkpoint()
        redone = replace(rows, rows=_of_units(rows.rows, changed, "left_semi"))
        fact = finish_loss(redone.resolved(for_writing=True))
        # Only rows that may belong to a changed unit are moved; the others stay where they lie.
        stored = mark_passing(table.read(), changed, UNIT, changed.count())
        near = stored.where(PASSES).drop(PASSES)
        differing = _differences(_of_units(near, changed, "left_semi"), fact).checkpoint()
        if not changed.isEmpty():
            years = [r.year for r in differing.where("changed_rows > 0").select("year").distinct()
                     .collect()]
            note = _keep(table, {"digests": digests, "quarantine": _of_units(
                quarantine(table), changed, "left_anti").unionByName(_conflicts(redone))})
            of_years = F.col("year").isin(years)
            kept = stored.where(of_years & ~F.col(PASSES)).drop(PASSES).unionByName(
                _of_units(near.where(of_years), changed, "left_anti").hint(
                    "rebalance", F.col("year")))
            table.update(kept.unionByName(fact.where(of_years)) if years else None, years, note,
                         as_dealt=True)
    return differing.groupBy(*UNIT).agg(
        *[F.sum(c).alias(c) for c in (*REPORT, "loss_before", "loss_after")]).where(
        "changed_rows > 0")
