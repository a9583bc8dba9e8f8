"""Keeping the written country panel current while corrections arrive batch by batch.

Every batch changes single cells of the loss fact; the panel only needs to know by how much
each country, year and threshold moved. The movements of all waiting batches are found in
one pass over the corrections and one over the loss fact. Then the batches are applied one
after another, each as one update of the years it touches, which also records the batch. A
stop at any point leaves the panel after a whole number of batches, and the next run goes on
from there.

Losses are summed as decimals (12 places), so that adding and taking away leaves exactly the
sum that a new build has. NaN and infinite losses count as missing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions import labels
from canopy.operators.sieve import PASSES, mark_passing
from canopy.plans.facts import LOSS_KEY, with_facts
from canopy.plans.profiles import country_panel
from canopy.plans.revisions import CLEAN_REVISIONS
from canopy.session import checkpoint_root
from canopy.sources.yearly import YearlyTable

GROUP = ["country", "year", "threshold"]
EXACT = "decimal(38,12)"
LOSS = "tree_cover_loss_ha"
LOG_SCHEMA = ("batch string, changed_cells bigint, panel_rows bigint, changed_years bigint, "
              "total_loss double")


def _exact(value: Column) -> Column:
    return value.try_cast(EXACT)


def write_panel(table: YearlyTable, lf: DataFrame) -> None:
    """Write the panel of a loss fact without corrections, with the exact sums beside it."""
    exact = _exact(F.col(LOSS))
    panel = country_panel(lf, exact_loss=F.sum(exact).cast(EXACT), cells=F.count(exact))
    table.update(panel, None, {"log": []})


def movements(lf: DataFrame, revisions: DataFrame, applied: list[str]) -> DataFrame:
    """How each batch moves each country, year and threshold, batches in order of their names.

    ``applied`` batches count as one that came before all others. Per cell and batch only the
    best revision matters, so a cell corrected very often costs one row per batch.
    """
    best = F.struct("delivered_at", "revision_id", F.col(LOSS).alias("value"))
    turn = F.when(F.col("batch").isin(applied), F.lit("")).otherwise(F.concat(F.lit("b"), "batch"))
    per_batch = revisions.groupBy(*LOSS_KEY, turn.alias("turn")).agg(
        F.max(best).alias("best")).checkpoint()
    cells = mark_passing(lf.select(*LOSS_KEY, F.col(LOSS).alias("delivered")), per_batch, LOSS_KEY,
                         per_batch.count())
    known = cells.where(PASSES).drop(PASSES).join(per_batch, LOSS_KEY)
    order = Window.partitionBy(*LOSS_KEY).orderBy("turn")
    now = F.max("best").over(order.rowsBetween(Window.unboundedPreceding, 0))
    before = F.max("best").over(order.rowsBetween(Window.unboundedPreceding, -1))
    steps = known.withColumns({"now": now["value"], "was": F.when(before.isNull(), F.col(
        "delivered")).otherwise(before["value"])}).where(
        (F.col("turn") != "") & ~F.col("now").eqNullSafe(F.col("was")))
    new, old = _exact(F.col("now")), _exact(F.col("was"))
    zero = F.lit(0).cast(EXACT)
    return steps.groupBy(F.substring("turn", 2, 1 << 30).alias("batch"), *GROUP).agg(
        F.sum(F.coalesce(new, zero) - F.coalesce(old, zero)).cast(EXACT).alias("moved"),
        F.sum(new.isNotNull().cast("int") - old.isNotNull().cast("int")).alias("more"),
        F.count(F.lit(1)).alias("changed_cells"))


def _moved(panel: DataFrame, steps: DataFrame) -> DataFrame:
    """Panel rows after the movements of one batch, with rate and flag of the new sums."""
    columns, zero = panel.columns, F.lit(0).cast(EXACT)
    both = panel.join(steps.select(*GROUP, "moved", "more"), GROUP, "left")
    both = both.withColumns({
        "exact_loss": (F.coalesce("exact_loss", zero) + F.coalesce("moved", zero)).cast(EXACT),
        "cells": F.col("cells") + F.coalesce("more", F.lit(0))})
    loss = F.when(F.col("moved").isNull(), F.col(LOSS)).when(
        F.col("cells") > 0, F.col("exact_loss").cast("double"))
    return both.withColumn(LOSS, loss).withColumns({
        "loss_rate_pct": labels.percent_of(F.col(LOSS), F.col("extent_2000_ha")),
        "data_quality_flag": labels.quality_flag(F.col(LOSS))}).select(*columns)


def refresh(table: YearlyTable, lf: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply every batch of cleaned revisions that the panel lacks; one log row per batch.

    ``lf`` is the loss fact without corrections. The log holds the cells whose value changed,
    the panel rows and years they belong to, and the loss of the whole panel after the batch.
    """
    spark = table.spark
    checkpoint_root(spark)
    if not table.exists():
        write_panel(table, lf)
    log = table.note["log"]
    applied = [entry[0] for entry in log]
    waiting = sorted({r.batch for r in revisions.select("batch").distinct().collect()}
                     - set(applied))
    if waiting:
        steps = movements(lf, revisions, applied).checkpoint()
        found = {r.batch: r for r in steps.groupBy("batch").agg(
            F.sum("changed_cells").alias("cells"), F.count(F.lit(1)).alias("rows"),
            F.collect_set("year").alias("years"), F.sum("moved").alias("moved"),
            F.sum("more").alias("more")).collect()}
        start = table.read().agg(F.sum("exact_loss"), F.sum("cells")).first()
        total, cells = start[0] or Decimal(0), start[1] or 0
        for batch in waiting:
            entry, years, panel = [batch, 0, 0, 0], [], None
            if batch in found:
                step = found[batch]
                years, total, cells = sorted(step.years), total + step.moved, cells + step.more
                entry = [batch, step.cells, step.rows, len(years)]
                panel = _moved(table.read().where(F.col("year").isin(years)),
                               steps.where(F.col("batch") == batch))
            log = [*log, [*entry, float(total) if cells else None]]
            table.update(panel, years, {"log": log})
    return spark.createDataFrame([tuple(entry) for entry in log], LOG_SCHEMA)


REFRESH_PANEL_SQL = with_facts("WITH " + CLEAN_REVISIONS + """,
batches AS (SELECT DISTINCT batch FROM revs),
state AS (
  SELECT b.batch, l.country, l.year, l.threshold,
         CASE WHEN r.best IS NULL THEN l.tree_cover_loss_ha ELSE r.best.v END AS loss,
         l.tree_cover_loss_ha AS original, l.subnational1, l.subnational2
  FROM lf l CROSS JOIN batches b LEFT JOIN (
    SELECT b2.batch AS upto, country, subnational1, subnational2, year, threshold,
           arg_max({'v': tree_cover_loss_ha}, (delivered_at, revision_id)) AS best
    FROM revs JOIN batches b2 ON revs.batch <= b2.batch GROUP BY ALL) r
  ON r.upto = b.batch AND r.country = l.country AND r.subnational1 = l.subnational1
     AND r.subnational2 = l.subnational2 AND r.year = l.year AND r.threshold = l.threshold),
steps AS (
  SELECT s.*, lag(batch) OVER w IS NULL AS first, lag(loss) OVER w AS previous FROM state s
  WINDOW w AS (PARTITION BY country, subnational1, subnational2, year, threshold ORDER BY batch)),
changed AS (
  SELECT *, loss IS DISTINCT FROM (CASE WHEN first THEN original ELSE previous END) AS differs
  FROM steps)
SELECT batch, count(*) FILTER (WHERE differs) AS changed_cells,
       count(DISTINCT (country, year, threshold)) FILTER (WHERE differs) AS panel_rows,
       count(DISTINCT year) FILTER (WHERE differs) AS changed_years, sum(loss) AS total_loss
FROM changed GROUP BY batch""")
