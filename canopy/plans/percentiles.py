"""Percentiles of loss rates for any span of years, from small yearly summaries.

For each country and year a quantile sketch of its units' loss rates is kept. Sketches merge,
so any span is answered from at most one per year, without the fact. Reported values are
observed rates; with this sketch size their rank is off by well under one percent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.config import DEFAULT_THRESHOLD
from canopy.sources.yearly import YearlyTable

SKETCH_SIZE = 2048
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def yearly_summaries(lf: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """(country, year, rows, sketch) of the finite loss rates."""
    rate = F.col("loss_rate_pct")
    usable = rate.isNotNull() & ~F.isnan(rate) & (F.abs(rate) < float("inf"))
    return lf.where((F.col("threshold") == threshold) & usable).groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.kll_sketch_agg_double(rate, F.lit(SKETCH_SIZE)).alias("sketch"))


def add_years(table: YearlyTable, lf: DataFrame, years: Sequence[int]) -> None:
    """Summarise the years that the table lacks; those it has stay as they are."""
    missing = sorted(set(years) - set(table.note.get("summarised", [])))
    if missing:
        table.update(yearly_summaries(lf.where(F.col("year").isin(missing))), missing,
                     {"summarised": sorted({*table.note.get("summarised", []), *missing})})


def any_span(summaries: DataFrame, years: Sequence[int]) -> DataFrame:
    """Row counts and percentiles of every country for every span of the years."""
    starts = F.filter(F.array(*map(F.lit, years)), lambda y: y <= F.col("year"))
    running = Window.partitionBy("country", "start_year").orderBy("year")
    spans = summaries.withColumn("start_year", F.explode(starts)).withColumns({
        "total": F.sum("rows").over(running),
        "merged": F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(running),
        "next": F.lead("year").over(running)})
    # A span that ends in a year without rows has those of the last year before it.
    ends = F.filter(F.array(*map(F.lit, years)), lambda y: (y >= F.col("year")) & (
        F.col("next").isNull() | (y < F.col("next"))))
    answers = spans.select(
        "country", "start_year", ends.alias("ends"), F.col("total").alias("rows"),
        *[F.kll_sketch_get_quantile_double("merged", F.lit(q)).alias(name)
          for name, q in QUANTILES.items()])
    return answers.select("country", "start_year", F.explode("ends").alias("end_year"), "rows",
                          *QUANTILES)
