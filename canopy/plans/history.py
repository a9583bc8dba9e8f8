"""Questions about a unit's own history of yearly losses: outliers, breaks, trends, what is left.

A series has at most one value a year, so each fits into one row or a short window. NULL, NaN
and infinite losses are left out of every series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.config import DEFAULT_THRESHOLD
from canopy.functions import labels
from canopy.plans.facts import UNIT, with_facts

LOSS = "tree_cover_loss_ha"
OUTLIER_LIMIT = 3.5
#: Makes the median deviation of normal values comparable to their standard deviation.
NORMAL_SHARE = 0.6745
LEAST_PART, LEAST_EXPLAINED = 3, 0.5
LEAST_TREND_YEARS = 3


def _finite(lf: DataFrame) -> DataFrame:
    value = F.col(LOSS)
    return lf.where(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))


def _median_of_sorted(values: str) -> Column:
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int"))
            + F.get(values, F.floor(n / 2).cast("int"))) / 2


def loss_outliers(lf: DataFrame, limit: float = OUTLIER_LIMIT) -> DataFrame:
    """Losses far outside the unit's own history at the threshold, such as shifted decimal points.

    The score compares the distance from the median with the median distance, so one wild
    value hides neither itself nor others. A history without any spread has no outliers.
    """
    key = [*UNIT, "threshold"]
    series = _finite(lf).groupBy(*key).agg(F.collect_list(F.struct("year", LOSS)).alias("series"))
    series = series.withColumn("sorted", F.sort_array(F.col("series")[LOSS])).withColumn(
        "median_loss", _median_of_sorted("sorted"))
    # The median is repeated beside the values, as a function over them would find it anew for each.
    pairs = F.arrays_zip(F.col("series")[LOSS].alias("loss"), F.array_repeat(
        "median_loss", F.size("series")).alias("median"))
    series = series.withColumn("apart", F.sort_array(F.transform(
        pairs, lambda p: F.abs(p["loss"] - p["median"])))).withColumn(
        "deviation", _median_of_sorted("apart")).where("deviation > 0")
    score = NORMAL_SHARE * (F.col(LOSS) - F.col("median_loss")) / F.col("deviation")
    return (series.select(*key, "median_loss", "deviation", F.inline("series"))
            .withColumn("score", score).where(F.abs("score") > limit)
            .select(*key, "year", LOSS, "median_loss", "deviation", "score"))


def trend_breaks(lf: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The year in which a unit's loss moved to a lasting new level.

    Every split into at least three earlier and three later values is tried; the one whose two
    means leave the least variation is the break, if it explains half of the variation.
    """
    whole = Window.partitionBy(*UNIT)
    earlier = whole.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    rows = _finite(lf.where(F.col("threshold") == threshold)).select(*UNIT, "year", LOSS)
    rows = rows.withColumns({
        "years": F.count(LOSS).over(whole).cast("int"), "mean": F.avg(LOSS).over(whole),
        "varied": F.min(LOSS).over(whole) < F.max(LOSS).over(whole)}).where("varied")
    # Distances from the common mean keep the sums of squares small and exact.
    rows = rows.withColumn("d", F.col(LOSS) - F.col("mean")).withColumns({
        "before": F.count("d").over(earlier), "sum": F.sum("d").over(earlier),
        "total": F.sum("d").over(whole), "squares": F.sum(F.col("d") * F.col("d")).over(whole)})
    after = F.col("years") - F.col("before")
    rest = F.col("total") - F.col("sum")
    explained = (F.col("sum") * F.col("sum") / F.col("before") + rest * rest / after) / F.col("squares")
    splits = rows.where((F.col("before") >= LEAST_PART) & (after >= LEAST_PART)).select(
        *UNIT, F.struct(
            explained.alias("explained"), (-F.col("year")).alias("recency"), "years",
            (F.col("mean") + F.col("sum") / F.col("before")).alias("mean_before"),
            (F.col("mean") + rest / after).alias("mean_after")).alias("split"))
    best = splits.groupBy(*UNIT).agg(F.max("split").alias("s"))
    return best.where(F.col("s.explained") >= LEAST_EXPLAINED).select(
        *UNIT, (-F.col("s.recency")).alias("break_year"), "s.mean_before", "s.mean_after",
        F.least(F.col("s.explained"), F.lit(1.0)).alias("explained"), "s.years")


def robust_trend(lf: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Median of the slopes between all pairs of years, for each country and each unit."""
    rows = _finite(lf.where(F.col("threshold") == threshold)).select(*UNIT, "year", LOSS)
    none = labels.null_string()
    countries = rows.groupBy("country", "year").agg(F.sum(LOSS).alias(LOSS)).select(
        F.lit("country").alias("level"), "country", none.alias("subnational1"),
        none.alias("subnational2"), "year", LOSS)
    series = countries.unionByName(rows.withColumn("level", F.lit("unit"))).groupBy(
        "level", *UNIT).agg(F.collect_list(F.struct("year", F.col(LOSS).alias("v"))).alias("s"))

    def slopes_from(a: Column) -> Column:
        later = F.filter("s", lambda b: b["year"] > a["year"])
        return F.transform(later, lambda b: (b["v"] - a["v"]) / (b["year"] - a["year"]))

    found = series.where(F.size("s") >= LEAST_TREND_YEARS).select(
        "level", *UNIT, F.sort_array(F.col("s")["v"]).alias("sorted"),
        F.sort_array(F.flatten(F.transform("s", slopes_from))).alias("slopes"))
    found = found.select("level", *UNIT, _median_of_sorted("slopes").alias("slope"),
                         _median_of_sorted("sorted").alias("median_loss"),
                         F.size("sorted").alias("years"))
    return found.select("level", *UNIT, "slope", "median_loss", labels.percent_of(
        F.col("slope"), F.col("median_loss")).alias("slope_percent"), "years")


def forest_left(lf: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per country and year: forest of 2000, what was lost of it so far, and what is left.

    A unit can't lose more than it had. Only the yearly steps of the units are added up per
    country; the running total is taken over those few sums.
    """
    span = lf.agg(F.min("year").alias("first"), F.max("year").alias("last")).where(
        "first is not null").select(F.explode(F.sequence("first", "last")).alias("year"))
    rows = lf.where((F.col("threshold") == threshold) & F.col("extent_2000_ha").isNotNull())
    so_far = Window.partitionBy(*UNIT).orderBy("year")
    lost = F.sum(F.greatest(F.coalesce(LOSS, F.lit(0.0)), F.lit(0.0))).over(so_far)
    rows = rows.select(*UNIT, "year", "extent_2000_ha",
                       F.least(lost, "extent_2000_ha").alias("lost"))
    before = F.lag("lost", 1).over(so_far)
    steps = rows.withColumns({
        "step": F.col("lost") - F.coalesce(before, F.lit(0.0)),
        "new_extent": F.when(before.isNull(), F.col("extent_2000_ha"))}).groupBy(
        "country", "year").agg(F.sum("step").alias("step"), F.sum("new_extent").alias("extent"))
    areas = steps.groupBy("country").agg(F.sum("extent").alias("extent_2000"))
    every = areas.crossJoin(F.broadcast(span)).join(steps.drop("extent"), ["country", "year"], "left")
    total = F.coalesce(F.sum("step").over(Window.partitionBy("country").orderBy("year")), F.lit(0.0))
    left = every.withColumn("lost", F.least(total, "extent_2000")).withColumn(
        "forest_left", F.col("extent_2000") - F.col("lost"))
    return left.select("country", "year", "extent_2000", "lost", "forest_left", labels.percent_of(
        F.col("forest_left"), F.col("extent_2000")).alias("left_percent"))


_SERIES = """
series AS (SELECT * FROM lf WHERE isfinite(tree_cover_loss_ha))
"""
LOSS_OUTLIERS_SQL = with_facts("WITH " + _SERIES + """,
m AS (SELECT *, median(tree_cover_loss_ha) OVER w AS median_loss FROM series
      WINDOW w AS (PARTITION BY country, subnational1, subnational2, threshold)),
d AS (SELECT *, median(abs(tree_cover_loss_ha - median_loss)) OVER w AS deviation FROM m
      WINDOW w AS (PARTITION BY country, subnational1, subnational2, threshold))
SELECT country, subnational1, subnational2, threshold, year, tree_cover_loss_ha, median_loss,
       deviation, 0.6745 * (tree_cover_loss_ha - median_loss) / deviation AS score
FROM d WHERE deviation > 0 AND abs(0.6745 * (tree_cover_loss_ha - median_loss) / deviation) > 3.5
""")
TREND_BREAKS_SQL = with_facts("WITH " + _SERIES + """,
parts AS (
  SELECT country, subnational1, subnational2, year AS break_year,
         avg(tree_cover_loss_ha) OVER a AS mean_before, avg(tree_cover_loss_ha) OVER b AS mean_after,
         var_pop(tree_cover_loss_ha) OVER a * count(*) OVER a
           + var_pop(tree_cover_loss_ha) OVER b * count(*) OVER b AS within,
         var_pop(tree_cover_loss_ha) OVER u * count(*) OVER u AS whole,
         count(*) OVER a AS n_before, count(*) OVER b AS n_after,
         CAST(count(*) OVER u AS INTEGER) AS years,
         min(tree_cover_loss_ha) OVER u < max(tree_cover_loss_ha) OVER u AS varied
  FROM series WHERE threshold = 30
  WINDOW u AS (PARTITION BY country, subnational1, subnational2),
    a AS (PARTITION BY country, subnational1, subnational2 ORDER BY year
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    b AS (PARTITION BY country, subnational1, subnational2 ORDER BY year
          ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT country, subnational1, subnational2, break_year, mean_before, mean_after,
       1 - within / whole AS explained, years
FROM parts WHERE varied AND n_before >= 3 AND n_after >= 3
QUALIFY row_number() OVER (PARTITION BY country, subnational1, subnational2
                           ORDER BY round(within / whole, 12), break_year) = 1
  AND 1 - within / whole >= 0.5
""")
ROBUST_TREND_SQL = with_facts("WITH " + _SERIES + """,
points AS (
  SELECT 'unit' AS level, country, subnational1, subnational2, year, tree_cover_loss_ha AS v
  FROM series WHERE threshold = 30
  UNION ALL SELECT 'country', country, NULL, NULL, year, sum(tree_cover_loss_ha)
  FROM series WHERE threshold = 30 GROUP BY country, year),
slopes AS (
  SELECT a.level, a.country, a.subnational1, a.subnational2,
         median((b.v - a.v) / (b.year - a.year)) AS slope
  FROM points a JOIN points b ON a.level = b.level AND a.country = b.country AND a.year < b.year
    AND a.subnational1 IS NOT DISTINCT FROM b.subnational1
    AND a.subnational2 IS NOT DISTINCT FROM b.subnational2 GROUP BY ALL),
middle AS (SELECT level, country, subnational1, subnational2, median(v) AS median_loss,
                  CAST(count(*) AS INTEGER) AS years FROM points GROUP BY ALL HAVING count(*) >= 3)
SELECT m.level, m.country, m.subnational1, m.subnational2, slope, median_loss,
       CASE WHEN median_loss > 0 THEN 100 * slope / median_loss END AS slope_percent, years
FROM middle m JOIN slopes s ON s.level = m.level AND s.country = m.country
  AND s.subnational1 IS NOT DISTINCT FROM m.subnational1
  AND s.subnational2 IS NOT DISTINCT FROM m.subnational2
""")
FOREST_LEFT_SQL = with_facts("""WITH units AS (
  SELECT country, subnational1, subnational2, any_value(extent_2000_ha) AS extent FROM lf
  WHERE threshold = 30 AND extent_2000_ha IS NOT NULL GROUP BY ALL),
years AS (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM lf),
gone AS (
  SELECT u.*, CAST(y.year AS INTEGER) AS year, least(extent, coalesce(sum(greatest(
    l.tree_cover_loss_ha, 0)) OVER (PARTITION BY u.country, u.subnational1, u.subnational2
    ORDER BY y.year), 0)) AS lost
  FROM units u CROSS JOIN years y LEFT JOIN lf l ON l.country = u.country AND l.threshold = 30
    AND l.subnational1 = u.subnational1 AND l.subnational2 = u.subnational2 AND l.year = y.year)
SELECT country, year, sum(extent) AS extent_2000, sum(lost) AS lost,
       sum(extent) - sum(lost) AS forest_left,
       CASE WHEN sum(extent) > 0 THEN 100 * (sum(extent) - sum(lost)) / sum(extent) END
         AS left_percent
FROM gone GROUP BY country, year
""")
