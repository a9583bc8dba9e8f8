"""Figures by administrative area: every level at once, one flat table, small and fast losers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.config import DEFAULT_THRESHOLD
from canopy.functions import labels
from canopy.plans.facts import UNIT, mark_members, with_facts
from canopy.plans.profiles import country_panel

LEVELS = ("world", "country", "province", "unit")
SMALL_PART = 0.25
#: Units that one task of the unit panel folds, counted once for each fact that has them.
UNITS_PER_TASK = 8_000


def admin_drilldown(lf: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Yearly loss of the world, countries, provinces and units, with the share of the level above.

    Each level is summed from the one below, so only the units' rows are read in full.
    """
    rows = lf.where(F.col("threshold") == threshold).select(
        *UNIT, "year", F.lit(1).cast("long").alias("units"),
        F.col("tree_cover_loss_ha").alias("loss"), F.col("extent_2000_ha").alias("extent_2000"))
    found = []
    for depth in (3, 2, 1, 0):
        if depth < 3:
            rows = rows.groupBy(*UNIT[:depth], "year").agg(
                *[F.sum(c).alias(c) for c in ("units", "loss", "extent_2000")])
        share = labels.null_double()
        if depth:
            above = F.sum("loss").over(Window.partitionBy(*UNIT[:depth - 1], "year"))
            share = labels.percent_of(F.col("loss"), above)
        found.append(rows.select(
            F.lit(LEVELS[depth]).alias("level"), *UNIT[:depth],
            *[labels.null_string().alias(c) for c in UNIT[depth:]],
            "year", "units", "loss", "extent_2000", share.alias("share_percent")))
    return reduce(DataFrame.unionByName, found)


def small_high_rate(lf: DataFrame, year: int | None, threshold: int = DEFAULT_THRESHOLD,
                    part: float = SMALL_PART) -> DataFrame:
    """Countries among the smallest and also among the fastest losers of one year.

    ``part`` is the share of the countries that counts as smallest and as fastest; equal
    values are treated alike.
    """
    rows = country_panel(lf.where((F.col("year") == year) & (F.col("threshold") == threshold)))
    rows = rows.where("loss_rate_pct is not null").select(
        "country", F.col("area_ha").alias("area"), "loss_rate_pct", F.lit(1).alias("all"))
    every = Window.partitionBy("all")
    limit = part * F.count(F.lit(1)).over(every)
    smaller = F.rank().over(every.orderBy("area")) - 1
    faster = F.rank().over(every.orderBy(F.desc("loss_rate_pct"))) - 1
    return (rows.withColumns({"small": smaller < limit, "fast": faster < limit})
            .where("small and fast").select("country", "area", "loss_rate_pct"))


def unit_panel(lf: DataFrame, pf: DataFrame, cf: DataFrame, members: DataFrame,
               threshold: int = DEFAULT_THRESHOLD, units: int | None = None) -> DataFrame:
    """The three facts side by side, one row per unit and year that any of them has.

    The facts are stacked and folded instead of joined, so their rows move once, dealt by
    unit, which also serves the history columns. ``units`` is about how many units the facts
    have together; it keeps the tasks small however many there are. Their bytes would not do:
    the rows of a unit compress so well that few bytes need much memory.
    """
    at = F.col("threshold") == threshold
    values = {"loss": "tree_cover_loss_ha", "extent_2000": "extent_2000_ha"}, {
        "primary_loss": "primary_forest_loss_ha"}, {
        "emissions": "carbon_emissions_mg_co2e", "net_flux": "carbon_net_flux_annual_avg"}
    flags = "in_loss", "in_primary", "in_carbon"
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        fact.select(*UNIT, "year", *[F.col(old).alias(new) for new, old in columns.items()],
                    F.lit(True).alias(flag))
        for fact, columns, flag in zip((lf.where(at), pf, cf.where(at)), values, flags)])
    measures = [name for columns in values for name in columns]
    dealt = (stacked.repartition(*UNIT) if units is None
             else stacked.repartition(units // UNITS_PER_TASK + 1, *UNIT))
    rows = dealt.groupBy(*UNIT, "year").agg(
        *[F.max(c).alias(c) for c in measures],
        *[F.coalesce(F.max(flag), F.lit(False)).alias(flag) for flag in flags])
    history = Window.partitionBy(*UNIT).orderBy("year")
    rows = rows.withColumns({
        "previous_loss": F.when(F.lag("year").over(history) == F.col("year") - 1,
                                F.lag("loss").over(history)),
        "loss_to_date": F.sum("loss").over(history)})
    return mark_members(rows, members).select(
        *UNIT, "year", *measures, *flags, "is_tropical", "previous_loss", "loss_to_date")


ADMIN_DRILLDOWN_SQL = with_facts("""WITH sums AS (
  SELECT CASE grouping(country, subnational1, subnational2) WHEN 7 THEN 'world' WHEN 3 THEN 'country'
           WHEN 1 THEN 'province' ELSE 'unit' END AS level,
         country, subnational1, subnational2, year, count(*) AS units,
         sum(tree_cover_loss_ha) AS loss, sum(extent_2000_ha) AS extent_2000
  FROM lf WHERE threshold = 30
  GROUP BY GROUPING SETS ((year), (year, country), (year, country, subnational1),
                          (year, country, subnational1, subnational2)))
SELECT s.*, CASE WHEN a.loss > 0 THEN 100 * s.loss / a.loss END AS share_percent
FROM sums s LEFT JOIN sums a ON a.year = s.year AND (
  (s.level = 'country' AND a.level = 'world')
  OR (s.level = 'province' AND a.level = 'country' AND a.country = s.country)
  OR (s.level = 'unit' AND a.level = 'province' AND a.country = s.country
      AND a.subnational1 = s.subnational1))
""")
SMALL_HIGH_RATE_SQL = with_facts("""WITH p AS (
  SELECT country, sum(area_ha) AS area,
         100 * sum(tree_cover_loss_ha) / sum(extent_2000_ha) AS loss_rate_pct
  FROM lf WHERE threshold = 30 AND year = (SELECT latest_year FROM latest)
  GROUP BY country HAVING sum(extent_2000_ha) > 0 AND sum(tree_cover_loss_ha) IS NOT NULL)
SELECT * FROM p
WHERE (SELECT count(*) FROM p q WHERE q.area < p.area) < 0.25 * (SELECT count(*) FROM p)
  AND (SELECT count(*) FROM p q WHERE q.loss_rate_pct > p.loss_rate_pct)
      < 0.25 * (SELECT count(*) FROM p)
""")
UNIT_PANEL_SQL = with_facts("""WITH l AS (SELECT * FROM lf WHERE threshold = 30),
c AS (SELECT * FROM cf WHERE threshold = 30),
keys AS (SELECT country, subnational1, subnational2, year FROM l
         UNION SELECT country, subnational1, subnational2, year FROM pf
         UNION SELECT country, subnational1, subnational2, year FROM c)
SELECT k.*, l.tree_cover_loss_ha AS loss, l.extent_2000_ha AS extent_2000,
       p.primary_forest_loss_ha AS primary_loss, c.carbon_emissions_mg_co2e AS emissions,
       c.carbon_net_flux_annual_avg AS net_flux, l.country IS NOT NULL AS in_loss,
       p.country IS NOT NULL AS in_primary, c.country IS NOT NULL AS in_carbon,
       k.country IN (SELECT country FROM member_list) AS is_tropical,
       b.tree_cover_loss_ha AS previous_loss,
       sum(l.tree_cover_loss_ha) OVER (PARTITION BY k.country, k.subnational1, k.subnational2
                                       ORDER BY k.year) AS loss_to_date
FROM keys k LEFT JOIN l USING (country, subnational1, subnational2, year)
LEFT JOIN pf p USING (country, subnational1, subnational2, year)
LEFT JOIN c USING (country, subnational1, subnational2, year)
LEFT JOIN l b ON b.country = k.country AND b.subnational1 = k.subnational1
  AND b.subnational2 = k.subnational2 AND b.year = k.year - 1
""")
