"""Parameterised questions over the facts: lookups, trends, comparisons, rankings,
shares, intensities and global aggregates.

Conventions shared by all tools:

* the default year is the largest year of the loss fact; it stays inside the
  plan as a one-row aggregate joined by broadcast (no driver round trip);
* the default threshold is 30;
* a country value is the sum over the country's units, NULL when all values
  are NULL;
* ordered lists put NULL values last (first for ascending "bottom" lists) and
  break ties by country in code-point order; positions count 1, 2, ...;
* top-k lists plan as TakeOrderedAndProject, so only k rows per task move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy import config
from canopy.functions import labels
from canopy.plans.facts import (CARBON_KEY, LOSS_KEY, PRIMARY_KEY, latest_year,
                                member_lookup)
from canopy.operators.topk import check_n, top_n, top_n_per_group

T30 = config.DEFAULT_THRESHOLD
LOSS = "tree_cover_loss_ha"
PRIMARY = "primary_forest_loss_ha"
EMISSIONS = "carbon_emissions_mg_co2e"
REMOVALS = "carbon_removals_annual_avg"


# ----------------------------------------------------------------- year helpers

def _latest(lf: DataFrame) -> DataFrame:
    """The one-row latest-year frame, broadcast (its size is one row by construction)."""
    return F.broadcast(latest_year(lf))


def at_year(df: DataFrame, lf: DataFrame, year: int | None = None) -> DataFrame:
    """Rows of ``df`` at ``year``, or at the loss fact's latest year when None."""
    if year is not None:
        return df.filter(F.col("year") == int(year))
    latest = _latest(lf)
    return df.join(latest, df["year"] == latest["latest_year"], "left_semi")


def in_years(df: DataFrame, lf: DataFrame, start: int | None, end: int | None) -> DataFrame:
    """Rows with start <= year <= end; end None means the loss fact's latest year."""
    if start is not None:
        df = df.filter(F.col("year") >= int(start))
    if end is not None:
        return df.filter(F.col("year") <= int(end))
    latest = _latest(lf)
    return df.join(latest, F.col("year") <= latest["latest_year"], "left_semi")


def chosen_year(lf: DataFrame, year: int | None) -> DataFrame:
    """One-row frame ``year``: the given year or the latest loss-fact year."""
    if year is not None:
        return lf.sparkSession.range(1).select(F.lit(int(year)).alias("year"))
    return latest_year(lf).select(F.col("latest_year").cast("int").alias("year"))


def _country_list(countries: Sequence[str], low: int = 2, high: int = 10) -> list[str]:
    unique = list(dict.fromkeys(countries))
    if not low <= len(unique) <= high:
        raise ValueError(f"between {low} and {high} countries are needed, got {len(unique)}")
    return unique


def _check_carbon_threshold(threshold: int) -> int:
    if int(threshold) not in config.CARBON_THRESHOLDS:
        raise ValueError(f"threshold must be one of {config.CARBON_THRESHOLDS}")
    return int(threshold)


def _desc(col: str) -> list[Column]:
    return [F.col(col).desc_nulls_last(), F.col("country").asc()]


# --------------------------------------------------------------------- lookups

def lookup_point(lf: DataFrame, country: str, year: int | None = None, threshold: int = T30,
                 include_extent: bool = False) -> DataFrame:
    """Loss of one country in one year at one threshold, summed over its units."""
    rows = at_year(lf.filter((F.col("country") == country) & (F.col("threshold") == threshold)),
                   lf, year)
    agg = rows.groupBy("country", "year", "threshold").agg(
        F.sum(LOSS).alias(LOSS), F.sum("extent_2000_ha").alias("extent_2000_ha"),
        F.count(F.lit(1)).alias("units"))
    extent = F.col("extent_2000_ha") if include_extent else labels.null_double()
    return agg.select("country", "year", "threshold", LOSS, extent.alias("extent_2000_ha"),
                      labels.percent_of(F.col(LOSS), extent).alias("loss_rate_pct"), "units")


def lookup_sub(pf: DataFrame, members: DataFrame, lf: DataFrame, country: str,
               year: int | None = None) -> DataFrame:
    """Primary-forest loss of one country in one year, or why there is none (one row)."""
    base = chosen_year(lf, year).select(F.lit(country).alias("country"), "year")
    rows = pf.filter(F.col("country") == country).join(F.broadcast(base.select("year")), "year",
                                                       "left_semi")
    agg = rows.groupBy("country", "year").agg(F.sum(PRIMARY).alias(PRIMARY),
                                              F.count(F.lit(1)).alias("__rows"))
    lookup = member_lookup(members)
    joined = (base.join(agg, ["country", "year"], "left")
              .join(lookup, F.col("country") == lookup["__member"], "left"))
    member = F.col("__member").isNotNull()
    found = F.col("__rows").isNotNull()
    return joined.select(
        "country", "year", F.lit(config.PRIMARY_THRESHOLD).cast("int").alias("threshold"),
        F.col(PRIMARY), member.alias("is_tropical"),
        F.when(found, labels.loss_status(F.col(PRIMARY))).alias("loss_status"),
        F.when(found, labels.null_string()).when(~member, "not_member")
         .otherwise("no_data_for_year").alias("reason"))


def lookup_flow(cf: DataFrame, lf: DataFrame, country: str, year: int | None = None,
                threshold: int = T30) -> DataFrame:
    """Carbon emissions, removals and net flux of one country, year and threshold."""
    threshold = _check_carbon_threshold(threshold)
    rows = at_year(cf.filter((F.col("country") == country) & (F.col("threshold") == threshold)),
                   lf, year)
    cols = [EMISSIONS, "carbon_emissions_annual_avg", REMOVALS, "carbon_net_flux_annual_avg"]
    agg = rows.groupBy("country", "year", "threshold").agg(
        *[F.sum(c).alias(c) for c in cols], F.count(F.lit(1)).alias("units"))
    return agg.select("country", "year", "threshold", *cols,
                      labels.flux_status(F.col("carbon_net_flux_annual_avg"))
                      .alias("carbon_flux_status"), "units")


# ---------------------------------------------------------------------- trends

def trend_value(lf: DataFrame, pf: DataFrame, cf: DataFrame, country: str | None = None,
                start: int = 2001, end: int | None = None, threshold: int = T30) -> DataFrame:
    """(metric, year, value): yearly totals of loss, primary, emissions and removals."""
    def scope(df: DataFrame) -> DataFrame:
        if country is not None:
            df = df.filter(F.col("country") == country)
        return in_years(df, lf, start, end)

    loss = (scope(lf.filter(F.col("threshold") == threshold)).groupBy("year")
            .agg(F.sum(LOSS).alias("value")).select(F.lit("loss").alias("metric"), "year", "value"))
    primary = (scope(pf).groupBy("year").agg(F.sum(PRIMARY).alias("value"))
               .select(F.lit("primary").alias("metric"), "year", "value"))
    carbon = (scope(cf.filter(F.col("threshold") == threshold)).groupBy("year")
              .agg(F.sum(EMISSIONS).alias("e"), F.sum(REMOVALS).alias("r")))
    carbon = carbon.select("year", F.inline(F.array(
        F.struct(F.lit("carbon_emissions").alias("metric"), F.col("e").alias("value")),
        F.struct(F.lit("carbon_removals").alias("metric"), F.col("r").alias("value")))))
    return loss.unionByName(primary).unionByName(carbon.select("metric", "year", "value"))


def trend_change(trend: DataFrame) -> DataFrame:
    """First versus last year of each metric: absolute and percent change."""
    agg = trend.groupBy("metric").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("value", "year").alias("first_value"),
        F.max_by("value", "year").alias("last_value"))
    change = F.col("last_value") - F.col("first_value")
    first = F.col("first_value")
    pct = (F.when(change.isNull(), labels.null_double())
           .when(first > 0, change * 100.0 / first).otherwise(F.lit(0.0)))
    return agg.select("metric", "first_year", "last_year", "first_value", "last_value",
                      change.alias("change"), pct.alias("change_percent"))


def trend_yoy(trend: DataFrame) -> DataFrame:
    """Each trend row with the previous row's value of the same metric and the change."""
    w = Window.partitionBy("metric").orderBy("year")
    lagged = trend.withColumn("prev_value", F.lag("value", 1).over(w))
    change = F.col("value") - F.col("prev_value")
    return lagged.select("metric", "year", "value", "prev_value", change.alias("change"),
                         labels.percent_of(change, F.col("prev_value")).alias("change_percent"))


def trend_moving_avg(lf: DataFrame, threshold: int = T30, width: int = 3) -> DataFrame:
    """Moving average over each country's row and its width-1 preceding rows by year."""
    annual = (lf.filter(F.col("threshold") == threshold).groupBy("country", "year")
              .agg(F.sum(LOSS).alias("annual_loss")))
    w = Window.partitionBy("country").orderBy("year").rowsBetween(-(width - 1), 0)
    return annual.select("country", "year", "annual_loss",
                         F.avg("annual_loss").over(w).alias("moving_avg"),
                         F.count(F.lit(1)).over(w).cast("int").alias("window_rows"))


# ------------------------------------------------------------------ comparisons

def _metric_rows(metric: str, lf: DataFrame, pf: DataFrame, cf: DataFrame,
                 threshold: int) -> tuple[DataFrame, str]:
    if metric == "loss":
        return lf.filter(F.col("threshold") == threshold), LOSS
    if metric == "primary":
        return pf, PRIMARY
    if metric == "carbon":
        return cf.filter(F.col("threshold") == threshold), EMISSIONS
    raise ValueError(f"unknown metric {metric!r}")


def compare_entities(lf: DataFrame, pf: DataFrame, cf: DataFrame, countries: Sequence[str],
                     metric: str = "loss", year: int | None = None,
                     threshold: int = T30) -> DataFrame:
    """Listed countries on one metric in one year, highest first, with positions."""
    names = _country_list(countries)
    rows, column = _metric_rows(metric, lf, pf, cf, threshold)
    rows = at_year(rows.filter(F.col("country").isin(names)), lf, year)
    values = rows.groupBy("country").agg(F.sum(column).alias("value"))
    return top_n(values, _desc("value"), None).select("position", "country", "value")


def compare_ratio(compared: DataFrame) -> DataFrame:
    """Highest against lowest non-NULL value of a comparison (at most one row)."""
    vals = compared.filter(F.col("value").isNotNull())
    agg = vals.agg(
        F.count(F.lit(1)).alias("__n"),
        F.min_by(F.struct("country", "value"),
                 F.struct((-F.col("value")).alias("v"), F.col("country"))).alias("hi"),
        F.min_by(F.struct("country", "value"),
                 F.struct(F.col("value").alias("v"), F.col("country"))).alias("lo"))
    hv, lv = F.col("hi.value"), F.col("lo.value")
    return agg.filter(F.col("__n") > 0).select(
        F.col("hi.country").alias("highest_country"), hv.alias("highest_value"),
        F.col("lo.country").alias("lowest_country"), lv.alias("lowest_value"),
        F.when(lv > 0, hv / lv).otherwise(F.lit(0.0)).alias("ratio"))


def compare_all(lf: DataFrame, pf: DataFrame, cf: DataFrame, countries: Sequence[str],
                year: int | None = None, threshold: int = T30,
                of_year: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """Listed countries found in any fact, three rows each: loss, primary, carbon.

    ``of_year`` may hold the three facts with the rows of ``year`` only, if those are cheaper.
    """
    names = _country_list(countries)

    def listed(df: DataFrame) -> DataFrame:
        return df.filter(F.col("country").isin(names))

    found = (listed(lf).select("country").unionByName(listed(pf).select("country"))
             .unionByName(listed(cf).select("country")).distinct())
    metric_names = F.array(F.lit("loss"), F.lit("primary"), F.lit("carbon"))
    grid = found.select("country", F.explode(metric_names).alias("metric"))
    values = None
    for metric in ("loss", "primary", "carbon"):
        rows, column = _metric_rows(metric, *(of_year or (lf, pf, cf)), threshold)
        part = (at_year(listed(rows), lf, year).groupBy("country")
                .agg(F.sum(column).alias("value"))
                .select("country", F.lit(metric).alias("metric"), "value"))
        values = part if values is None else values.unionByName(part)
    return grid.join(values, ["country", "metric"], "left").select("country", "metric", "value")


def compare_range(lf: DataFrame, countries: Sequence[str], start: int = 2001,
                  end: int | None = None, threshold: int = T30) -> DataFrame:
    """Listed countries on loss summed over a year range, with positions."""
    names = _country_list(countries)
    rows = in_years(lf.filter(F.col("country").isin(names) & (F.col("threshold") == threshold)),
                    lf, start, end)
    agg = rows.groupBy("country").agg(
        F.sum(LOSS).alias("total"),
        F.countDistinct(F.when(F.col(LOSS).isNotNull(), F.col("year"))).alias("years"))
    return top_n(agg, _desc("total"), None).select("position", "country", "total", "years")


def compare_tiers(lf: DataFrame, country: str, year: int | None = None,
                  thresholds: Sequence[int] = (0, 30, 50, 75)) -> DataFrame:
    """One country's loss at several thresholds, with the spread between them."""
    rows = at_year(lf.filter((F.col("country") == country)
                             & F.col("threshold").isin([int(t) for t in thresholds])), lf, year)
    sums = rows.groupBy("threshold").agg(F.sum(LOSS).alias(LOSS))
    whole = Window.partitionBy()
    hi, lo = F.max(LOSS).over(whole), F.min(LOSS).over(whole)
    spread = hi - lo
    return sums.select("threshold", LOSS, spread.alias("spread"),
                       labels.percent_of(spread, hi).alias("spread_percent"))


def tier_spread_all(lf: DataFrame, thresholds: Sequence[int] = (0, 30, 50, 75)) -> DataFrame:
    """Per country and year: spread of loss across the given thresholds."""
    sums = (lf.filter(F.col("threshold").isin([int(t) for t in thresholds]))
            .groupBy("country", "year", "threshold").agg(F.sum(LOSS).alias("s"))
            .filter(F.col("s").isNotNull()))
    agg = sums.groupBy("country", "year").agg(F.max("s").alias("max_loss"),
                                              F.min("s").alias("min_loss"),
                                              F.count(F.lit(1)).cast("int").alias("tiers"))
    spread = F.col("max_loss") - F.col("min_loss")
    return agg.select("country", "year", "max_loss", "min_loss", spread.alias("spread"),
                      labels.percent_of(spread, F.col("max_loss")).alias("spread_percent"),
                      "tiers")


# --------------------------------------------------------------------- rankings

def _ranked(values: DataFrame, n: int, ascending: bool = False) -> DataFrame:
    order = ([F.col("value").asc_nulls_first(), F.col("country").asc()] if ascending
             else _desc("value"))
    return top_n(values, order, check_n(n, config.MAX_RANK_N)).select("position", "country",
                                                                      "value")


def _country_sums(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy("country").agg(F.sum(column).alias("value"))


def rank_value(lf: DataFrame, year: int | None = None, threshold: int = T30, n: int = 10,
               ascending: bool = False) -> DataFrame:
    """Top (or, ascending, bottom) countries by loss in one year at one threshold."""
    rows = at_year(lf.filter(F.col("threshold") == threshold), lf, year)
    return _ranked(_country_sums(rows, LOSS), n, ascending)


def tropical_countries(pf: DataFrame) -> DataFrame:
    """Countries with at least one primary-fact row flagged as a member."""
    return pf.filter(F.col("is_tropical")).select("country").distinct()


def rank_value_members(lf: DataFrame, pf: DataFrame, year: int | None = None,
                       threshold: int = T30, n: int = 10) -> DataFrame:
    rows = at_year(lf.filter(F.col("threshold") == threshold), lf, year)
    rows = rows.join(tropical_countries(pf), "country", "left_semi")
    return _ranked(_country_sums(rows, LOSS), n)


def rank_sub(pf: DataFrame, lf: DataFrame, year: int | None = None, n: int = 10,
             members_only: bool = False) -> DataFrame:
    rows = at_year(pf, lf, year)
    if members_only:
        rows = rows.join(tropical_countries(pf), "country", "left_semi")
    return _ranked(_country_sums(rows, PRIMARY), n)


def rank_flow(cf: DataFrame, lf: DataFrame, year: int | None = None, threshold: int = T30,
              n: int = 10) -> DataFrame:
    threshold = _check_carbon_threshold(threshold)
    rows = at_year(cf.filter(F.col("threshold") == threshold), lf, year)
    return _ranked(_country_sums(rows, EMISSIONS), n)


def intensity_pairs(lf: DataFrame, cf: DataFrame) -> DataFrame:
    """Per country, year and threshold: emissions and loss over CF-LF unit pairs."""
    pairs = cf.select(*CARBON_KEY, EMISSIONS).join(lf.select(*LOSS_KEY, LOSS), CARBON_KEY, "inner")
    agg = pairs.groupBy("country", "year", "threshold").agg(
        F.sum(EMISSIONS).alias("emissions"), F.sum(LOSS).alias("loss"))
    return agg.withColumn("co2e_per_ha", labels.round2(
        labels.ratio_nonzero(F.col("emissions"), F.col("loss"))))


def rank_intensity(lf: DataFrame, cf: DataFrame, year: int | None = None, threshold: int = T30,
                   n: int = 10) -> DataFrame:
    """Top countries by emissions per hectare of loss (unrounded ratio of sums)."""
    pairs = at_year(intensity_pairs(lf.filter(F.col("threshold") == threshold),
                                    cf.filter(F.col("threshold") == threshold)), lf, year)
    values = pairs.select("country", labels.ratio_nonzero(F.col("emissions"), F.col("loss"))
                          .alias("value"))
    return _ranked(values, n)


def share_pairs(lf: DataFrame, pf: DataFrame) -> DataFrame:
    """Per country and year: primary and total loss over LF(30)-PF unit pairs, share in %."""
    pairs = (lf.filter(F.col("threshold") == T30).select(*PRIMARY_KEY, LOSS)
             .join(pf.select(*PRIMARY_KEY, PRIMARY), PRIMARY_KEY, "inner"))
    agg = pairs.groupBy("country", "year").agg(F.sum(PRIMARY).alias("primary"),
                                               F.sum(LOSS).alias("loss"))
    share = labels.round2(labels.ratio_nonzero(F.col("primary") * 100.0, F.col("loss")))
    return agg.select("country", "year", "primary", "loss", share.alias("share_pct"))


def rank_share(lf: DataFrame, pf: DataFrame, year: int | None = None, n: int = 10) -> DataFrame:
    shares = at_year(share_pairs(lf, pf), lf, year)
    return _ranked(shares.select("country", F.col("share_pct").alias("value")), n)


def rank_cumulative(lf: DataFrame, start: int = 2001, end: int | None = None,
                    threshold: int = T30, n: int = 10) -> DataFrame:
    rows = in_years(lf.filter(F.col("threshold") == threshold), lf, start, end)
    return _ranked(_country_sums(rows, LOSS), n)


def rank_yoy(trend_view: DataFrame, lf: DataFrame, year: int | None = None,
             n: int = 10) -> DataFrame:
    """Top countries by the trend view's rounded year-over-year percent change."""
    rows = at_year(trend_view, lf, year).filter(F.col("yoy_change_percent").isNotNull())
    return _ranked(rows.select("country", F.col("yoy_change_percent").alias("value")), n)


def rank_units_within_country(lf: DataFrame, threshold: int = T30, n: int = 5) -> DataFrame:
    """Per country: its top-n units by loss over all years, with their share of the country."""
    units = (lf.filter(F.col("threshold") == threshold)
             .groupBy("country", "subnational1", "subnational2")
             .agg(F.sum(LOSS).alias("unit_total")))
    totals = units.groupBy("country").agg(F.sum("unit_total").alias("country_total"))
    order = [F.col("unit_total").desc_nulls_last(), F.col("subnational1").asc(),
             F.col("subnational2").asc()]
    top = top_n_per_group(units, ["country"], order, check_n(n), "unit_rank")
    return top.join(totals, "country", "inner").select(
        "country", "unit_rank", "subnational1", "subnational2", "unit_total",
        labels.percent_of(F.col("unit_total"), F.col("country_total")).alias("share_percent"))


# ------------------------------------------------------------- shares and intensity

def share_point(lf: DataFrame, pf: DataFrame, country: str, year: int | None = None) -> DataFrame:
    return at_year(share_pairs(lf, pf).filter(F.col("country") == country), lf, year)


def share_top20(lf: DataFrame, pf: DataFrame, year: int | None = None, n: int = 20) -> DataFrame:
    shares = at_year(share_pairs(lf, pf), lf, year)
    return top_n(shares, _desc("share_pct"), n).select("position", "country", "year", "primary",
                                                       "loss", "share_pct")


def share_trend(lf: DataFrame, pf: DataFrame, country: str | None = None, start: int = 2002,
                end: int | None = None) -> DataFrame:
    """Shares per year over a range, for one country or (None) for every country."""
    shares = share_pairs(lf, pf)
    if country is not None:
        shares = shares.filter(F.col("country") == country)
    return in_years(shares, lf, start, end)


def share_above(lf: DataFrame, pf: DataFrame, year: int | None = None,
                limit: float = 50.0) -> DataFrame:
    return at_year(share_pairs(lf, pf), lf, year).filter(F.col("share_pct") > float(limit))


def intensity_point(lf: DataFrame, cf: DataFrame, country: str, year: int | None = None,
                    threshold: int = T30) -> DataFrame:
    threshold = _check_carbon_threshold(threshold)
    scoped = (F.col("country") == country) & (F.col("threshold") == threshold)
    return at_year(intensity_pairs(lf.filter(scoped), cf.filter(scoped)), lf, year)


def intensity_top20(lf: DataFrame, cf: DataFrame, year: int | None = None, threshold: int = T30,
                    n: int = 20) -> DataFrame:
    scoped = F.col("threshold") == threshold
    pairs = at_year(intensity_pairs(lf.filter(scoped), cf.filter(scoped)), lf, year)
    return top_n(pairs, _desc("co2e_per_ha"), n).select(
        "position", "country", "year", "threshold", "emissions", "loss", "co2e_per_ha")


def intensity_trend_all(lf: DataFrame, cf: DataFrame, start: int = 2001, end: int | None = None,
                        threshold: int = T30) -> DataFrame:
    scoped = F.col("threshold") == threshold
    return in_years(intensity_pairs(lf.filter(scoped), cf.filter(scoped)), lf, start, end)


def high_value_low_flow(lf: DataFrame, cf: DataFrame, year: int | None = None,
                        threshold: int = T30, high_q: float = 0.75,
                        low_q: float = 0.25) -> DataFrame:
    """Countries at or above the high_q loss percentile and at or below the low_q
    emissions percentile (exact percentiles, linear interpolation).

    The cut-offs are one aggregate over one row per country, attached to every
    country row as a broadcast one-row frame.
    """
    scoped = F.col("threshold") == threshold
    pairs = at_year(intensity_pairs(lf.filter(scoped), cf.filter(scoped)), lf, year)
    pairs = pairs.filter(F.col("loss").isNotNull() & F.col("emissions").isNotNull())
    cuts = pairs.agg(F.percentile("loss", float(high_q)).alias("loss_cut"),
                     F.percentile("emissions", float(low_q)).alias("emissions_cut"))
    joined = pairs.join(F.broadcast(cuts), (F.col("loss") >= F.col("loss_cut"))
                        & (F.col("emissions") <= F.col("emissions_cut")), "inner")
    return joined.select("country", "loss", "emissions", "loss_cut", "emissions_cut")


# ------------------------------------------------------------- membership questions

def flow_non_members(cf: DataFrame, members: DataFrame) -> DataFrame:
    """Non-member countries with carbon-emission data, with row count and total."""
    lookup = member_lookup(members)
    rows = cf.filter(F.col(EMISSIONS).isNotNull())
    rows = rows.join(lookup, rows["country"] == lookup["__member"], "left_anti")
    return rows.groupBy("country").agg(F.count(F.lit(1)).alias("rows"),
                                       F.sum(EMISSIONS).alias("total_emissions"))


def members_without_sub(lf: DataFrame, pf: DataFrame, members: DataFrame,
                        min_total: float = 0.0) -> DataFrame:
    """Members with loss at threshold 30 but no non-NULL primary-forest value."""
    names = members.select("country").dropDuplicates()
    totals = (lf.filter(F.col("threshold") == T30).join(names, "country", "left_semi")
              .groupBy("country").agg(F.sum(LOSS).alias("total_loss")))
    with_sub = pf.filter(F.col(PRIMARY).isNotNull()).select("country").distinct()
    return (totals.join(with_sub, "country", "left_anti")
            .filter(F.col("total_loss") > float(min_total)))


def list_members(members: DataFrame, pf: DataFrame) -> DataFrame:
    """Every member-list entry, with whether PF holds data for it and its PF rows."""
    per_country = pf.groupBy("country").agg(F.count(F.lit(1)).alias("__rows"),
                                            F.max(F.col("is_tropical")).alias("__flag"))
    joined = members.select("country").join(per_country, "country", "left")
    return joined.select("country", F.coalesce(F.col("__flag"), F.lit(False)).alias("has_data"),
                         F.coalesce(F.col("__rows"), F.lit(0)).cast("bigint").alias("rows"))


# ----------------------------------------------------------------- global figures

def _country_values(rows: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys, "country").agg(F.sum(column).alias("value"))


def aggregate_global(lf: DataFrame, pf: DataFrame, cf: DataFrame, year: int | None = None,
                     threshold: int = T30) -> DataFrame:
    """(metric, fn, value, countries) for one year over country values."""
    loss_rows = at_year(lf.filter(F.col("threshold") == threshold), lf, year)
    parts = []
    for metric, rows, column in (
            ("loss", loss_rows, LOSS),
            ("primary", at_year(pf, lf, year), PRIMARY),
            ("carbon_emissions", at_year(cf.filter(F.col("threshold") == threshold), lf, year),
             EMISSIONS)):
        vals = _country_values(rows, column, [])
        agg = vals.agg(F.sum("value").alias("sum"), F.avg("value").alias("avg"),
                       F.min("value").alias("min"), F.max("value").alias("max"),
                       F.count(F.lit(1)).alias("countries"))
        parts.append(agg.select(F.lit(metric).alias("metric"), "countries", F.inline(F.array(
            *[F.struct(F.lit(fn).alias("fn"), F.col(fn).cast("double").alias("value"))
              for fn in ("sum", "avg", "min", "max")]))))
    extents = loss_rows.agg(F.sum("extent_2000_ha").alias("e0"),
                            F.sum("extent_2010_ha").alias("e1"),
                            F.countDistinct("country").alias("countries"))
    parts.append(extents.select("countries", F.inline(F.array(
        F.struct(F.lit("extent_2000").alias("metric"), F.lit("sum").alias("fn"),
                 F.col("e0").alias("value")),
        F.struct(F.lit("extent_2010").alias("metric"), F.lit("sum").alias("fn"),
                 F.col("e1").alias("value"))))))
    out = None
    for p in parts:
        p = p.select("metric", "fn", "value", "countries")
        out = p if out is None else out.unionByName(p)
    return out


def _year_values(lf: DataFrame, threshold: int) -> DataFrame:
    return _country_values(lf.filter(F.col("threshold") == threshold), LOSS, ["year"])


_FNS = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max}


def global_top_periods(lf: DataFrame, fn: str = "sum", threshold: int = T30,
                       n: int = 10) -> DataFrame:
    """The n years with the largest fn over country loss values."""
    if fn not in _FNS:
        raise ValueError(f"fn must be one of {sorted(_FNS)}")
    per_year = _year_values(lf, threshold).groupBy("year").agg(
        _FNS[fn]("value").cast("double").alias("value"), F.count(F.lit(1)).alias("countries"))
    order = [F.col("value").desc_nulls_last(), F.col("year").asc()]
    return top_n(per_year, order, n).select("position", "year", "value", "countries")


def global_avg_per_period(lf: DataFrame, threshold: int = T30) -> DataFrame:
    per_year = _year_values(lf, threshold).groupBy("year").agg(
        F.avg("value").alias("avg_country_loss"), F.sum("value").alias("total_loss"),
        F.count("value").alias("countries"))
    return per_year.select("year", "avg_country_loss", "total_loss", "countries")


def global_extremes(lf: DataFrame, threshold: int = T30) -> DataFrame:
    """Peak and lowest year of total loss (ties to the earliest year); one row."""
    totals = (lf.filter(F.col("threshold") == threshold).groupBy("year")
              .agg(F.sum(LOSS).alias("total")).filter(F.col("total").isNotNull()))
    agg = totals.agg(
        F.min_by(F.struct("year", "total"),
                 F.struct((-F.col("total")).alias("t"), F.col("year"))).alias("peak"),
        F.min_by(F.struct("year", "total"),
                 F.struct(F.col("total").alias("t"), F.col("year"))).alias("low"))
    return agg.select(F.col("peak.year").alias("peak_year"), F.col("peak.total").alias("peak_total"),
                      F.col("low.year").alias("low_year"), F.col("low.total").alias("low_total"))


def format_values(lf: DataFrame, year: int = 2024, threshold: int = T30,
                  metric: str = LOSS) -> DataFrame:
    """Country totals formatted for display: thousands separators, no decimals, N/A."""
    rows = lf.filter((F.col("threshold") == threshold) & (F.col("year") == int(year)))
    values = rows.groupBy("country").agg(F.sum(metric).alias("value"))
    title = F.initcap(F.regexp_replace(F.lit(metric), "_", " "))
    return values.select("country", "value",
                         F.coalesce(F.format_number("value", 0), F.lit("N/A")).alias("formatted"),
                         title.alias("metric_title"))
