"""Data-quality checks as relations.

A check result is a row (table_name, check, passed, severity, observed);
severity is 'info' for a passed check, else the check's own severity.  All
checks of one table are computed from one aggregate over it; the list-type
findings (offending countries, orphan units, bad thresholds) are joins and
grouped counts, never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy import config
from canopy.plans.cleaning import signed_column
from canopy.plans.facts import LOSS_COLUMNS, PRIMARY_KEY, UNIT, member_lookup, with_facts

LOSS_NUMERIC = ["tree_cover_loss_ha", "extent_2000_ha", "extent_2010_ha", "gain_2000_2012_ha",
                "area_ha", "loss_rate_pct"]
CHECKED_NEGATIVES = {
    config.FACT_LOSS: LOSS_NUMERIC,
    config.FACT_PRIMARY: ["primary_forest_loss_ha"],
    config.FACT_CARBON: ["carbon_emissions_mg_co2e", "carbon_emissions_annual_avg",
                         "carbon_density_mg_c_ha"],
}


def check_row(table: str, name: str, passed: Column, severity: str, observed: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("check"),
                    passed.alias("passed"),
                    F.when(passed, "info").otherwise(severity).alias("severity"),
                    observed.cast("string").alias("observed"))


def _rows(one: DataFrame, checks: Sequence[Column]) -> DataFrame:
    return one.select(F.inline(F.array(*checks)))


def _list_text(values: Column, sep: str = ",") -> Column:
    return F.array_join(F.array_sort(values).cast("array<string>"), sep)


def quality_main(lf: DataFrame, expected_rows: int = config.EXPECTED_LOSS_ROWS,
                 first_year: int = 2001, last_year: int = 2024) -> DataFrame:
    """Row count, thresholds, year range, completeness and negatives of the loss fact."""
    allowed = list(config.ALLOWED_THRESHOLDS)
    thr = F.col("threshold")
    cells_null = sum((F.count_if(F.col(c).isNull()) for c in LOSS_COLUMNS[1:]),
                     F.count_if(F.col(LOSS_COLUMNS[0]).isNull()))
    negatives = sum((F.count_if(F.col(c) < 0) for c in LOSS_NUMERIC[1:]),
                    F.count_if(F.col(LOSS_NUMERIC[0]) < 0))
    one = lf.agg(F.count(F.lit(1)).alias("rows"), F.min("year").alias("lo"),
                 F.max("year").alias("hi"),
                 F.count_if(thr.isNotNull() & ~thr.isin(allowed)).alias("bad_thresholds"),
                 cells_null.alias("null_cells"), negatives.alias("negatives"))
    rows = F.col("rows")
    comp = F.when(rows > 0, 1.0 - F.col("null_cells") / (rows * len(LOSS_COLUMNS))).otherwise(0.0)
    t = config.FACT_LOSS
    return _rows(one, [
        check_row(t, "row_count",
                  F.abs(rows - expected_rows) / float(expected_rows) <= config.ROW_COUNT_TOLERANCE,
                  "warning", rows),
        check_row(t, "thresholds", F.col("bad_thresholds") == 0, "error", F.col("bad_thresholds")),
        check_row(t, "year_range", F.coalesce((F.col("lo") == first_year)
                                              & (F.col("hi") == last_year), F.lit(False)),
                  "warning", F.concat_ws("-", F.col("lo"), F.col("hi"))),
        check_row(t, "completeness", comp >= config.COMPLETENESS_LIMIT, "warning", comp),
        check_row(t, "negatives", F.col("negatives") == 0, "error", F.col("negatives")),
    ])


def quality_sub(pf: DataFrame, members: DataFrame, first_year: int = 2002,
                last_year: int = 2024) -> DataFrame:
    """Members only, single threshold 30 and year range of the primary fact."""
    lookup = member_lookup(members)
    marked = pf.join(lookup, pf["country"] == lookup["__member"], "left")
    one = marked.agg(F.min("year").alias("lo"), F.max("year").alias("hi"),
                     F.array_sort(F.collect_set("threshold")).alias("tiers"),
                     F.collect_set(F.when(F.col("__member").isNull(), F.col("country")))
                     .alias("names"))
    t = config.FACT_PRIMARY
    return _rows(one, [
        check_row(t, "members", F.size("names") == 0, "error",
                  F.array_join(F.array_sort("names"), ", ")),
        check_row(t, "threshold", F.col("tiers") == F.array(F.lit(config.PRIMARY_THRESHOLD)),
                  "error", _list_text(F.col("tiers"))),
        check_row(t, "year_range", F.coalesce((F.col("lo") == first_year)
                                              & (F.col("hi") == last_year), F.lit(False)),
                  "warning", F.concat_ws("-", F.col("lo"), F.col("hi"))),
    ])


def quality_flow(cf: DataFrame) -> DataFrame:
    """Threshold set exactly 30/50/75, and the number of sink rows (informational)."""
    one = cf.agg(F.array_sort(F.collect_set("threshold")).alias("tiers"),
                 F.count_if(F.col("carbon_net_flux_annual_avg") < 0).alias("sinks"))
    t = config.FACT_CARBON
    wanted = F.array(*[F.lit(x) for x in config.CARBON_THRESHOLDS])
    return _rows(one, [
        check_row(t, "thresholds", F.col("tiers") == wanted, "error", _list_text(F.col("tiers"))),
        check_row(t, "sinks", F.lit(True), "info", F.col("sinks")),
    ])


def quality_overall(checks: DataFrame) -> DataFrame:
    """All check rows plus ('all', 'success'): no failed error check."""
    failed = checks.agg(F.count_if(~F.col("passed") & (F.col("severity") == "error")).alias("n"))
    ok = F.col("n") == 0
    summary = failed.select(F.lit("all").alias("table_name"), F.lit("success").alias("check"),
                            ok.alias("passed"), F.when(ok, "info").otherwise("error").alias("severity"),
                            F.col("n").cast("string").alias("observed"))
    return checks.unionByName(summary)


def check_bounded(lf: DataFrame, pf: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Unit-years whose primary loss exceeds total loss at threshold 30 by more than tol."""
    pairs = (lf.filter(F.col("threshold") == config.PRIMARY_THRESHOLD)
             .select(*PRIMARY_KEY, "tree_cover_loss_ha")
             .join(pf.select(*PRIMARY_KEY, "primary_forest_loss_ha"), PRIMARY_KEY, "inner"))
    p, v = F.col("primary_forest_loss_ha"), F.col("tree_cover_loss_ha")
    return (pairs.filter(p > v + float(tolerance))
            .select(*PRIMARY_KEY, p, v, (p - v).alias("excess")))


def check_rate(fact: DataFrame, epsilon: float = 0.01) -> DataFrame:
    """Stored rows whose loss rate differs from the recomputed one (or only one is NULL)."""
    e = F.col("extent_2000_ha")
    r = F.when(e > 0, F.col("tree_cover_loss_ha") * 100.0 / e)
    rows = fact.select("country", "subnational1", "subnational2", "year", "threshold",
                       "loss_rate_pct", r.alias("recomputed_pct"))
    s, c = F.col("loss_rate_pct"), F.col("recomputed_pct")
    bad = ((s.isNotNull() & c.isNotNull() & (F.abs(s - c) >= epsilon))
           | (s.isNull() & c.isNotNull()) | (s.isNotNull() & c.isNull()))
    return rows.filter(bad)


def check_negatives(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Per fact and checked column: negative values (signed columns never checked)."""
    parts = []
    for name, df in facts.items():
        cols = [c for c in CHECKED_NEGATIVES[name] if c in df.columns and not signed_column(c)]
        one = df.agg(*[F.count_if(F.col(c) < 0).alias(f"n{i}") for i, c in enumerate(cols)])
        parts.append(one.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("negatives"),
                     (F.col(f"n{i}") == 0).alias("passed")) for i, c in enumerate(cols)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def non_members(pf: DataFrame, members: DataFrame) -> DataFrame:
    """Primary-fact countries that are not on the member list, with rows and units."""
    lookup = member_lookup(members)
    rows = pf.join(lookup, pf["country"] == lookup["__member"], "left_anti")
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("subnational1", "subnational2").alias("units"))


def invalid_tiers(lf: DataFrame, carbon_sheet: DataFrame, carbon_column: str) -> DataFrame:
    """Threshold values outside the allowed set (NULL included), with row counts."""
    def bad(df: DataFrame, column: str, allowed: Sequence[int], source: str) -> DataFrame:
        c = F.col(column)
        return (df.filter(c.isNull() | ~c.isin(list(allowed))).groupBy(c.alias("threshold"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(source).alias("source"), "threshold", "rows"))

    return (bad(lf, "threshold", config.ALLOWED_THRESHOLDS, config.FACT_LOSS)
            .unionByName(bad(carbon_sheet, carbon_column, config.CARBON_THRESHOLDS, "carbon_sheet")))


def orphans(fact: DataFrame, lf: DataFrame) -> DataFrame:
    """Units of ``fact`` with no row in the loss fact, with their row counts."""
    units = fact.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("rows"))
    return units.join(lf.select(*UNIT).distinct(), UNIT, "left_anti")


QUALITY_FLOW_SQL = with_facts("""
SELECT 'fact_carbon' AS table_name, 'thresholds' AS "check",
       list_sort(list(DISTINCT threshold)) = [30, 50, 75] AS passed,
       CASE WHEN list_sort(list(DISTINCT threshold)) = [30, 50, 75] THEN 'info' ELSE 'error' END
         AS severity,
       array_to_string(list_sort(list(DISTINCT threshold)), ',') AS observed
FROM cf
UNION ALL
SELECT 'fact_carbon', 'sinks', true, 'info',
       CAST(count(*) FILTER (WHERE carbon_net_flux_annual_avg < 0) AS VARCHAR)
FROM cf
""")

CHECK_BOUNDED_SQL = with_facts("""
SELECT l.country, l.subnational1, l.subnational2, l.year, p.primary_forest_loss_ha,
       l.tree_cover_loss_ha, p.primary_forest_loss_ha - l.tree_cover_loss_ha AS excess
FROM lf l JOIN pf p USING (country, subnational1, subnational2, year)
WHERE l.threshold = 30 AND p.primary_forest_loss_ha > l.tree_cover_loss_ha + 0
""")

CHECK_NEGATIVES_SQL = with_facts("""
SELECT 'fact_tree_cover_loss' AS table_name, c AS column_name, n AS negatives, n = 0 AS passed
FROM (SELECT unnest(['tree_cover_loss_ha', 'extent_2000_ha', 'extent_2010_ha',
                     'gain_2000_2012_ha', 'area_ha', 'loss_rate_pct']) AS c,
             unnest([count(*) FILTER (WHERE tree_cover_loss_ha < 0),
                     count(*) FILTER (WHERE extent_2000_ha < 0),
                     count(*) FILTER (WHERE extent_2010_ha < 0),
                     count(*) FILTER (WHERE gain_2000_2012_ha < 0),
                     count(*) FILTER (WHERE area_ha < 0),
                     count(*) FILTER (WHERE loss_rate_pct < 0)]) AS n FROM lf)
UNION ALL
SELECT 'fact_primary_forest', 'primary_forest_loss_ha', count(*) FILTER (WHERE primary_forest_loss_ha < 0),
       count(*) FILTER (WHERE primary_forest_loss_ha < 0) = 0 FROM pf
UNION ALL
SELECT 'fact_carbon', c, n, n = 0
FROM (SELECT unnest(['carbon_emissions_mg_co2e', 'carbon_emissions_annual_avg',
                     'carbon_density_mg_c_ha']) AS c,
             unnest([count(*) FILTER (WHERE carbon_emissions_mg_co2e < 0),
                     count(*) FILTER (WHERE carbon_emissions_annual_avg < 0),
                     count(*) FILTER (WHERE carbon_density_mg_c_ha < 0)]) AS n FROM cf)
""")

NON_MEMBERS_SQL = with_facts("""
SELECT country, count(*) AS rows, count(DISTINCT (subnational1, subnational2)) AS units
FROM pf WHERE country NOT IN (SELECT country FROM member_list) GROUP BY country
""")

INVALID_TIERS_SQL = with_facts("""
SELECT 'fact_tree_cover_loss' AS source, threshold, count(*) AS rows FROM lf
WHERE threshold IS NULL OR threshold NOT IN (0, 10, 15, 20, 25, 30, 50, 75) GROUP BY threshold
UNION ALL
SELECT 'carbon_sheet', umd_tree_cover_density_2000_threshold, count(*) FROM carbon_sheet
WHERE umd_tree_cover_density_2000_threshold IS NULL
   OR umd_tree_cover_density_2000_threshold NOT IN (30, 50, 75)
GROUP BY umd_tree_cover_density_2000_threshold
""")

ORPHANS_SUB_SQL = with_facts("""
SELECT country, subnational1, subnational2, count(*) AS rows FROM pf p
WHERE NOT EXISTS (SELECT 1 FROM lf l WHERE l.country = p.country
                  AND l.subnational1 = p.subnational1 AND l.subnational2 = p.subnational2)
GROUP BY country, subnational1, subnational2
""")

ORPHANS_FLOW_SQL = with_facts("""
SELECT country, subnational1, subnational2, count(*) AS rows FROM cf c
WHERE NOT EXISTS (SELECT 1 FROM lf l WHERE l.country = c.country
                  AND l.subnational1 = c.subnational1 AND l.subnational2 = c.subnational2)
GROUP BY country, subnational1, subnational2
""")
