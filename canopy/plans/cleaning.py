"""Cleaning steps as separate operators: name mapping, negative values, caps,
duplicates, threshold snapping, complete cases and dictionary filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy import config
from canopy.functions import labels
from canopy.functions.names import CANONICAL, cleaned, with_alias_match
from canopy.functions.predicates import filter_conditions
from canopy.functions.tiers import snap_to_allowed
from canopy.operators.dedup import keep_one_per_key
from canopy.plans.facts import LOSS_KEY, with_facts


def clean_names(country_columns: Sequence[DataFrame], aliases: DataFrame) -> DataFrame:
    """One row per distinct delivered spelling: its cleaned name, how, and its rows.

    Rows are counted per spelling first (partial aggregation on every input),
    so the alias lookup runs once per distinct spelling.
    """
    spellings = None
    for df in country_columns:
        part = df.select("country")
        spellings = part if spellings is None else spellings.unionByName(part)
    counted = spellings.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    matched = with_alias_match(counted, aliases)
    mapped = F.coalesce(F.col(CANONICAL), F.col("country"))
    return matched.select(F.col("country").alias("raw_country"),
                          cleaned("country").alias("clean_country"),
                          F.col(CANONICAL).isNotNull().alias("aliased"),
                          (F.trim(mapped) != mapped).alias("trimmed"), "rows")


def signed_column(name: str) -> bool:
    """Columns of signed quantities (net flux, removals) are never treated as negatives."""
    return any(marker in name for marker in config.SIGNED_COLUMN_MARKERS)


def neg_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Negative values of the listed columns become NULL, except signed columns."""
    fixed = {c: F.when(F.col(c) < 0, labels.null_double()).otherwise(F.col(c))
             for c in columns if c in df.columns and not signed_column(c)}
    return df.withColumns(fixed) if fixed else df


def cap_at_base(lf: DataFrame) -> DataFrame:
    """Loss capped at a positive year-2000 extent; ``capped`` marks changed rows."""
    v, e = F.col("tree_cover_loss_ha"), F.col("extent_2000_ha")
    hit = F.coalesce((e > 0) & (v > e), F.lit(False))
    return lf.select(*LOSS_KEY, F.when(hit, e).otherwise(v).alias("tree_cover_loss_ha"),
                     e, hit.alias("capped"))


def cap_rate(lf: DataFrame, limit: float = 100.0) -> DataFrame:
    """Loss rate capped at 100 percent; NULL stays NULL."""
    r = F.col("loss_rate_pct")
    hit = F.coalesce(r > limit, F.lit(False))
    return lf.select(*LOSS_KEY, F.when(hit, F.lit(float(limit))).otherwise(r).alias("loss_rate_pct"),
                     hit.alias("capped"))


def dedup_key(sheet: DataFrame, key: Sequence[str]) -> DataFrame:
    """One whole delivered row per key, chosen repeatably."""
    return keep_one_per_key(sheet, key)


def dedup_row(sheet: DataFrame) -> DataFrame:
    """Exact repeated rows removed (NULL equal to NULL)."""
    return sheet.dropDuplicates()


def snap_tier(sheet: DataFrame, column: str = "threshold",
              allowed: Sequence[int] = config.ALLOWED_THRESHOLDS) -> DataFrame:
    """Each distinct threshold value with its nearest allowed value and its row count."""
    counts = sheet.groupBy(F.col(column).alias("threshold")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("threshold", snap_to_allowed(F.col("threshold"), allowed).alias("snapped"),
                         "rows")


def complete_cases(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL in the given columns (all columns by default)."""
    return df.na.drop(how="any", subset=list(columns) if columns else None)


def filter_dict(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    return filter_conditions(df, conditions)


CLEAN_NAMES_SQL = """
WITH s AS (SELECT country FROM loss_sheet UNION ALL SELECT country FROM primary_sheet
           UNION ALL SELECT country FROM carbon_sheet UNION ALL SELECT country FROM loss_revisions),
c AS (SELECT country, count(*) AS rows FROM s GROUP BY country)
SELECT c.country AS raw_country, trim(coalesce(a.canonical, c.country), ' ') AS clean_country,
       a.canonical IS NOT NULL AS aliased,
       trim(coalesce(a.canonical, c.country), ' ') <> coalesce(a.canonical, c.country) AS trimmed,
       c.rows
FROM c LEFT JOIN name_aliases a ON c.country = a.alias
"""

NEG_TO_NULL_SQL = with_facts("""
SELECT country, subnational1, subnational2, year, threshold,
       CASE WHEN carbon_emissions_mg_co2e < 0 THEN NULL ELSE carbon_emissions_mg_co2e END
         AS carbon_emissions_mg_co2e,
       CASE WHEN carbon_emissions_annual_avg < 0 THEN NULL ELSE carbon_emissions_annual_avg END
         AS carbon_emissions_annual_avg,
       carbon_removals_annual_avg, carbon_net_flux_annual_avg,
       CASE WHEN carbon_density_mg_c_ha < 0 THEN NULL ELSE carbon_density_mg_c_ha END
         AS carbon_density_mg_c_ha,
       carbon_flux_status
FROM cf
""")

CAP_AT_BASE_SQL = with_facts("""
SELECT country, subnational1, subnational2, year, threshold,
       CASE WHEN extent_2000_ha > 0 AND tree_cover_loss_ha > extent_2000_ha THEN extent_2000_ha
            ELSE tree_cover_loss_ha END AS tree_cover_loss_ha,
       extent_2000_ha,
       coalesce(extent_2000_ha > 0 AND tree_cover_loss_ha > extent_2000_ha, false) AS capped
FROM lf
""")

CAP_RATE_SQL = with_facts("""
SELECT country, subnational1, subnational2, year, threshold,
       CASE WHEN loss_rate_pct > 100 THEN 100.0 ELSE loss_rate_pct END AS loss_rate_pct,
       coalesce(loss_rate_pct > 100, false) AS capped
FROM lf
""")

DEDUP_ROW_SQL = "SELECT DISTINCT * FROM loss_sheet"

SNAP_TIER_SQL = """
WITH c AS (SELECT threshold, count(*) AS rows FROM loss_sheet GROUP BY threshold)
SELECT threshold,
       CASE WHEN threshold IS NULL THEN NULL ELSE
         (SELECT t FROM (VALUES (0), (10), (15), (20), (25), (30), (50), (75)) a(t)
          ORDER BY abs(t - c.threshold), t LIMIT 1) END AS snapped,
       rows
FROM c
"""

COMPLETE_CASES_SQL = with_facts("""
SELECT * FROM lf
WHERE country IS NOT NULL AND subnational1 IS NOT NULL AND subnational2 IS NOT NULL
  AND year IS NOT NULL AND threshold IS NOT NULL AND tree_cover_loss_ha IS NOT NULL
  AND extent_2000_ha IS NOT NULL AND extent_2010_ha IS NOT NULL
  AND gain_2000_2012_ha IS NOT NULL AND area_ha IS NOT NULL AND loss_rate_pct IS NOT NULL
  AND data_quality_flag IS NOT NULL
""")

FILTER_DICT_SQL = with_facts("""
SELECT * FROM lf
WHERE threshold IN (30, 50) AND year = 2020 AND extent_2010_ha IS NULL
  AND data_quality_flag = 'VALID'
""")

