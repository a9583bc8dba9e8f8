"""Profiles, statistics and health figures of the sheets and facts.

Every figure of one table comes from a single aggregate over it (one scan
with partial aggregation), reshaped into rows afterwards; tables are then
combined with ``unionByName``.  Nothing is collected to the driver except
schema information.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy import config
from canopy.functions.names import CANONICAL, cleaned, with_alias_match
from canopy.functions.predicates import filter_conditions
from canopy.functions import labels
from canopy.operators import profile
from canopy.sources.sheets import SheetSpec

MEASURES = {config.FACT_LOSS: "tree_cover_loss_ha", config.FACT_PRIMARY: "primary_forest_loss_ha",
            config.FACT_CARBON: "carbon_emissions_mg_co2e"}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def _stat_rows(one_row: DataFrame, table_name: str, stats: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate into (table_name, stat, value) rows."""
    return one_row.select(F.lit(table_name).alias("table_name"), F.inline(F.array(
        *[F.struct(F.lit(s).alias("stat"), F.col(s).cast("bigint").alias("value")) for s in stats])))


# ------------------------------------------------------------------ sheet profiles

def profile_wide(sheets: Mapping[str, tuple[DataFrame, SheetSpec]]) -> DataFrame:
    """Per sheet and column: the year in the name (per the sheet's pattern), NULLs, rows."""
    parts = []
    for name, (df, spec) in sheets.items():
        years = {}
        for c in df.columns:
            m = spec.year_pattern.match(c)
            years[c] = int(m.group(1)) if m else None
        counts = profile.null_counts(df, name)
        year = F.lit(None).cast("int")
        for c, y in years.items():
            if y is not None:
                year = F.when(F.col("column_name") == c, F.lit(y)).otherwise(year)
        parts.append(counts.select("table_name", "column_name", year.alias("year"), "nulls", "rows"))
    return _union(parts)


def completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([profile.completeness(df, name) for name, df in tables.items()])


def numeric_profile(sheets: Mapping[str, DataFrame], max_columns: int = 10) -> DataFrame:
    """Per sheet, the first ``max_columns`` numeric columns: type, NULLs, min, max, mean."""
    parts = []
    for name, df in sheets.items():
        cols = profile.numeric_columns(df)[:max_columns]
        if not cols:
            continue
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        aggs = []
        for i, c in enumerate(cols):
            aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                     F.min(c).cast("double").alias(f"lo{i}"), F.max(c).cast("double").alias(f"hi{i}"),
                     F.avg(c).cast("double").alias(f"m{i}")]
        one = df.agg(*aggs)
        parts.append(one.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                     F.col(f"n{i}").alias("nulls"), F.col(f"lo{i}").alias("min_value"),
                     F.col(f"hi{i}").alias("max_value"), F.col(f"m{i}").alias("mean_value"))
            for i, c in enumerate(cols)]))))
    return _union(parts)


def null_keys(sheets: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per sheet and key column: rows with NULL there."""
    parts = []
    for name, (df, keys) in sheets.items():
        one = df.agg(*[F.count_if(F.col(k).isNull()).alias(f"n{i}") for i, k in enumerate(keys)])
        parts.append(one.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(k).alias("column_name"), F.col(f"n{i}").alias("nulls"))
            for i, k in enumerate(keys)]))))
    return _union(parts)


def dup_keys(sheets: Mapping[str, tuple[DataFrame, str | None]], aliases: DataFrame) -> DataFrame:
    """Natural keys occurring more than once, with their rows and distinct full rows.

    Names are cleaned first.  Identical rows are folded by a first grouped
    aggregate (on all columns, partial on every task), then the distinct
    variants are counted per key, so a key with many copies stays cheap.
    """
    parts = []
    for name, (df, threshold_column) in sheets.items():
        clean = with_alias_match(df, aliases).withColumn("country", cleaned()).drop(CANONICAL)
        thr = (F.col(threshold_column) if threshold_column else F.lit(None)).cast("int")
        clean = clean.withColumn("__threshold", thr)
        key = ["country", "subnational1", "subnational2", "__threshold"]
        variants = clean.groupBy(*clean.columns).agg(F.count(F.lit(1)).alias("__copies"))
        per_key = (variants.groupBy(*key).agg(F.sum("__copies").alias("rows"),
                                              F.count(F.lit(1)).alias("distinct_rows"))
                   .filter(F.col("rows") > 1))
        parts.append(per_key.select(F.lit(name).alias("table_name"), "country", "subnational1",
                                    "subnational2", F.col("__threshold").alias("threshold"),
                                    "rows", "distinct_rows"))
    return _union(parts)


def clean_summary(sheets: Mapping[str, DataFrame], aliases: DataFrame) -> DataFrame:
    """Per raw sheet: distinct names before/after cleaning, aliased and padded rows,
    negative extents that the build sets to NULL, and exactly repeated rows."""
    parts = []
    for name, df in sheets.items():
        matched = with_alias_match(df.select("country", *(["extent_2000_ha"]
                                   if "extent_2000_ha" in df.columns else [])), aliases)
        mapped = F.coalesce(F.col(CANONICAL), F.col("country"))
        negative = (F.count_if(F.col("extent_2000_ha") < 0) if "extent_2000_ha" in df.columns
                    else F.lit(0))
        names = matched.agg(
            F.countDistinct("country").alias("raw_names"),
            F.countDistinct(cleaned()).alias("clean_names"),
            F.count_if(F.col(CANONICAL).isNotNull()).alias("aliased_rows"),
            F.count_if(F.trim(mapped) != mapped).alias("trimmed_rows"),
            negative.cast("bigint").alias("negatives_nulled"),
            F.count(F.lit(1)).alias("__rows"))
        distinct_rows = (df.dropDuplicates().agg(F.count(F.lit(1)).alias("__distinct"))
                         .withColumn("table_name", F.lit(name)))
        one = names.withColumn("table_name", F.lit(name)).join(distinct_rows, "table_name")
        parts.append(one.select(
            "table_name", "raw_names", "clean_names",
            (F.col("raw_names") - F.col("clean_names")).alias("names_merged"), "aliased_rows",
            "trimmed_rows", "negatives_nulled",
            (F.col("__rows") - F.col("__distinct")).alias("repeated_rows")))
    return _union(parts)


# ------------------------------------------------------------------- fact figures

def _grouped(df: DataFrame, **counts) -> DataFrame:
    """Rows and further counts per country, year and threshold of a fact.

    These groups are few however large the fact is, so distinct values are counted on them.
    """
    return df.groupBy("country", "year", "threshold").agg(
        F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in counts.items()])


def _total(count: str):
    """A count summed over groups; 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0).cast("bigint"))


def table_stats(facts: Mapping[str, DataFrame]) -> DataFrame:
    return _union([_grouped(df)
                   .agg(_total("rows").alias("rows"),
                        F.countDistinct("country").alias("countries"),
                        F.countDistinct("year").alias("years"))
                   .select(F.lit(name).alias("table_name"), "rows", "countries", "years")
                   for name, df in facts.items()])


def facts_health(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Each fact must be non-empty; plus an 'all' row with the number of empty facts."""
    per = _union([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"),
                                                                 "rows")
                  for name, df in facts.items()])
    per = per.select("table_name", "rows", (F.col("rows") > 0).alias("healthy"),
                     F.when(F.col("rows") > 0, labels.null_string()).otherwise("empty").alias("issue"))
    total = per.agg(F.sum("rows").cast("bigint").alias("rows"),
                    F.count_if(~F.col("healthy")).alias("empty"))
    total = total.select(F.lit("all").alias("table_name"), "rows",
                         (F.col("empty") == 0).alias("healthy"),
                         F.col("empty").cast("string").alias("issue"))
    return per.unionByName(total)


def validate_export(facts: Mapping[str, DataFrame],
                    minimum: Mapping[str, int] = config.MIN_EXPORT_ROWS) -> DataFrame:
    """Health figures of the written facts with PASS/FAIL on minimum row counts."""
    parts = []
    for name, df in facts.items():
        measure = MEASURES[name]
        thresholds = (F.lit(None).cast("bigint") if name == config.FACT_PRIMARY
                      else F.countDistinct("threshold"))
        counts = {"nulls": F.count_if(F.col(measure).isNull())}
        tropical = F.lit(None).cast("bigint")
        if name == config.FACT_PRIMARY:
            counts["tropical"], tropical = F.count_if(F.col("is_tropical")), _total("tropical")
        one = _grouped(df, **counts).agg(
            _total("rows").alias("total_rows"), F.countDistinct("country").alias("countries"),
            F.countDistinct("year").alias("years"), thresholds.alias("thresholds"),
            tropical.alias("tropical_rows"), _total("nulls").alias("nulls"))
        parts.append(one.select(
            F.lit(name).alias("table_name"), "total_rows", "countries", "years", "thresholds",
            "tropical_rows", "nulls",
            F.when(F.col("total_rows") > int(minimum[name]), "PASS").otherwise("FAIL")
            .alias("validation")))
    return _union(parts)


def transform_stats(facts: Mapping[str, DataFrame], inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Rows in and out, distinct countries and years, NULLs and status counts per build."""
    parts = []
    for name, df in facts.items():
        counts = {"null_values": F.count_if(F.col(MEASURES[name]).isNull())}
        aggs = [_total("rows").alias("output_rows"),
                F.countDistinct("country").alias("unique_countries"),
                F.countDistinct("year").alias("unique_years"),
                _total("null_values").alias("null_values")]
        stats = ["input_rows", "output_rows", "unique_countries", "unique_years", "null_values"]
        if name == config.FACT_LOSS:
            aggs.append(F.countDistinct("threshold").alias("unique_thresholds"))
            stats.append("unique_thresholds")
        if name == config.FACT_PRIMARY:
            counts["tropical"] = F.count_if(F.col("is_tropical"))
            aggs.append(F.countDistinct(F.when(F.col("tropical") > 0, F.col("country")))
                        .alias("tropical_countries"))
            stats.append("tropical_countries")
        if name == config.FACT_CARBON:
            for status in ("SINK", "SOURCE", "NEUTRAL"):
                stat = f"{status.lower()}_rows"
                counts[stat] = F.count_if(F.col("carbon_flux_status") == status)
                aggs.append(_total(stat).alias(stat))
                stats.append(stat)
        out = _grouped(df, **counts).agg(*aggs).withColumn("table_name", F.lit(name))
        rows_in = (inputs[name].agg(F.count(F.lit(1)).alias("input_rows"))
                   .withColumn("table_name", F.lit(name)))
        one = out.join(rows_in, "table_name")
        parts.append(_stat_rows(one, name, stats))
    return _union(parts)


def dataset_summary(facts: Mapping[str, DataFrame], members: DataFrame) -> DataFrame:
    """One line per fact: rows, year span, countries, member countries, thresholds."""
    names = members.select(F.col("country").alias("__member")).dropDuplicates()
    parts = []
    for name, df in facts.items():
        marked = _grouped(df).join(names, F.col("country") == F.col("__member"), "left")
        one = marked.agg(
            _total("rows").alias("rows"), F.min("year").alias("min_year"),
            F.max("year").alias("max_year"), F.countDistinct("country").alias("countries"),
            F.countDistinct("__member").alias("member_countries"),
            F.array_join(F.array_sort(F.collect_set("threshold")).cast("array<string>"), ",")
            .alias("thresholds"))
        parts.append(one.select(F.lit(name).alias("table_name"), "rows", "min_year", "max_year",
                                "countries", "member_countries", "thresholds"))
    return _union(parts)


def latest_period(facts: Mapping[str, DataFrame]) -> DataFrame:
    return _union([df.agg(F.max("year").alias("latest_year"),
                          F.max(F.when(F.col(MEASURES[name]).isNotNull(), F.col("year")))
                          .alias("latest_year_with_data"))
                   .select(F.lit(name).alias("table_name"), "latest_year", "latest_year_with_data")
                   for name, df in facts.items()])


def distinct_tiers(facts: Mapping[str, DataFrame]) -> DataFrame:
    return _union([df.groupBy("threshold").agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("table_name"), "threshold", "rows")
                   for name, df in facts.items()])


def stats_adhoc(df: DataFrame, measure: str, group_by: Sequence[str],
                conditions: Mapping[str, object] | None = None) -> DataFrame:
    """sum/avg/max/min/count of a measure per group, after conjunctive filters."""
    v = F.col(measure)
    rows = filter_conditions(df, conditions or {})
    return rows.groupBy(*group_by).agg(
        F.sum(v).alias("sum_value"), F.avg(v).alias("avg_value"), F.max(v).alias("max_value"),
        F.min(v).alias("min_value"), F.count(v).alias("count_value"),
        F.count(F.lit(1)).alias("rows"))


def country_panel(lf: DataFrame, **more: Column) -> DataFrame:
    """Country-level panel rolled up from the units, with rate and flag of the sums.

    ``more`` names further aggregates to take in the same pass.
    """
    agg = lf.groupBy("country", "year", "threshold").agg(
        F.sum("tree_cover_loss_ha").alias("tree_cover_loss_ha"),
        F.sum("extent_2000_ha").alias("extent_2000_ha"),
        F.sum("extent_2010_ha").alias("extent_2010_ha"), F.sum("area_ha").alias("area_ha"),
        F.count(F.lit(1)).alias("units"), *[c.alias(name) for name, c in more.items()])
    loss = F.col("tree_cover_loss_ha")
    return agg.select("country", "year", "threshold", "tree_cover_loss_ha", "extent_2000_ha",
                      "extent_2010_ha", "area_ha", "units",
                      labels.percent_of(loss, F.col("extent_2000_ha")).alias("loss_rate_pct"),
                      labels.quality_flag(loss).alias("data_quality_flag"), *more)


def rate_quantiles(lf: DataFrame, threshold: int = config.DEFAULT_THRESHOLD,
                   quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                   accuracy: int = 10000) -> DataFrame:
    """Approximate loss-rate quantiles of the units of each country.

    ``percentile_approx`` keeps a mergeable quantile summary per country, built
    partially on every task, so a country holding a large share of all rows is
    never sorted in one place.  With accuracy 10000 the rank error is at most
    1/10000 of the country's rows; every reported value is an observed value.
    """
    rate = F.col("loss_rate_pct")
    rows = lf.filter((F.col("threshold") == threshold) & rate.isNotNull())
    agg = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(rate, [float(q) for q in quantiles], int(accuracy)).alias("q"))
    names = ["p" + str(q).split(".")[1].ljust(2, "0") for q in quantiles]
    return agg.select("country", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


# ------------------------------------------------- reference SQL (DuckDB dialect)

def _facts_sql(body: str) -> str:
    from canopy.plans.facts import with_facts
    return with_facts(body)


_FACT_SOURCES = (("fact_tree_cover_loss", "lf", "tree_cover_loss_ha"),
                 ("fact_primary_forest", "pf", "primary_forest_loss_ha"),
                 ("fact_carbon", "cf", "carbon_emissions_mg_co2e"))

TABLE_STATS_SQL = _facts_sql("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT country) AS countries, "
    f"count(DISTINCT year) AS years FROM {v}" for t, v, _ in _FACT_SOURCES))

FACTS_HEALTH_SQL = _facts_sql("WITH t AS (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {v}" for t, v, _ in _FACT_SOURCES) + """)
SELECT table_name, rows, rows > 0 AS healthy, CASE WHEN rows > 0 THEN NULL ELSE 'empty' END AS issue
FROM t
UNION ALL
SELECT 'all', CAST(sum(rows) AS BIGINT), count(*) FILTER (WHERE rows = 0) = 0,
       CAST(count(*) FILTER (WHERE rows = 0) AS VARCHAR)
FROM t""")

VALIDATE_EXPORT_SQL = _facts_sql("""
SELECT 'fact_tree_cover_loss' AS table_name, count(*) AS total_rows,
       count(DISTINCT country) AS countries, count(DISTINCT year) AS years,
       count(DISTINCT threshold) AS thresholds, CAST(NULL AS BIGINT) AS tropical_rows,
       count(*) FILTER (WHERE tree_cover_loss_ha IS NULL) AS nulls,
       CASE WHEN count(*) > 30000 THEN 'PASS' ELSE 'FAIL' END AS validation
FROM lf
UNION ALL
SELECT 'fact_primary_forest', count(*), count(DISTINCT country), count(DISTINCT year), NULL,
       count(*) FILTER (WHERE is_tropical), count(*) FILTER (WHERE primary_forest_loss_ha IS NULL),
       CASE WHEN count(*) > 1500 THEN 'PASS' ELSE 'FAIL' END
FROM pf
UNION ALL
SELECT 'fact_carbon', count(*), count(DISTINCT country), count(DISTINCT year),
       count(DISTINCT threshold), NULL, count(*) FILTER (WHERE carbon_emissions_mg_co2e IS NULL),
       CASE WHEN count(*) > 10000 THEN 'PASS' ELSE 'FAIL' END
FROM cf""")

TRANSFORM_STATS_SQL = _facts_sql("""
SELECT 'fact_tree_cover_loss' AS table_name,
       unnest(['input_rows', 'output_rows', 'unique_countries', 'unique_years', 'null_values',
               'unique_thresholds']) AS stat,
       unnest([(SELECT count(*) FROM loss_sheet), count(*), count(DISTINCT country),
               count(DISTINCT year), count(*) FILTER (WHERE tree_cover_loss_ha IS NULL),
               count(DISTINCT threshold)]) AS value
FROM lf
UNION ALL
SELECT 'fact_primary_forest',
       unnest(['input_rows', 'output_rows', 'unique_countries', 'unique_years', 'null_values',
               'tropical_countries']),
       unnest([(SELECT count(*) FROM primary_sheet), count(*), count(DISTINCT country),
               count(DISTINCT year), count(*) FILTER (WHERE primary_forest_loss_ha IS NULL),
               count(DISTINCT country) FILTER (WHERE is_tropical)])
FROM pf
UNION ALL
SELECT 'fact_carbon',
       unnest(['input_rows', 'output_rows', 'unique_countries', 'unique_years', 'null_values',
               'sink_rows', 'source_rows', 'neutral_rows']),
       unnest([(SELECT count(*) FROM carbon_sheet
                WHERE umd_tree_cover_density_2000_threshold IN (30, 50, 75)),
               count(*), count(DISTINCT country), count(DISTINCT year),
               count(*) FILTER (WHERE carbon_emissions_mg_co2e IS NULL),
               count(*) FILTER (WHERE carbon_flux_status = 'SINK'),
               count(*) FILTER (WHERE carbon_flux_status = 'SOURCE'),
               count(*) FILTER (WHERE carbon_flux_status = 'NEUTRAL')])
FROM cf""")

DATASET_SUMMARY_SQL = _facts_sql("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, min(year) AS min_year, max(year) AS max_year, "
    f"count(DISTINCT country) AS countries, count(DISTINCT country) FILTER "
    f"(WHERE country IN (SELECT country FROM member_list)) AS member_countries, "
    f"array_to_string(list_sort(list(DISTINCT threshold) FILTER (WHERE threshold IS NOT NULL)), ',')"
    f" AS thresholds FROM {v}" for t, v, _ in _FACT_SOURCES))

LATEST_PERIOD_SQL = _facts_sql("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, max(year) AS latest_year, "
    f"max(year) FILTER (WHERE {m} IS NOT NULL) AS latest_year_with_data FROM {v}"
    for t, v, m in _FACT_SOURCES))

DISTINCT_TIERS_SQL = _facts_sql("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, threshold, count(*) AS rows FROM {v} GROUP BY threshold"
    for t, v, _ in _FACT_SOURCES))

STATS_ADHOC_SQL = _facts_sql("""
SELECT year, threshold, sum(tree_cover_loss_ha) AS sum_value, avg(tree_cover_loss_ha) AS avg_value,
       max(tree_cover_loss_ha) AS max_value, min(tree_cover_loss_ha) AS min_value,
       count(tree_cover_loss_ha) AS count_value, count(*) AS rows
FROM lf WHERE threshold IN (30, 50) GROUP BY year, threshold""")

COUNTRY_PANEL_SQL = _facts_sql("""
WITH a AS (SELECT country, year, threshold, sum(tree_cover_loss_ha) AS tree_cover_loss_ha,
                  sum(extent_2000_ha) AS extent_2000_ha, sum(extent_2010_ha) AS extent_2010_ha,
                  sum(area_ha) AS area_ha, count(*) AS units
           FROM lf GROUP BY country, year, threshold)
SELECT *, CASE WHEN extent_2000_ha > 0 THEN tree_cover_loss_ha * 100.0 / extent_2000_ha END
         AS loss_rate_pct,
       CASE WHEN tree_cover_loss_ha IS NULL THEN NULL WHEN tree_cover_loss_ha = 0 THEN 'ZERO'
            WHEN tree_cover_loss_ha < 0 THEN 'INVALID' ELSE 'VALID' END AS data_quality_flag
FROM a""")


def _sheet_columns():
    from canopy.sources.sheets import SHEETS
    return {name: [(f.name, f.dataType.simpleString()) for f in spec.schema.fields]
            for name, spec in SHEETS.items()}


def _null_list(cols) -> str:
    return "[" + ", ".join(f"count(*) FILTER (WHERE \"{c}\" IS NULL)" for c in cols) + "]"


def _names(cols) -> str:
    return "[" + ", ".join(f"'{c}'" for c in cols) + "]"


def _profile_wide_sql() -> str:
    from canopy.sources.sheets import SHEETS
    parts = []
    for name, cols in _sheet_columns().items():
        spec = SHEETS[name]
        names = [c for c, _ in cols]
        years = []
        for c in names:
            m = spec.year_pattern.match(c)
            years.append(m.group(1) if m else "CAST(NULL AS INTEGER)")
        parts.append(f"SELECT '{name}' AS table_name, unnest({_names(names)}) AS column_name, "
                     f"unnest([{', '.join(years)}]) AS year, unnest({_null_list(names)}) AS nulls, "
                     f"count(*) AS rows FROM {name}")
    return "\nUNION ALL\n".join(parts)


def _null_keys_sql() -> str:
    keys = {"loss_sheet": ["country", "subnational1", "subnational2", "threshold"],
            "primary_sheet": ["country", "subnational1", "subnational2"],
            "carbon_sheet": ["country", "subnational1", "subnational2",
                             "umd_tree_cover_density_2000_threshold"]}
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, unnest({_names(k)}) AS column_name, "
        f"unnest({_null_list(k)}) AS nulls FROM {t}" for t, k in keys.items())


def _numeric_profile_sql() -> str:
    parts = []
    for name, cols in _sheet_columns().items():
        num = [(c, t) for c, t in cols if t in ("int", "double")][:10]
        parts.append(
            f"SELECT '{name}' AS table_name, unnest({_names([c for c, _ in num])}) AS column_name, "
            f"unnest({_names([t for _, t in num])}) AS data_type, "
            f"unnest({_null_list([c for c, _ in num])}) AS nulls, "
            f"unnest([{', '.join(f'CAST(min({c}) AS DOUBLE)' for c, _ in num)}]) AS min_value, "
            f"unnest([{', '.join(f'CAST(max({c}) AS DOUBLE)' for c, _ in num)}]) AS max_value, "
            f"unnest([{', '.join(f'CAST(avg({c}) AS DOUBLE)' for c, _ in num)}]) AS mean_value "
            f"FROM {name}")
    return "\nUNION ALL\n".join(parts)


_FACT_TYPES = {
    "lf": [("country", "s"), ("subnational1", "s"), ("subnational2", "s"), ("year", "n"),
           ("threshold", "n"), ("tree_cover_loss_ha", "n"), ("extent_2000_ha", "n"),
           ("extent_2010_ha", "n"), ("gain_2000_2012_ha", "n"), ("area_ha", "n"),
           ("loss_rate_pct", "n"), ("data_quality_flag", "s")],
    "pf": [("country", "s"), ("subnational1", "s"), ("subnational2", "s"), ("year", "n"),
           ("threshold", "n"), ("primary_forest_loss_ha", "n"), ("is_tropical", "b"),
           ("loss_status", "s")],
    "cf": [("country", "s"), ("subnational1", "s"), ("subnational2", "s"), ("year", "n"),
           ("threshold", "n"), ("carbon_emissions_mg_co2e", "n"), ("carbon_emissions_annual_avg", "n"),
           ("carbon_removals_annual_avg", "n"), ("carbon_net_flux_annual_avg", "n"),
           ("carbon_density_mg_c_ha", "n"), ("carbon_flux_status", "s")],
}


def _completeness_row(table: str, source: str, cols, numeric) -> str:
    nulls = " + ".join(f"count(*) FILTER (WHERE \"{c}\" IS NULL)" for c in cols)
    nnum = " + ".join(f"count(*) FILTER (WHERE \"{c}\" IS NULL)" for c in numeric) or "0"
    num_expr = (f"CASE WHEN count(*) * {len(numeric)} > 0 THEN 1.0 - ({nnum}) / "
                f"(count(*) * {len(numeric)}) ELSE 0.0 END") if numeric else "1.0"
    return (f"SELECT '{table}' AS table_name, CASE WHEN count(*) * {len(cols)} > 0 THEN "
            f"1.0 - ({nulls}) / (count(*) * {len(cols)}) ELSE 0.0 END AS completeness_all, "
            f"{num_expr} AS completeness_numeric FROM {source}")


def _completeness_sql() -> str:
    parts = [_completeness_row(name, name, [c for c, _ in cols],
                               [c for c, t in cols if t in ("int", "double")])
             for name, cols in _sheet_columns().items()]
    for t, v, _ in _FACT_SOURCES:
        cols = _FACT_TYPES[v]
        parts.append(_completeness_row(t, v, [c for c, _ in cols], [c for c, k in cols if k == "n"]))
    return "\nUNION ALL\n".join(parts)


_CLEANED = "trim(coalesce(a.canonical, s.country), ' ')"


def _dup_keys_sql() -> str:
    sheets = (("loss_sheet", "threshold"), ("primary_sheet", None),
              ("carbon_sheet", "umd_tree_cover_density_2000_threshold"))
    parts = []
    for name, thr in sheets:
        t = thr if thr else "CAST(NULL AS INTEGER)"
        parts.append(f"""
SELECT '{name}' AS table_name, country, subnational1, subnational2, threshold, rows, distinct_rows
FROM (
  SELECT country, subnational1, subnational2, {t} AS threshold, count(*) AS rows
  FROM (SELECT s.* REPLACE ({_CLEANED} AS country) FROM {name} s
        LEFT JOIN name_aliases a ON s.country = a.alias)
  GROUP BY ALL) r
JOIN (
  SELECT country, subnational1, subnational2, {t} AS threshold, count(*) AS distinct_rows
  FROM (SELECT DISTINCT s.* REPLACE ({_CLEANED} AS country) FROM {name} s
        LEFT JOIN name_aliases a ON s.country = a.alias)
  GROUP BY ALL) d
USING (country, subnational1, subnational2, threshold)
WHERE rows > 1""".replace("USING (country, subnational1, subnational2, threshold)",
                          "ON r.country = d.country AND r.subnational1 = d.subnational1 AND "
                          "r.subnational2 = d.subnational2 AND "
                          "r.threshold IS NOT DISTINCT FROM d.threshold")
                     .replace("SELECT '" + name + "' AS table_name, country, subnational1, "
                              "subnational2, threshold,",
                              "SELECT '" + name + "' AS table_name, r.country, r.subnational1, "
                              "r.subnational2, r.threshold,"))
    return "\nUNION ALL\n".join(parts)


def _clean_summary_sql() -> str:
    parts = []
    for name in ("loss_sheet", "primary_sheet", "carbon_sheet"):
        neg = ("count(*) FILTER (WHERE s.extent_2000_ha < 0)" if name == "loss_sheet"
               else "CAST(0 AS BIGINT)")
        parts.append(
            f"SELECT '{name}' AS table_name, count(DISTINCT s.country) AS raw_names, "
            f"count(DISTINCT {_CLEANED}) AS clean_names, "
            f"count(DISTINCT s.country) - count(DISTINCT {_CLEANED}) AS names_merged, "
            f"count(*) FILTER (WHERE a.canonical IS NOT NULL) AS aliased_rows, "
            f"count(*) FILTER (WHERE {_CLEANED} <> coalesce(a.canonical, s.country)) AS trimmed_rows, "
            f"{neg} AS negatives_nulled, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows "
            f"FROM {name} s LEFT JOIN name_aliases a ON s.country = a.alias")
    return "\nUNION ALL\n".join(parts)


PROFILE_WIDE_SQL = _profile_wide_sql()
NULL_KEYS_SQL = _null_keys_sql()
NUMERIC_PROFILE_SQL = _numeric_profile_sql()
COMPLETENESS_SQL = _facts_sql(_completeness_sql())
DUP_KEYS_SQL = _dup_keys_sql()
CLEAN_SUMMARY_SQL = _clean_summary_sql()
