"""Building the three long facts and the two dimensions from the wide sheets.

* loss fact (LF): one row per unit, year and threshold, with the loss rate and
  a quality flag;
* primary fact (PF): one row per unit and year at threshold 30, with the
  member flag and a loss status;
* carbon fact (CF): one row per unit, year and threshold 30/50/75, with the
  sink/source status.

All three share the same steps: clean country names on the wide rows (a
broadcast lookup), resolve duplicates on the wide rows in one partially-aggregated
shuffle, then unpivot the year columns without a further one. Identical rows count
once; a key and year with differing values is left out and its rows go to a
quarantine frame.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy import config
from canopy.functions import labels
from canopy.functions.names import clean_country
from canopy.operators.dedup import resolve_columns
from canopy.operators.reshape import unpivot_years
from canopy.operators.sieve import PASSES, mark_passing
from canopy.session import checkpoint_root
from canopy.sources import sheets
from canopy.sources.sheets import CARBON_SHEET, LOSS_SHEET, PRIMARY_SHEET, SheetSpec

UNIT = ["country", "subnational1", "subnational2"]

LOSS_KEY = UNIT + ["year", "threshold"]
LOSS_VALUES = ["tree_cover_loss_ha", "extent_2000_ha", "extent_2010_ha", "gain_2000_2012_ha",
               "area_ha"]
LOSS_COLUMNS = LOSS_KEY + LOSS_VALUES + ["loss_rate_pct", "data_quality_flag"]

PRIMARY_KEY = UNIT + ["year"]
PRIMARY_COLUMNS = PRIMARY_KEY + ["threshold", "primary_forest_loss_ha", "is_tropical",
                                 "loss_status"]

CARBON_KEY = UNIT + ["year", "threshold"]
CARBON_VALUES = ["carbon_emissions_mg_co2e", "carbon_emissions_annual_avg",
                 "carbon_removals_annual_avg", "carbon_net_flux_annual_avg",
                 "carbon_density_mg_c_ha"]
CARBON_COLUMNS = CARBON_KEY + CARBON_VALUES + ["carbon_flux_status"]
# Carbon sheet column -> carbon fact column, for the per-unit yearly averages.
CARBON_RENAMES = {
    "gfw_forest_carbon_gross_emissions_mg_co2e_yr": "carbon_emissions_annual_avg",
    "gfw_forest_carbon_gross_removals_mg_co2_yr": "carbon_removals_annual_avg",
    "gfw_forest_carbon_net_flux_mg_co2e_yr": "carbon_net_flux_annual_avg",
    "avg_gfw_aboveground_carbon_stocks_2000_mg_c_ha": "carbon_density_mg_c_ha",
}


def _with_declared(df: DataFrame, spec: SheetSpec) -> DataFrame:
    """Add declared id/static columns the sheet lacks, as typed NULLs."""
    missing = {n: F.lit(None).cast(t) for n, t in spec.id_columns + spec.static_columns
               if n not in df.columns}
    return df.withColumns(missing) if missing else df


def _year_columns(df: DataFrame, spec: SheetSpec) -> dict[int, str]:
    return {y: spec.year_column(y) for y in sheets.present_years(df, spec)}


@dataclass(frozen=True)
class WideRows:
    """Cleaned wide rows and how their year columns become the long rows of a fact."""

    rows: DataFrame
    key: list[str]
    shared: list[str]
    year_columns: dict[int, str]
    value: str

    def of_years(self, years) -> WideRows:
        """The same rows with the columns of some years only (None: all)."""
        if years is None:
            return self
        return replace(self, year_columns={y: c for y, c in self.year_columns.items()
                                           if y in set(years)})

    def _resolved_wide(self) -> DataFrame:
        return resolve_columns(self.rows, self.key, self.shared, self.year_columns)

    def _nothing(self) -> DataFrame:
        return self.rows.select(*self.key, *self.shared, F.lit(None).cast("int").alias("year"),
                                labels.null_double().alias(self.value)).filter(F.lit(False))

    def _hashed(self) -> DataFrame:
        return self.rows.withColumn("__hash", F.xxhash64(*self.key))

    def _repeated_hashes(self) -> DataFrame:
        """The hashes that several rows have."""
        return (self._hashed().groupBy("__hash").agg(F.count(F.lit(1)).alias("__rows"))
                .filter(F.col("__rows") > 1).select("__hash"))

    @cached_property
    def _marked(self) -> DataFrame:
        """The rows, marked where another row may have the same key.

        Only hashes of the keys are shuffled to find out. This runs at once, as the number of
        repeated keys sets the size of the sieve.
        """
        checkpoint_root(self.rows.sparkSession)
        repeated = self._repeated_hashes().checkpoint()
        return mark_passing(self._hashed(), repeated, ["__hash"], repeated.count()).drop("__hash")

    def _repeated(self) -> WideRows:
        """The rows that share their key, and a few others."""
        return replace(self, rows=self._marked.where(PASSES).drop(PASSES))

    def resolved(self, for_writing: bool = False) -> DataFrame:
        """One long row per key and year whose wide rows agree.

        ``for_writing`` puts the rows of each unit side by side, so that files repeat little. It
        is done before the unpivot, when there is one row for all years. Rows that are alone
        with their key have nothing to agree with, so only the others are compared.
        """
        if not self.year_columns:
            return self._nothing()
        if for_writing:
            # Two plain lists take a third of the room of one list of pairs.
            years = sorted(self.year_columns)
            alone = self._marked.where(~F.col(PASSES)).select(
                *self.key, *self.shared, F.array(*map(F.lit, years)).alias("label"),
                F.array(*[F.col(self.year_columns[y]) for y in years]).alias("value"))
            compared = self._repeated()._resolved_wide().select(
                *self.key, *self.shared, F.col("agreed")["label"].alias("label"),
                F.col("agreed")["value"].alias("value"))
            wide = (alone.unionByName(compared).hint("rebalance", *map(F.col, UNIT))
                    .sortWithinPartitions(*self.key))
            cells = F.arrays_zip("label", "value")
        else:
            wide, cells = self._resolved_wide(), F.col("agreed")
        return (wide.select(*self.key, *self.shared, F.inline(cells))
                .select(*self.key, *self.shared, F.col("label").alias("year"),
                        F.col("value").alias(self.value)))

    def conflicting(self, for_writing: bool = False) -> DataFrame:
        """The long rows, copies included, of each key and year whose wide rows differ.

        Only keys with several rows can differ. They are found from a hash of the key columns,
        so that the values of nearly all other rows are neither compared nor shuffled.
        ``for_writing`` takes those that were found for the fact.
        """
        if not self.year_columns:
            return self._nothing()
        marked_key = [F.col(k).alias("__" + k) for k in self.key]
        same_key = [F.col(k).eqNullSafe(F.col("__" + k)) for k in self.key]
        several = self._repeated() if for_writing else replace(
            self, rows=self._hashed().join(self._repeated_hashes(), "__hash", "left_semi")
            .drop("__hash"))
        keys = (several._resolved_wide().filter(F.size("differing") > 0)
                .select(*marked_key, F.col("differing").alias("__years")))
        suspects = several.rows.join(keys, same_key, "inner")
        ids = self.key + self.shared
        return (unpivot_years(suspects, self.year_columns, ids + ["__years"], self.value)
                .filter(F.array_contains("__years", F.col("year")))
                .select(*ids, "year", self.value))


def _known(years) -> list[int]:
    """The years of a selection; an empty fact has None for its latest year, which selects none."""
    return sorted({int(y) for y in years if y is not None})


def member_lookup(members: DataFrame) -> DataFrame:
    """Member names with a marker column, one row per name."""
    return members.select(F.col("country").alias("__member")).dropDuplicates()


def mark_members(df: DataFrame, members: DataFrame, flag: str = "is_tropical") -> DataFrame:
    """Add ``flag``: the country equals a member name exactly."""
    lookup = member_lookup(members)
    return (df.join(lookup, df["country"] == lookup["__member"], "left")
              .withColumn(flag, F.col("__member").isNotNull())
              .drop("__member"))


# --------------------------------------------------------------------- loss fact

def loss_rows(sheet: DataFrame, aliases: DataFrame) -> WideRows:
    """Cleaned rows of the loss sheet; a negative extent is NULL."""
    df = _with_declared(clean_country(sheet, aliases), LOSS_SHEET)
    df = df.withColumn("extent_2000_ha",
                       F.when(F.col("extent_2000_ha") < 0, labels.null_double())
                        .otherwise(F.col("extent_2000_ha")))
    return WideRows(df, UNIT + ["threshold"], LOSS_VALUES[1:], _year_columns(df, LOSS_SHEET),
                    LOSS_VALUES[0])


def finish_loss(resolved: DataFrame) -> DataFrame:
    """Add the loss rate and quality flag to resolved loss rows."""
    loss = F.col("tree_cover_loss_ha")
    return resolved.select(
        *LOSS_KEY, *LOSS_VALUES,
        labels.percent_of(loss, F.col("extent_2000_ha")).alias("loss_rate_pct"),
        labels.quality_flag(loss).alias("data_quality_flag"))


def build_loss(sheet: DataFrame, aliases: DataFrame, years=None,
               for_writing: bool = False) -> tuple[DataFrame, DataFrame]:
    """(loss fact, quarantined rows of conflicting keys)."""
    rows = loss_rows(sheet, aliases).of_years(years)
    return (finish_loss(rows.resolved(for_writing)),
            rows.conflicting(for_writing).select(*LOSS_KEY, *LOSS_VALUES).distinct())


# ------------------------------------------------------------------ primary fact

def primary_rows(sheet: DataFrame, aliases: DataFrame) -> WideRows:
    df = _with_declared(clean_country(sheet, aliases), PRIMARY_SHEET)
    return WideRows(df, UNIT, [], _year_columns(df, PRIMARY_SHEET), "primary_forest_loss_ha")


def build_primary(sheet: DataFrame, aliases: DataFrame, members: DataFrame,
                  years=None, for_writing: bool = False) -> tuple[DataFrame, DataFrame]:
    """(primary fact, quarantined rows), each with the member flag of its country."""
    rows = primary_rows(sheet, aliases).of_years(years)
    value = F.col("primary_forest_loss_ha")
    fact = mark_members(rows.resolved(for_writing), members).select(
        *PRIMARY_KEY, F.lit(config.PRIMARY_THRESHOLD).cast("int").alias("threshold"),
        value, "is_tropical", labels.loss_status(value).alias("loss_status"))
    return fact, mark_members(rows.conflicting(for_writing).distinct(), members)


def non_member_countries(sheet: DataFrame, aliases: DataFrame, members: DataFrame) -> DataFrame:
    """Cleaned primary-sheet countries that are not members (for the build warning)."""
    cleaned = clean_country(sheet.select("country"), aliases).distinct()
    return mark_members(cleaned, members).filter(~F.col("is_tropical")).select("country")


# ------------------------------------------------------------------- carbon fact

def carbon_rows(sheet: DataFrame, aliases: DataFrame) -> WideRows:
    """Cleaned rows of the carbon sheet at the thresholds that the fact holds."""
    thr = CARBON_SHEET.threshold_column
    df = _with_declared(sheet, CARBON_SHEET)
    df = df.filter(F.col(thr).isin(list(config.CARBON_THRESHOLDS)))
    df = clean_country(df, aliases).withColumnRenamed(thr, "threshold")
    df = df.withColumnsRenamed(CARBON_RENAMES)
    return WideRows(df, UNIT + ["threshold"], CARBON_VALUES[1:], _year_columns(df, CARBON_SHEET),
                    CARBON_VALUES[0])


def build_carbon(sheet: DataFrame, aliases: DataFrame, years=None,
                 for_writing: bool = False) -> tuple[DataFrame, DataFrame]:
    rows = carbon_rows(sheet, aliases).of_years(years)
    fact = rows.resolved(for_writing).select(*CARBON_KEY, *CARBON_VALUES,
                                  labels.flux_status(F.col("carbon_net_flux_annual_avg"))
                                  .alias("carbon_flux_status"))
    return fact, rows.conflicting(for_writing).select(*CARBON_KEY, *CARBON_VALUES).distinct()


# -------------------------------------------------------------------- dimensions

def build_dim_location(lf: DataFrame, pf: DataFrame) -> DataFrame:
    """One row per country of LF or PF; member flag true when a PF row says so."""
    flags = (lf.select("country", F.lit(False).alias("flag"))
             .unionByName(pf.select("country", F.col("is_tropical").alias("flag"))))
    null = F.lit(None).cast("string")
    return (flags.groupBy("country").agg(F.max("flag").alias("is_tropical"))
            .select("country", null.alias("region"), null.alias("subregion"),
                    F.coalesce("is_tropical", F.lit(False)).alias("is_tropical"),
                    null.alias("iso_code")))


def build_dim_time(*facts: DataFrame) -> DataFrame:
    """One row per year of any fact, with decade and half-decade labels."""
    years = None
    for fact in facts:
        part = fact.select("year").distinct()
        years = part if years is None else years.unionByName(part)
    y = F.col("year")
    decade = (F.when(y.between(2000, 2009), "2000s").when(y.between(2010, 2019), "2010s")
              .when(y.between(2020, 2029), "2020s").otherwise(labels.null_string()))
    period = (F.when(y <= 2005, "Early 2000s").when(y <= 2010, "Late 2000s")
              .when(y <= 2015, "Early 2010s").when(y <= 2020, "Late 2010s")
              .otherwise("Early 2020s"))
    return years.distinct().select("year", decade.alias("decade"), period.alias("period"))


def latest_year(lf: DataFrame) -> DataFrame:
    """One-row frame ``latest_year``: the largest year of the loss fact."""
    return lf.agg(F.max("year").alias("latest_year"))


# ------------------------------------------------------------------------- panel

@dataclass
class Panel:
    """Lazily built facts of one delivery folder.

    ``source_dir`` holds ``<table>.parquet`` for the three sheets, the alias
    and member lists and the loss revisions.  Nothing is computed until a
    returned DataFrame is acted upon.
    """

    spark: SparkSession
    source_dir: str
    in_file_order: bool = False

    def for_writing(self) -> Panel:
        """The same facts with the rows of each unit side by side, as their files hold them."""
        return replace(self, in_file_order=True)

    @cached_property
    def loss_sheet(self) -> DataFrame:
        return sheets.read_sheet(self.spark, self.source_dir, LOSS_SHEET)

    @cached_property
    def primary_sheet(self) -> DataFrame:
        return sheets.read_sheet(self.spark, self.source_dir, PRIMARY_SHEET)

    @cached_property
    def carbon_sheet(self) -> DataFrame:
        return sheets.read_sheet(self.spark, self.source_dir, CARBON_SHEET)

    @cached_property
    def aliases(self) -> DataFrame:
        return sheets.read_aliases(self.spark, self.source_dir)

    @cached_property
    def members(self) -> DataFrame:
        return sheets.read_members(self.spark, self.source_dir)

    @cached_property
    def revisions(self) -> DataFrame:
        return sheets.read_revisions(self.spark, self.source_dir)

    @cached_property
    def _loss(self) -> tuple[DataFrame, DataFrame]:
        return build_loss(self.loss_sheet, self.aliases, None, self.in_file_order)

    @cached_property
    def _primary(self) -> tuple[DataFrame, DataFrame]:
        return build_primary(self.primary_sheet, self.aliases, self.members, None,
                             self.in_file_order)

    @cached_property
    def _carbon(self) -> tuple[DataFrame, DataFrame]:
        return build_carbon(self.carbon_sheet, self.aliases, None, self.in_file_order)

    @property
    def lf(self) -> DataFrame:
        return self._loss[0]

    def loss_fact(self, years=None) -> DataFrame:
        """The loss fact, restricted to ``years`` by reading only their columns."""
        if years is None:
            return self.lf
        return build_loss(self.loss_sheet, self.aliases, _known(years), self.in_file_order)[0]

    def primary_fact(self, years=None) -> DataFrame:
        if years is None:
            return self.pf
        return build_primary(self.primary_sheet, self.aliases, self.members,
                             _known(years), self.in_file_order)[0]

    def carbon_fact(self, years=None) -> DataFrame:
        if years is None:
            return self.cf
        return build_carbon(self.carbon_sheet, self.aliases, _known(years),
                            self.in_file_order)[0]

    @cached_property
    def latest_loss_year(self) -> int | None:
        """The largest year of the loss fact, the default year of the tools; None if it is empty.

        Nearly always the rows of a single sub-region already have a row of the fact in the
        newest year column, which settles it. Only if they all conflict is the fact of a year
        built to see whether it has rows.
        """
        years = sorted(sheets.present_years(self.loss_sheet, LOSS_SHEET), reverse=True)
        place = [c for c in ("subnational1", "subnational2", "threshold")
                 if c in self.loss_sheet.columns]
        one = self.loss_sheet.select(*place).first() if years else None
        if one is None:
            return None
        near = self.loss_sheet.filter(reduce(
            lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(one[c])) for c in place], F.lit(True)))
        if not build_loss(near, self.aliases, years[:1])[0].isEmpty():
            return years[0]
        return next((y for y in years if not self.loss_fact([y]).isEmpty()), None)

    @property
    def pf(self) -> DataFrame:
        return self._primary[0]

    @property
    def cf(self) -> DataFrame:
        return self._carbon[0]

    @property
    def loss_quarantine(self) -> DataFrame:
        return self._loss[1]

    @property
    def primary_quarantine(self) -> DataFrame:
        return self._primary[1]

    @property
    def carbon_quarantine(self) -> DataFrame:
        return self._carbon[1]

    def sheet(self, name: str) -> DataFrame:
        return {"loss_sheet": self.loss_sheet, "primary_sheet": self.primary_sheet,
                "carbon_sheet": self.carbon_sheet}[name]

    def fact(self, name: str) -> DataFrame:
        return {config.FACT_LOSS: self.lf, config.FACT_PRIMARY: self.pf,
                config.FACT_CARBON: self.cf}[name]


# ------------------------------------------------- reference SQL (DuckDB dialect)
# Common table expressions that state the three facts over the delivered
# tables; the query SQL of the other modules starts with them.

def _year_case(template: str, years) -> str:
    return "CASE y.year " + " ".join(
        f"WHEN {yr} THEN c.{template.format(year=yr)}" for yr in years) + " END"


def _year_list(template: str, years) -> str:
    return ", ".join(f"s.{template.format(year=yr)}" for yr in years)


_CLEAN = "trim(coalesce(a.canonical, s.country), ' ')"

FACTS_SQL = f"""
loss_clean AS (
  SELECT {_CLEAN} AS country, s.subnational1, s.subnational2, s.threshold, s.area_ha,
         CASE WHEN s.extent_2000_ha < 0 THEN NULL ELSE s.extent_2000_ha END AS extent_2000_ha,
         s.extent_2010_ha, s.gain_2000_2012_ha, {_year_list('tc_loss_ha_{year}', config.LOSS_YEARS)}
  FROM loss_sheet s LEFT JOIN name_aliases a ON s.country = a.alias
),
loss_long AS (
  SELECT DISTINCT c.country, c.subnational1, c.subnational2, CAST(y.year AS INTEGER) AS year,
         c.threshold, {_year_case('tc_loss_ha_{year}', config.LOSS_YEARS)} AS tree_cover_loss_ha,
         c.extent_2000_ha, c.extent_2010_ha, c.gain_2000_2012_ha, c.area_ha
  FROM loss_clean c CROSS JOIN (SELECT unnest(range(2001, 2025)) AS year) y
),
lf AS (
  SELECT country, subnational1, subnational2, year, threshold, tree_cover_loss_ha,
         extent_2000_ha, extent_2010_ha, gain_2000_2012_ha, area_ha,
         CASE WHEN extent_2000_ha > 0 THEN tree_cover_loss_ha * 100.0 / extent_2000_ha END
           AS loss_rate_pct,
         CASE WHEN tree_cover_loss_ha IS NULL THEN NULL WHEN tree_cover_loss_ha = 0 THEN 'ZERO'
              WHEN tree_cover_loss_ha < 0 THEN 'INVALID' ELSE 'VALID' END AS data_quality_flag
  FROM (SELECT *, count(*) OVER (PARTITION BY country, subnational1, subnational2, year,
                                 threshold) AS n_variants FROM loss_long)
  WHERE n_variants = 1
),
primary_clean AS (
  SELECT {_CLEAN} AS country, s.subnational1, s.subnational2,
         {_year_list('tc_loss_ha_{year}', config.PRIMARY_YEARS)}
  FROM primary_sheet s LEFT JOIN name_aliases a ON s.country = a.alias
),
primary_long AS (
  SELECT DISTINCT c.country, c.subnational1, c.subnational2, CAST(y.year AS INTEGER) AS year,
         {_year_case('tc_loss_ha_{year}', config.PRIMARY_YEARS)} AS primary_forest_loss_ha
  FROM primary_clean c CROSS JOIN (SELECT unnest(range(2002, 2025)) AS year) y
),
pf AS (
  SELECT country, subnational1, subnational2, year, CAST(30 AS INTEGER) AS threshold,
         primary_forest_loss_ha,
         country IN (SELECT country FROM member_list) AS is_tropical,
         CASE WHEN primary_forest_loss_ha IS NULL THEN 'NO_DATA'
              WHEN primary_forest_loss_ha = 0 THEN 'NO_LOSS' ELSE 'LOSS_RECORDED' END AS loss_status
  FROM (SELECT *, count(*) OVER (PARTITION BY country, subnational1, subnational2, year)
          AS n_variants FROM primary_long)
  WHERE n_variants = 1
),
carbon_clean AS (
  SELECT {_CLEAN} AS country, s.subnational1, s.subnational2,
         s.umd_tree_cover_density_2000_threshold AS threshold,
         s.gfw_forest_carbon_gross_emissions_mg_co2e_yr AS carbon_emissions_annual_avg,
         s.gfw_forest_carbon_gross_removals_mg_co2_yr AS carbon_removals_annual_avg,
         s.gfw_forest_carbon_net_flux_mg_co2e_yr AS carbon_net_flux_annual_avg,
         s.avg_gfw_aboveground_carbon_stocks_2000_mg_c_ha AS carbon_density_mg_c_ha,
         {_year_list('gfw_forest_carbon_gross_emissions_{year}_mg_co2e', config.CARBON_YEARS)}
  FROM carbon_sheet s LEFT JOIN name_aliases a ON s.country = a.alias
  WHERE s.umd_tree_cover_density_2000_threshold IN (30, 50, 75)
),
carbon_long AS (
  SELECT DISTINCT c.country, c.subnational1, c.subnational2, CAST(y.year AS INTEGER) AS year,
         c.threshold,
         {_year_case('gfw_forest_carbon_gross_emissions_{year}_mg_co2e', config.CARBON_YEARS)}
           AS carbon_emissions_mg_co2e,
         c.carbon_emissions_annual_avg, c.carbon_removals_annual_avg,
         c.carbon_net_flux_annual_avg, c.carbon_density_mg_c_ha
  FROM carbon_clean c CROSS JOIN (SELECT unnest(range(2001, 2025)) AS year) y
),
cf AS (
  SELECT country, subnational1, subnational2, year, threshold, carbon_emissions_mg_co2e,
         carbon_emissions_annual_avg, carbon_removals_annual_avg, carbon_net_flux_annual_avg,
         carbon_density_mg_c_ha,
         CASE WHEN carbon_net_flux_annual_avg < 0 THEN 'SINK'
              WHEN carbon_net_flux_annual_avg > 0 THEN 'SOURCE' ELSE 'NEUTRAL' END
           AS carbon_flux_status
  FROM (SELECT *, count(*) OVER (PARTITION BY country, subnational1, subnational2, year,
                                 threshold) AS n_variants FROM carbon_long)
  WHERE n_variants = 1
),
latest AS (SELECT max(year) AS latest_year FROM lf)
"""


def with_facts(body: str) -> str:
    """Reference SQL: the fact CTEs followed by ``body`` (which may add CTEs)."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + FACTS_SQL.strip() + ",\n" + body[5:]
    return "WITH " + FACTS_SQL.strip() + "\n" + body


LOSS_FACT_SQL = with_facts("SELECT * FROM lf")
PRIMARY_FACT_SQL = with_facts("SELECT * FROM pf")
CARBON_FACT_SQL = with_facts("SELECT * FROM cf")
DIM_LOCATION_BODY = """
dim_location AS (
SELECT country, CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS subregion,
       coalesce(bool_or(flag), false) AS is_tropical, CAST(NULL AS VARCHAR) AS iso_code
FROM (SELECT country, false AS flag FROM lf UNION ALL SELECT country, is_tropical FROM pf)
GROUP BY country)
"""
DIM_LOCATION_SQL = with_facts("WITH " + DIM_LOCATION_BODY + "SELECT * FROM dim_location")
DIM_TIME_BODY = """
dim_time AS (
SELECT year,
       CASE WHEN year BETWEEN 2000 AND 2009 THEN '2000s' WHEN year BETWEEN 2010 AND 2019 THEN '2010s'
            WHEN year BETWEEN 2020 AND 2029 THEN '2020s' END AS decade,
       CASE WHEN year <= 2005 THEN 'Early 2000s' WHEN year <= 2010 THEN 'Late 2000s'
            WHEN year <= 2015 THEN 'Early 2010s' WHEN year <= 2020 THEN 'Late 2010s'
            ELSE 'Early 2020s' END AS period
FROM (SELECT year FROM lf UNION SELECT year FROM pf UNION SELECT year FROM cf))
"""
DIM_TIME_SQL = with_facts("WITH " + DIM_TIME_BODY + "SELECT * FROM dim_time")
