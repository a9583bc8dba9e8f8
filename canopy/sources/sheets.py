"""Declared schemas and readers of the delivered inputs.

The three wide sheets hold one row per administrative unit (and threshold) and
one column per year.  They are read with a declared schema: only declared
columns that the file actually has are read, with the declared types, so a
sheet that lacks optional columns still loads, while a sheet without its
country column or without any year column is rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from canopy import config

STRING = T.StringType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()


@dataclass(frozen=True)
class SheetSpec:
    """Layout of one wide sheet."""

    name: str
    id_columns: tuple[tuple[str, T.DataType], ...]
    static_columns: tuple[tuple[str, T.DataType], ...]
    year_template: str  # column name with {year} in place of the four digits
    years: tuple[int, ...]
    threshold_column: str | None

    def year_column(self, year: int) -> str:
        return self.year_template.format(year=year)

    @property
    def year_pattern(self) -> re.Pattern:
        head, tail = self.year_template.split("{year}")
        return re.compile("^" + re.escape(head) + r"(\d{4})" + re.escape(tail) + "$")

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(n, t, True) for n, t in self.id_columns + self.static_columns]
        fields += [T.StructField(self.year_column(y), DOUBLE, True) for y in self.years]
        return T.StructType(fields)


UNIT_COLUMNS = (("country", STRING), ("subnational1", STRING), ("subnational2", STRING))

LOSS_SHEET = SheetSpec(
    name="loss_sheet",
    id_columns=UNIT_COLUMNS + (("threshold", INT),),
    static_columns=(("area_ha", DOUBLE), ("extent_2000_ha", DOUBLE),
                    ("extent_2010_ha", DOUBLE), ("gain_2000_2012_ha", DOUBLE)),
    year_template="tc_loss_ha_{year}",
    years=config.LOSS_YEARS,
    threshold_column="threshold",
)

PRIMARY_SHEET = SheetSpec(
    name="primary_sheet",
    id_columns=UNIT_COLUMNS,
    static_columns=(),
    year_template="tc_loss_ha_{year}",
    years=config.PRIMARY_YEARS,
    threshold_column=None,
)

CARBON_SHEET = SheetSpec(
    name="carbon_sheet",
    id_columns=UNIT_COLUMNS + (("umd_tree_cover_density_2000_threshold", INT),),
    static_columns=(("gfw_forest_carbon_gross_emissions_mg_co2e_yr", DOUBLE),
                    ("gfw_forest_carbon_gross_removals_mg_co2_yr", DOUBLE),
                    ("gfw_forest_carbon_net_flux_mg_co2e_yr", DOUBLE),
                    ("avg_gfw_aboveground_carbon_stocks_2000_mg_c_ha", DOUBLE)),
    year_template="gfw_forest_carbon_gross_emissions_{year}_mg_co2e",
    years=config.CARBON_YEARS,
    threshold_column="umd_tree_cover_density_2000_threshold",
)

SHEETS = {s.name: s for s in (LOSS_SHEET, PRIMARY_SHEET, CARBON_SHEET)}

REVISIONS_SCHEMA = T.StructType([
    T.StructField("revision_id", T.LongType(), True),
    T.StructField("delivered_at", T.TimestampType(), True),
    T.StructField("country", STRING, True),
    T.StructField("subnational1", STRING, True),
    T.StructField("subnational2", STRING, True),
    T.StructField("threshold", INT, True),
    T.StructField("year", INT, True),
    T.StructField("tree_cover_loss_ha", DOUBLE, True),
    T.StructField("batch", STRING, True),
])

MEMBER_SCHEMA = T.StructType([T.StructField("country", STRING, True)])
ALIAS_SCHEMA = T.StructType([T.StructField("alias", STRING, True),
                             T.StructField("canonical", STRING, True)])


class SheetError(ValueError):
    """A delivered sheet cannot be used for a build."""


def table_path(source_dir: str, name: str) -> str:
    """Location of a delivered table: ``<source_dir>/<name>.parquet``."""
    return source_dir.rstrip("/") + "/" + name + ".parquet"


def read_sheet(spark: SparkSession, source_dir: str, spec: SheetSpec) -> DataFrame:
    """Read one wide sheet with its declared schema.

    Only the file footer is consulted to learn which declared columns exist;
    the data itself is read lazily.  Raises SheetError when the country column
    or every year column is missing.
    """
    path = table_path(source_dir, spec.name)
    present = set(spark.read.parquet(path).columns)
    if "country" not in present:
        raise SheetError(f"{spec.name}: column 'country' is missing")
    if not any(spec.year_column(y) in present for y in spec.years):
        raise SheetError(f"{spec.name}: no year column matching {spec.year_template}")
    schema = T.StructType([f for f in spec.schema.fields if f.name in present])
    return spark.read.schema(schema).parquet(path)


def raw_sheet(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A sheet exactly as delivered, with the file's own schema (for profiles)."""
    return spark.read.parquet(table_path(source_dir, name))


def present_years(df: DataFrame, spec: SheetSpec) -> list[int]:
    """Declared years whose column the frame has."""
    cols = set(df.columns)
    return [y for y in spec.years if spec.year_column(y) in cols]


def read_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(REVISIONS_SCHEMA).parquet(table_path(source_dir, "loss_revisions"))


def read_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(MEMBER_SCHEMA).parquet(table_path(source_dir, "member_list"))


def read_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(ALIAS_SCHEMA).parquet(table_path(source_dir, "name_aliases"))
