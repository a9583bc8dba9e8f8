"""The facts of the newest committed build, read back from the table folder.

Questions asked repeatedly are cheaper against the written facts than against
facts derived from the sheets each time: the facts are stored partitioned by
year, so a year filter reads only that year's folder, and the build's
duplicate resolution is not redone.  The member and alias lists still come
from the delivery folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from canopy import config
from canopy.plans.facts import CARBON_COLUMNS, LOSS_COLUMNS, PRIMARY_COLUMNS
from canopy.sources import sheets
from canopy.sources.tables import TableStore


class StoredPanel:
    """Same ``lf``/``pf``/``cf``/``members`` surface as the lazily built panel."""

    def __init__(self, spark: SparkSession, store: TableStore, source_dir: str):
        self.spark = spark
        self.store = store
        self.source_dir = source_dir

    @cached_property
    def lf(self) -> DataFrame:
        return self.store.read(config.FACT_LOSS).select(*LOSS_COLUMNS)

    @cached_property
    def pf(self) -> DataFrame:
        return self.store.read(config.FACT_PRIMARY).select(*PRIMARY_COLUMNS)

    @cached_property
    def cf(self) -> DataFrame:
        return self.store.read(config.FACT_CARBON).select(*CARBON_COLUMNS)

    @cached_property
    def members(self) -> DataFrame:
        return sheets.read_members(self.spark, self.source_dir)
