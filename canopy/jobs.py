"""Job entry points: one function per question, each taking (spark, source_dir).

``source_dir`` is the delivery folder holding ``<table>.parquet`` for the
three wide sheets, the alias and member lists and the loss revisions.  Each
job builds what it needs from those tables lazily and returns a DataFrame; the
example parameters come from ``canopy.plans.examples``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.config import (CARBON_THRESHOLDS, DEFAULT_THRESHOLD, FACT_CARBON, FACT_LOSS,
                           FACT_PRIMARY)
from canopy.functions.names import clean_country
from canopy.plans import (areas, cleaning, examples, facts, history, panel_upkeep, percentiles,
                          profiles, quality, rebuild, releases, reports, revisions, spellings,
                          tools, views)
from canopy.plans.facts import CARBON_VALUES, LOSS_COLUMNS, Panel
from canopy.plans.sql import LOSS_BY_COUNTRY_ARGS, LOSS_BY_COUNTRY_STATEMENT, panel_sql
from canopy.plans.stored import StoredPanel
from canopy.session import shared_dir
from canopy.sources import sheets
from canopy.sources.tables import TableStore, delivery_stamp, new_build_id
from canopy.sources.yearly import YearlyTable
from canopy.streaming import revisions as stream_revisions


def _panel(spark: SparkSession, source_dir: str) -> Panel:
    return Panel(spark, source_dir)


def _at_latest(spark: SparkSession, source_dir: str) -> tuple[Panel, int | None]:
    """The panel and its default year (the latest loss-fact year).

    Knowing the year when the plan is built lets the single-year jobs unpivot
    only that year's columns instead of all of them.
    """
    p = _panel(spark, source_dir)
    return p, p.latest_loss_year


# ---------------------------------------------------------------------- views

def view_sub_share(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return views.sub_share(p.lf, p.pf)


def view_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return views.intensity(p.lf, p.cf)


def view_period_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.period_summary(_panel(spark, source_dir).lf)


def view_entity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return views.entity_summary(p.lf, p.pf, p.cf)


def view_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.trend(_panel(spark, source_dir).lf)


def view_top_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return views.top_flow(p.lf, p.cf)


def view_scan_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.scan_limit(views.trend(_panel(spark, source_dir).lf), ["country", "year"], 100)


# --------------------------------------------------------------------- lookups

def lookup_point(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.lookup_point(p.loss_fact([y]), examples.COUNTRY, year=y, include_extent=True)


def lookup_sub(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.lookup_sub(p.primary_fact([y]), p.members, p.lf, examples.COUNTRY, year=y)


def lookup_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.lookup_flow(p.carbon_fact([y]), p.lf, examples.COUNTRY, year=y)


# ---------------------------------------------------------------------- trends

def trend_value(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.trend_value(p.lf, p.pf, p.cf, end=y)


def trend_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return tools.trend_change(trend_value(spark, source_dir))


def trend_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    return tools.trend_yoy(trend_value(spark, source_dir))


def trend_moving_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    return tools.trend_moving_avg(_panel(spark, source_dir).lf)


# ----------------------------------------------------------------- comparisons

def compare_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.compare_entities(p.loss_fact([y]), p.pf, p.cf, examples.COUNTRIES, year=y)


def compare_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.compare_ratio(tools.compare_entities(p.loss_fact([y]), p.pf, p.cf,
                                                      examples.COUNTRIES, year=y))


def compare_all(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.compare_all(p.lf, p.pf, p.cf, examples.COUNTRIES, year=y,
                             of_year=(p.loss_fact([y]), p.primary_fact([y]), p.carbon_fact([y])))


def compare_range(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.compare_range(p.lf, examples.COUNTRIES, end=y)


def compare_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.compare_tiers(p.loss_fact([y]), examples.COUNTRY, year=y)


def tier_spread_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return tools.tier_spread_all(_panel(spark, source_dir).lf)


# -------------------------------------------------------------------- rankings

def rank_value(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.rank_value(p.loss_fact([y]), year=y)


def rank_value_bottom(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.rank_value(p.loss_fact([y]), year=y, ascending=True)


def rank_value_members(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.rank_value_members(p.loss_fact([y]), p.pf, year=y)


def rank_sub(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.rank_sub(p.primary_fact([y]), p.lf, year=y)


def rank_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.rank_flow(p.carbon_fact([y]), p.lf, year=y)


def rank_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.rank_intensity(p.loss_fact([y]), p.carbon_fact([y]), year=y)


def rank_share(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.rank_share(p.loss_fact([y]), p.primary_fact([y]), year=y)


def rank_cumulative(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.rank_cumulative(p.lf, end=y)


def rank_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.rank_yoy(views.trend(p.lf), p.lf, year=y)


def rank_units_within_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return tools.rank_units_within_country(_panel(spark, source_dir).lf)


def rank_board(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return reports.rank_board(p.loss_fact([y]), p.pf, p.carbon_fact([y]), year=y)


def top_years(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return reports.top_years(p.lf, p.pf, p.cf)


def country_report(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return reports.country_report(p.lf, p.pf, p.cf, end=y)


def emissions_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.emissions_by_status(_panel(spark, source_dir).cf)


# ------------------------------------------------------- shares and intensities

def share_point(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.share_point(p.loss_fact([y]), p.primary_fact([y]), examples.COUNTRY, year=y)


def share_top20(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.share_top20(p.loss_fact([y]), p.primary_fact([y]), year=y)


def share_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.share_trend(p.lf, p.pf, examples.COUNTRY, end=y)


def share_trend_all(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.share_trend(p.lf, p.pf, None, end=y)


def share_above(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.share_above(p.loss_fact([y]), p.primary_fact([y]), year=y,
                             limit=examples.SHARE_LIMIT)


def intensity_point(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.intensity_point(p.loss_fact([y]), p.carbon_fact([y]), examples.COUNTRY, year=y)


def intensity_top20(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.intensity_top20(p.loss_fact([y]), p.carbon_fact([y]), year=y)


def intensity_trend_all(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.intensity_trend_all(p.lf, p.cf, end=y)


def high_value_low_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.high_value_low_flow(p.loss_fact([y]), p.carbon_fact([y]), year=y)


def flow_non_members(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return tools.flow_non_members(p.cf, p.members)


def members_without_sub(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return tools.members_without_sub(p.lf, p.pf, p.members)


def list_members(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return tools.list_members(p.members, p.pf)


# -------------------------------------------------------------- global figures

def aggregate_global(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return tools.aggregate_global(p.loss_fact([y]), p.primary_fact([y]), p.carbon_fact([y]),
                                  year=y)


def global_top_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return tools.global_top_periods(_panel(spark, source_dir).lf)


def global_avg_per_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return tools.global_avg_per_period(_panel(spark, source_dir).lf)


def global_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    return tools.global_extremes(_panel(spark, source_dir).lf)


def format_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return tools.format_values(_panel(spark, source_dir).lf, year=examples.FORMAT_YEAR)


# -------------------------------------------------------------------- cleaning

def _raw_sheets(p: Panel) -> dict[str, DataFrame]:
    return {"loss_sheet": p.loss_sheet, "primary_sheet": p.primary_sheet,
            "carbon_sheet": p.carbon_sheet}


def clean_names(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return cleaning.clean_names([p.loss_sheet, p.primary_sheet, p.carbon_sheet, p.revisions],
                                p.aliases)


def neg_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.neg_to_null(_panel(spark, source_dir).cf, CARBON_VALUES)


def cap_at_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.cap_at_base(_panel(spark, source_dir).lf)


def cap_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.cap_rate(_panel(spark, source_dir).lf)


def dedup_key(spark: SparkSession, source_dir: str) -> DataFrame:
    sheet = _panel(spark, source_dir).loss_sheet
    return cleaning.dedup_key(sheet, ["country", "subnational1", "subnational2", "threshold"])


def dedup_row(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.dedup_row(_panel(spark, source_dir).loss_sheet)


def snap_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.snap_tier(_panel(spark, source_dir).loss_sheet)


def complete_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.complete_cases(_panel(spark, source_dir).lf)


def filter_dict(spark: SparkSession, source_dir: str) -> DataFrame:
    conditions = {"threshold": list(examples.FILTER_THRESHOLDS), "year": examples.FILTER_YEAR,
                  "extent_2010_ha": None, "data_quality_flag": "VALID"}
    return cleaning.filter_dict(_panel(spark, source_dir).lf, conditions)


# ------------------------------------------------------------ builds and writes

def store_for(spark: SparkSession, source_dir: str, kind: str = "facts") -> TableStore:
    """The table folder of one delivery folder, inside the shared warehouse.

    It is named by a hash of the delivery's whole path. Facts as delivered and facts with
    corrections applied (``kind="corrected"``) are kept apart.
    """
    tag = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:32]
    return TableStore(spark, shared_dir(spark, f"warehouse/{tag}/{kind}"))


def stored_facts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The three written facts of a delivery; a fact that was never written is built first."""
    store = store_for(spark, source_dir)
    for fact, build in ((FACT_LOSS, build_loss_fact), (FACT_PRIMARY, build_primary_fact),
                        (FACT_CARBON, build_carbon_fact)):
        if store.path(fact) is None:
            build(spark, source_dir)
    stored = StoredPanel(spark, store, source_dir)
    return {FACT_LOSS: stored.lf, FACT_PRIMARY: stored.pf, FACT_CARBON: stored.cf}


def build_loss_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return rebuild.build_loss_fact(store_for(spark, source_dir), _panel(spark, source_dir))


def build_primary_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return rebuild.build_primary_fact(store_for(spark, source_dir), _panel(spark, source_dir))


def build_carbon_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return rebuild.build_carbon_fact(store_for(spark, source_dir), _panel(spark, source_dir))


def build_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return rebuild.build_dim_location(store_for(spark, source_dir), _panel(spark, source_dir))


def build_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return rebuild.build_dim_time(store_for(spark, source_dir), _panel(spark, source_dir))


def validate_wide_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    return rebuild.validate_wide_inputs(spark, source_dir)


def full_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    return rebuild.full_rebuild(spark, store_for(spark, source_dir), source_dir)


def run_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    store = store_for(spark, source_dir)
    rebuild.full_rebuild(spark, store, source_dir)
    return rebuild.read_run_log(spark, store)


def _written(spark: SparkSession, source_dir: str, name: str, rows: DataFrame,
             partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a result as a table of its own, in place of its last version, and read it back."""
    build = store_for(spark, source_dir).begin()
    back = build.write(name, rows, partition_by=partition_by,
                       sort_within=[*partition_by, "country"])
    build.commit()
    return back.select(*rows.columns)


def country_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "country_panel",
                    profiles.country_panel(_panel(spark, source_dir).lf), ["year"])


# ------------------------------------------------------------------- revisions

def _corrected_fact(panel: Panel, kind: str) -> YearlyTable:
    """The written loss fact that takes corrections; built anew only if the sheet has changed."""
    table = YearlyTable(panel.spark, store_for(panel.spark, panel.source_dir, kind).root)
    stamp = delivery_stamp(panel.spark, panel.source_dir, ("loss_sheet", "name_aliases"))
    if table.note.get("sheet") != stamp:
        table.update(rebuild.with_revision_columns(panel.for_writing().lf), None,
                     {"sheet": stamp, "progress": new_build_id()}, as_dealt=True)
    return table


def merge_loss_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the delivered corrections to the written loss fact; applied ones write nothing."""
    panel = _panel(spark, source_dir)
    table = _corrected_fact(panel, "corrected")
    revisions.merge_into(table, clean_country(panel.revisions, panel.aliases),
                         f"{table.root}/_rejected")
    return revisions.merged_view(table.read())


def stream_loss_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply corrections as files of them arrive, going on where the last run stopped."""
    panel = _panel(spark, source_dir)
    table = _corrected_fact(panel, "streamed")
    progress = f"{table.root}/_progress/{table.note['progress']}"
    stream_revisions.start_revision_merge(
        stream_revisions.delivered_revisions(spark, source_dir), panel.aliases, table,
        f"{table.root}/_rejected", progress).awaitTermination()
    return revisions.merged_view(table.read())


def refresh_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the written country panel up to all delivered corrections, batch by batch."""
    panel = _panel(spark, source_dir)
    stamp = delivery_stamp(spark, source_dir, ("loss_sheet", "name_aliases"))
    table = YearlyTable(spark, f"{store_for(spark, source_dir, 'panel').root}/{stamp}")
    return panel_upkeep.refresh(table, panel.lf, _cleaned_revisions(panel))


def _cleaned_revisions(p: Panel) -> DataFrame:
    return revisions.clean_revisions(p.revisions, p.aliases)


def revision_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return revisions.revision_chain(_cleaned_revisions(p), p.lf)


def loss_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return revisions.loss_vintages(_cleaned_revisions(p), p.lf)


def revision_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    revs = clean_country(p.revisions, p.aliases)
    return revisions.revision_batches(revs, p.lf)


def append_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the facts up to 2023 and append 2024, as the yearly data update does."""
    p, year = _panel(spark, source_dir).for_writing(), examples.FORMAT_YEAR
    return releases.append_year(store_for(spark, source_dir, "yearly").begin(),
                                _facts(p, range(year)), _facts(p, [year]), year)


def corrected_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all corrections, then publish the analysis views made from them."""
    merge_loss_revisions(spark, source_dir)
    p = _panel(spark, source_dir)
    lf = _corrected_fact(p, "corrected").read().select(*LOSS_COLUMNS)
    return releases.publish_views(store_for(spark, source_dir, "release").begin(), lf, p.pf, p.cf)


def check_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the rates of the newest corrected loss fact as they are stored."""
    table = YearlyTable(spark, store_for(spark, source_dir, "corrected").root)
    if not table.exists():
        merge_loss_revisions(spark, source_dir)
    return quality.check_rate(table.read())


def recover_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write, for data owners to confirm, which units the rejected corrections meant."""
    p = _panel(spark, source_dir)
    return _written(spark, source_dir, "recovery_proposals",
                    spellings.recover_rejected(_cleaned_revisions(p), p.lf))


def suggest_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return spellings.suggest_aliases([p.loss_sheet, p.primary_sheet, p.carbon_sheet, p.revisions],
                                     p.aliases)


# --------------------------------------------------------------- unit histories

def loss_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.loss_outliers(_panel(spark, source_dir).lf)


def trend_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.trend_breaks(_panel(spark, source_dir).lf)


def robust_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.robust_trend(_panel(spark, source_dir).lf)


def forest_left(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.forest_left(_panel(spark, source_dir).lf)


def admin_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    return areas.admin_drilldown(_panel(spark, source_dir).lf)


def small_high_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    p, y = _at_latest(spark, source_dir)
    return areas.small_high_rate(p.loss_fact([y]), year=y)


def unit_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the three facts as one flat table, partitioned by year."""
    p = _panel(spark, source_dir)
    at = F.col("threshold") == DEFAULT_THRESHOLD
    units = (facts.loss_rows(p.loss_sheet, p.aliases).rows.where(at).count()
             + facts.carbon_rows(p.carbon_sheet, p.aliases).rows.where(at).count()
             + p.primary_sheet.count())
    return _written(spark, source_dir, "unit_panel",
                    areas.unit_panel(p.lf, p.pf, p.cf, p.members, units=units), ["year"])


def rate_percentiles_any_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer every span of years from the written yearly summaries, adding years they lack."""
    p = _panel(spark, source_dir)
    stamp = delivery_stamp(spark, source_dir, ("loss_sheet", "name_aliases"))
    table = YearlyTable(spark, f"{store_for(spark, source_dir, 'summaries').root}/{stamp}")
    years = sorted(r.year for r in p.lf.select("year").distinct().collect())
    percentiles.add_years(table, p.lf, years)
    if not table.exists():
        return percentiles.any_span(percentiles.yearly_summaries(p.lf), [0])
    return percentiles.any_span(table.read(), years)


# ------------------------------------------------------------- profiles, health

def _facts(p: Panel, years=None) -> dict[str, DataFrame]:
    return {FACT_LOSS: p.loss_fact(years), FACT_PRIMARY: p.primary_fact(years),
            FACT_CARBON: p.carbon_fact(years)}


def profile_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.profile_wide({
        s.name: (sheets.raw_sheet(spark, source_dir, s.name), s) for s in sheets.SHEETS.values()})


def completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    tables = {name: sheets.raw_sheet(spark, source_dir, name) for name in sheets.SHEETS}
    tables.update(_facts(p))
    return profiles.completeness(tables)


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.numeric_profile(
        {name: sheets.raw_sheet(spark, source_dir, name) for name in sheets.SHEETS})


def dup_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return profiles.dup_keys({
        "loss_sheet": (p.loss_sheet, "threshold"), "primary_sheet": (p.primary_sheet, None),
        "carbon_sheet": (p.carbon_sheet, sheets.CARBON_SHEET.threshold_column)}, p.aliases)


def null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    unit = ["country", "subnational1", "subnational2"]
    return profiles.null_keys({
        "loss_sheet": (sheets.raw_sheet(spark, source_dir, "loss_sheet"), unit + ["threshold"]),
        "primary_sheet": (sheets.raw_sheet(spark, source_dir, "primary_sheet"), unit),
        "carbon_sheet": (sheets.raw_sheet(spark, source_dir, "carbon_sheet"),
                         unit + [sheets.CARBON_SHEET.threshold_column])})


def table_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.table_stats(_facts(_panel(spark, source_dir)))


def facts_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.facts_health(stored_facts(spark, source_dir))


def validate_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.validate_export(stored_facts(spark, source_dir))


def transform_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    thr = sheets.CARBON_SHEET.threshold_column
    inputs = {FACT_LOSS: p.loss_sheet, FACT_PRIMARY: p.primary_sheet,
              FACT_CARBON: p.carbon_sheet.filter(F.col(thr).isin(list(CARBON_THRESHOLDS)))}
    return profiles.transform_stats(_facts(p), inputs)


def dataset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return profiles.dataset_summary(_facts(p), p.members)


def clean_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return profiles.clean_summary(_raw_sheets(p), p.aliases)


def latest_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.latest_period(_facts(_panel(spark, source_dir)))


def distinct_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.distinct_tiers(_facts(_panel(spark, source_dir)))


def stats_adhoc(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.stats_adhoc(_panel(spark, source_dir).lf, "tree_cover_loss_ha",
                                ["year", "threshold"],
                                {"threshold": list(examples.FILTER_THRESHOLDS)})


def loss_rate_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.rate_quantiles(_panel(spark, source_dir).lf)


# --------------------------------------------------------------------- quality

def quality_main(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_main(_panel(spark, source_dir).lf)


def quality_sub(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return quality.quality_sub(p.pf, p.members)


def quality_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_flow(_panel(spark, source_dir).cf)


def quality_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    checks = (quality.quality_main(p.lf).unionByName(quality.quality_sub(p.pf, p.members))
              .unionByName(quality.quality_flow(p.cf)))
    return quality.quality_overall(checks)


def check_bounded(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return quality.check_bounded(p.lf, p.pf)


def check_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_negatives(_facts(_panel(spark, source_dir)))


def non_members(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return quality.non_members(p.pf, p.members)


def invalid_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return quality.invalid_tiers(p.lf, p.carbon_sheet, sheets.CARBON_SHEET.threshold_column)


def threshold_inversions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.threshold_inversions(_panel(spark, source_dir).lf)


def quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return reports.quarantine_report({
        "loss_sheet": facts.loss_rows(p.loss_sheet, p.aliases),
        "primary_sheet": facts.primary_rows(p.primary_sheet, p.aliases),
        "carbon_sheet": facts.carbon_rows(p.carbon_sheet, p.aliases)})


def orphans_sub(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return quality.orphans(p.pf, p.lf)


def orphans_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _panel(spark, source_dir)
    return quality.orphans(p.cf, p.lf)


# ------------------------------------------------------------------------- SQL

def param_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country loss over 2010-2020 at threshold 30, asked as parameterised SQL."""
    return panel_sql(_panel(spark, source_dir), LOSS_BY_COUNTRY_STATEMENT, LOSS_BY_COUNTRY_ARGS)
