"""Jobs whose answer is open or approximate, checked by their defining properties
against brute force on the same rows."""

import math

import pandas as pd
from pyspark.sql import functions as F

from canopy import jobs
from canopy.plans.facts import Panel
from tests.support import data_dir


def test_loss_rate_quantiles_within_rank_error(spark):
    source = data_dir("sf0.01")
    got = jobs.loss_rate_quantiles(spark, source).toPandas().set_index("country")
    lf = Panel(spark, source).lf
    rates = (lf.filter((F.col("threshold") == 30) & F.col("loss_rate_pct").isNotNull())
             .select("country", "loss_rate_pct").toPandas())
    for country, group in rates.groupby("country"):
        values = sorted(group.loss_rate_pct)
        m = len(values)
        row = got.loc[country]
        assert row.rows == m
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [k + 1 for k, x in enumerate(values) if x == v]
            assert ranks, f"{country}: {v} is not an observed value"
            assert min(abs(k - q * m) for k in ranks) <= 0.01 * m + 1


def test_dedup_key_keeps_one_delivered_row_per_key(spark):
    source = data_dir("odd")
    out = jobs.dedup_key(spark, source)
    raw = Panel(spark, source).loss_sheet
    key = ["country", "subnational1", "subnational2", "threshold"]
    assert out.count() == raw.select(*key).distinct().count()
    assert out.select(*key).distinct().count() == out.count()
    assert out.exceptAll(raw).count() == 0
    again = sorted(map(tuple, jobs.dedup_key(spark, source).collect()), key=str)
    assert sorted(map(tuple, out.collect()), key=str) == again


def test_quality_rows_of_the_loss_fact(spark):
    source = data_dir("sf0.01")
    rows = {r.check: r for r in jobs.quality_main(spark, source).collect()}
    assert set(rows) == {"row_count", "thresholds", "year_range", "completeness", "negatives"}
    lf = Panel(spark, source).lf.toPandas()
    bad = lf.threshold.notna() & ~lf.threshold.isin([0, 10, 15, 20, 25, 30, 50, 75])
    assert rows["thresholds"].passed == (not bad.any())
    negative = (lf[["tree_cover_loss_ha", "extent_2000_ha", "extent_2010_ha", "gain_2000_2012_ha",
                    "area_ha", "loss_rate_pct"]] < 0).any(axis=None)
    assert rows["negatives"].passed == (not negative)
    assert rows["negatives"].severity == ("info" if not negative else "error")
    completeness = 1 - lf.isna().sum().sum() / (len(lf) * lf.shape[1])
    assert math.isclose(float(rows["completeness"].observed), completeness, rel_tol=1e-9)


def test_quality_sub_lists_non_members_in_code_point_order(spark):
    source = data_dir("sf0.01")
    rows = {r.check: r for r in jobs.quality_sub(spark, source).collect()}
    pf = Panel(spark, source).pf.toPandas()
    members = set(Panel(spark, source).members.toPandas().country)
    outsiders = sorted(set(pf.country) - members)
    assert rows["members"].observed == ", ".join(outsiders)
    assert rows["members"].passed == (not outsiders)
    assert rows["threshold"].passed


def test_validate_wide_inputs_flags(spark):
    rows = {(r.table_name, r.check): r
            for r in jobs.validate_wide_inputs(spark, data_dir("sf0.01")).collect()}
    assert len(rows) == 15
    assert rows[("loss_sheet", "non_empty")].passed
    assert rows[("primary_sheet", "year_columns")].passed
    assert all(r.severity == ("info" if r.passed else r.severity) for r in rows.values())


def test_profile_matches_pandas(spark):
    source = data_dir("sf0.01")
    got = jobs.profile_wide(spark, source).toPandas()
    sheet = pd.read_parquet(f"{source}/carbon_sheet.parquet")
    mine = got[got.table_name == "carbon_sheet"].set_index("column_name")
    for col in sheet.columns:
        assert mine.loc[col, "nulls"] == sheet[col].isna().sum()
    assert mine.loc["gfw_forest_carbon_gross_emissions_2007_mg_co2e", "year"] == 2007
    assert pd.isna(mine.loc["avg_gfw_aboveground_carbon_stocks_2000_mg_c_ha", "year"])
