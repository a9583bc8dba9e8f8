"""Operators on small frames built here, with the edge cases the data may lack.

The countries, units and figures in these frames are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.functions.names import clean_country
from canopy.functions.predicates import filter_conditions
from canopy.functions.tiers import snap_to_allowed
from canopy.operators.dedup import keep_one_per_key, resolve_key_conflicts, rows_of_keys
from canopy.operators.profile import completeness
from canopy.operators.reshape import unpivot_years
from canopy.operators.topk import top_n, top_n_per_group
from canopy.plans import cleaning, facts


def _aliases(spark):
    return spark.createDataFrame([("Nordmark", "Kingdom of Nordmark"), ("Isla V.", "Isla Verde"),
                                  ("Tamboria (West)", "West Tamboria")],
                                 "alias string, canonical string")


def test_unpivot_keeps_nulls_and_takes_year_from_name(spark):
    wide = spark.createDataFrame(
        [("Quellin", 30, 1000.0, None, 3.0), ("Sorvana", 30, None, 0.0, 5.0)],
        "country string, threshold int, tc_loss_ha_2001 double, tc_loss_ha_2002 double, "
        "tc_loss_ha_2003 double")
    cols = {2001: "tc_loss_ha_2001", 2002: "tc_loss_ha_2002", 2003: "tc_loss_ha_2003"}
    long = unpivot_years(wide, cols, ["country", "threshold"], "v")
    rows = sorted(long.collect())
    assert len(rows) == 6
    assert ("Quellin", 30, 2002, None) in [tuple(r) for r in rows]
    assert long.schema["year"].dataType == T.IntegerType()
    only = unpivot_years(wide, cols, ["country", "threshold"], "v", years=[2003])
    assert sorted(r.v for r in only.collect()) == [3.0, 5.0]
    none = unpivot_years(wide, cols, ["country", "threshold"], "v", years=[1999])
    assert none.count() == 0 and none.columns == ["country", "threshold", "year", "v"]


def test_unpivot_without_year_columns_fails(spark):
    wide = spark.createDataFrame([("a",)], "country string")
    with pytest.raises(ValueError):
        unpivot_years(wide, {}, ["country"], "v")


def test_name_cleaning_maps_exact_alias_then_trims(spark):
    df = spark.createDataFrame([("Nordmark",), ("Isla V.",), ("Quellin",), (" Quellin",),
                                ("Nordmark ",), ("NORDMARK",)], "country string")
    out = [r.country for r in clean_country(df, _aliases(spark)).collect()]
    assert sorted(out) == sorted(["Kingdom of Nordmark", "Isla Verde", "Quellin", "Quellin",
                                  "Nordmark", "NORDMARK"])


def test_conflicting_keys_are_left_out_and_copies_count_once(spark):
    rows = spark.createDataFrame(
        [("a", 1, 1.0, None), ("a", 1, 1.0, None),      # exact copies: kept once
         ("b", 1, 1.0, 2.0), ("b", 1, 1.0, None),       # NULL against a value: conflict
         ("c", None, 5.0, 5.0), ("c", None, 5.0, 5.0),  # NULL key part groups like a value
         ("d", 1, 1.0, 2.0), ("d", 1, 3.0, 2.0)],       # differing value: conflict
        "k string, t int, x double, y double")
    resolved, conflicts = resolve_key_conflicts(rows, ["k", "t"], ["x", "y"])
    assert sorted((r.k, r.t, r.x, r.y) for r in resolved.collect()) == [
        ("a", 1, 1.0, None), ("c", None, 5.0, 5.0)]
    assert sorted(r.k for r in conflicts.collect()) == ["b", "d"]
    quarantined = rows_of_keys(rows, conflicts, ["k", "t"])
    assert quarantined.count() == 4


def test_keep_one_per_key_takes_one_whole_row(spark):
    df = spark.createDataFrame([("a", None, 2.0, 9.0), ("a", None, 1.0, 10.0), ("b", 1, 3.0, 3.0)],
                               "k string, t int, x double, y double")
    out = sorted(tuple(r) for r in keep_one_per_key(df, ["k", "t"]).collect())
    assert out == [("a", None, 1.0, 10.0), ("b", 1, 3.0, 3.0)]


def test_snap_to_allowed_prefers_lower_on_ties_and_keeps_null(spark):
    df = spark.createDataFrame([(v,) for v in (40, 5, 100, 12, 30, None, -3)], "t int")
    got = {r.t: r.s for r in df.select("t", snap_to_allowed(F.col("t"), (0, 10, 15, 20, 25, 30, 50, 75))
                                         .alias("s")).collect()}
    assert got == {40: 30, 5: 0, 100: 75, 12: 10, 30: 30, None: None, -3: 0}


def test_filter_conditions(spark):
    df = spark.createDataFrame([(30, 2020, None, "VALID"), (50, 2020, 1.0, "VALID"),
                                (None, 2020, None, "VALID"), (30, 2021, None, None)],
                               "threshold int, year int, extent double, flag string")
    out = filter_conditions(df, {"threshold": [30, 50], "year": 2020, "extent": None,
                                 "flag": "VALID"})
    assert [tuple(r) for r in out.collect()] == [(30, 2020, None, "VALID")]
    with pytest.raises(ValueError):
        filter_conditions(df, {"missing": 1})
    with pytest.raises(ValueError):
        filter_conditions(df, {"year; drop": 1})


def test_completeness_counts_null_cells(spark):
    df = spark.createDataFrame([(1, None, 3), (None, 2, 3), (1, 2, None), (1, 2, 3)],
                               "a int, b int, c int")
    row = completeness(df, "t").first()
    assert row.completeness_all == pytest.approx(0.75)
    assert row.completeness_numeric == pytest.approx(0.75)
    empty = spark.createDataFrame([], "a int, s string")
    row = completeness(empty, "e").first()
    assert (row.completeness_all, row.completeness_numeric) == (0.0, 0.0)
    strings = spark.createDataFrame([("x",)], "s string")
    assert completeness(strings, "s").first().completeness_numeric == 1.0


def test_neg_to_null_skips_signed_columns(spark):
    df = spark.createDataFrame([(7.5, 3.25, 2.0), (-0.5, -8.0, -6.0), (0.0, None, None)],
                               "loss_ha double, net_flux double, gross_removals double")
    out = cleaning.neg_to_null(df, ["loss_ha", "net_flux", "gross_removals"]).collect()
    assert [r.loss_ha for r in out] == [7.5, None, 0.0]
    assert [r.net_flux for r in out] == [3.25, -8.0, None]
    assert [r.gross_removals for r in out] == [2.0, -6.0, None]


def test_top_n_orders_nulls_last_and_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", None), ("d", 7.0)],
                               "country string, value double")
    order = [F.col("value").desc_nulls_last(), F.col("country").asc()]
    out = [(r.position, r.country) for r in top_n(df, order, 3).collect()]
    assert out == [(1, "d"), (2, "a"), (3, "b")]
    ranked = top_n_per_group(df.withColumn("g", F.lit(1)), ["g"], order, 2, "r")
    assert sorted(r.country for r in ranked.collect()) == ["a", "d"]


def test_build_loss_handles_extent_and_flags(spark):
    sheet = spark.createDataFrame(
        [("Quellin", "s1", "s2", 30, 10.0, 640.0, 1.0, 1.0, 16.0, 0.0, -1.0),
         ("Sorvana", "s1", "s2", 30, 10.0, -5.0, 1.0, 1.0, None, 4.0, 2.0)],
        "country string, subnational1 string, subnational2 string, threshold int, area_ha double, "
        "extent_2000_ha double, extent_2010_ha double, gain_2000_2012_ha double, "
        "tc_loss_ha_2001 double, tc_loss_ha_2002 double, tc_loss_ha_2003 double")
    lf, quarantine = facts.build_loss(sheet, _aliases(spark))
    got = {(r.country, r.year): (r.loss_rate_pct, r.data_quality_flag, r.extent_2000_ha)
           for r in lf.collect()}
    assert got[("Quellin", 2001)][0] == pytest.approx(2.5)
    assert got[("Quellin", 2002)][1] == "ZERO"
    assert got[("Quellin", 2003)][1] == "INVALID"
    assert got[("Sorvana", 2001)] == (None, None, None)   # negative extent becomes NULL
    assert quarantine.count() == 0


def test_carbon_build_drops_other_thresholds_and_labels_flux(spark):
    sheet = spark.createDataFrame(
        [("Quellin", "a", "b", t, 1.0, 2.0, flux, 4.0, 10.0) for t, flux in
         ((30, 12.5), (50, 0.0), (75, -3.5), (25, 5.0), (None, 1.0))] +
        [("Quellin", "a", "c", 30, 1.0, 2.0, None, 4.0, 10.0)],
        "country string, subnational1 string, subnational2 string, "
        "umd_tree_cover_density_2000_threshold int, "
        "gfw_forest_carbon_gross_emissions_mg_co2e_yr double, "
        "gfw_forest_carbon_gross_removals_mg_co2_yr double, "
        "gfw_forest_carbon_net_flux_mg_co2e_yr double, "
        "avg_gfw_aboveground_carbon_stocks_2000_mg_c_ha double, "
        "gfw_forest_carbon_gross_emissions_2001_mg_co2e double")
    cf, _ = facts.build_carbon(sheet, _aliases(spark))
    got = {(r.subnational2, r.threshold): r.carbon_flux_status for r in cf.collect()}
    assert got == {("b", 30): "SOURCE", ("b", 50): "NEUTRAL", ("b", 75): "SINK",
                   ("c", 30): "NEUTRAL"}
