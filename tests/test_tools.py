"""Tools and views on small panels built here: ties, NULLs, gaps, empty results.

The countries, units and figures in these frames are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from canopy.plans import quality, tools

LF_SCHEMA = ("country string, subnational1 string, subnational2 string, year int, threshold int, "
             "tree_cover_loss_ha double, extent_2000_ha double, extent_2010_ha double, "
             "gain_2000_2012_ha double, area_ha double, loss_rate_pct double, "
             "data_quality_flag string")
PF_SCHEMA = ("country string, subnational1 string, subnational2 string, year int, threshold int, "
             "primary_forest_loss_ha double, is_tropical boolean, loss_status string")


def lf_rows(spark, rows):
    """rows: (country, year, threshold, loss) on unit u1/u1."""
    return spark.createDataFrame(
        [(c, "u1", "u1", y, t, v, 100.0, 90.0, 1.0, 500.0, None, None) for c, y, t, v in rows],
        LF_SCHEMA)


def test_rank_defaults_to_latest_year_and_orders_nulls_last(spark):
    lf = lf_rows(spark, [("A", 2023, 30, 1.0), ("B", 2024, 30, 5.0), ("C", 2024, 30, 5.0),
                         ("D", 2024, 30, None), ("E", 2024, 30, -1.0), ("F", 2024, 50, 99.0)])
    top = [(r.position, r.country, r.value) for r in tools.rank_value(lf).collect()]
    assert top == [(1, "B", 5.0), (2, "C", 5.0), (3, "E", -1.0), (4, "D", None)]
    bottom = [r.country for r in tools.rank_value(lf, ascending=True, n=2).collect()]
    assert bottom == ["D", "E"]
    with pytest.raises(ValueError):
        tools.rank_value(lf, n=51)


def test_compare_ratio_zero_when_lowest_not_positive(spark):
    compared = spark.createDataFrame([(1, "A", 10.0), (2, "B", 0.0), (3, "C", None)],
                                     "position int, country string, value double")
    r = tools.compare_ratio(compared).first()
    assert (r.highest_country, r.lowest_country, r.ratio) == ("A", "B", 0.0)
    empty = compared.filter(F.col("value").isNull())
    assert tools.compare_ratio(empty).count() == 0


def test_lookup_sub_reasons(spark):
    lf = lf_rows(spark, [("A", 2024, 30, 1.0)])
    pf = spark.createDataFrame([("A", "u1", "u1", 2023, 30, 2.0, True, "LOSS_RECORDED")], PF_SCHEMA)
    members = spark.createDataFrame([("A",)], "country string")
    member = tools.lookup_sub(pf, members, lf, "A").first()
    assert (member.reason, member.is_tropical, member.primary_forest_loss_ha) == (
        "no_data_for_year", True, None)
    other = tools.lookup_sub(pf, members, lf, "Z").first()
    assert other.reason == "not_member"
    found = tools.lookup_sub(pf, members, lf, "A", year=2023).first()
    assert (found.reason, found.loss_status, found.primary_forest_loss_ha) == (
        None, "LOSS_RECORDED", 2.0)


def test_lookup_flow_rejects_other_thresholds(spark):
    lf = lf_rows(spark, [("A", 2024, 30, 1.0)])
    with pytest.raises(ValueError):
        tools.lookup_flow(lf, lf, "A", threshold=20)


def test_check_bounded_with_tolerance_and_nulls(spark):
    lf = lf_rows(spark, [("A", 2024, 30, 100.0), ("B", 2024, 30, None), ("C", 2024, 30, 100.0)])
    pf = spark.createDataFrame([("A", "u1", "u1", 2024, 30, 200.0, True, "x"),
                                ("B", "u1", "u1", 2024, 30, 5.0, True, "x"),
                                ("C", "u1", "u1", 2024, 30, 150.0, True, "x")], PF_SCHEMA)
    assert sorted(r.country for r in quality.check_bounded(lf, pf).collect()) == ["A", "C"]
    assert [r.excess for r in quality.check_bounded(lf, pf, 60.0).collect()] == [100.0]


def test_quality_overall_fails_on_error_checks_only(spark):
    checks = spark.createDataFrame(
        [("t", "a", False, "warning", "1"), ("t", "b", True, "info", "0")],
        "table_name string, check string, passed boolean, severity string, observed string")
    ok = quality.quality_overall(checks).filter(F.col("table_name") == "all").first()
    assert ok.passed and ok.observed == "0"
    bad = checks.unionByName(spark.createDataFrame(
        [("t", "c", False, "error", "3")], checks.schema))
    row = quality.quality_overall(bad).filter(F.col("table_name") == "all").first()
    assert (row.passed, row.severity, row.observed) == (False, "error", "1")


def test_tier_spread_skips_missing_thresholds(spark):
    lf = lf_rows(spark, [("A", 2024, 0, 10.0), ("A", 2024, 30, 4.0), ("A", 2024, 50, None),
                         ("B", 2024, 75, None)])
    rows = {r.country: r for r in tools.tier_spread_all(lf).collect()}
    assert set(rows) == {"A"}
    assert (rows["A"].spread, rows["A"].tiers, rows["A"].spread_percent) == (6.0, 2, 60.0)


def test_panel_sql_binds_parameters(spark):
    from canopy.plans.facts import Panel
    from canopy.plans.sql import panel_sql
    from tests.support import data_dir
    panel = Panel(spark, data_dir("sf0.001"))
    text = "SELECT count(*) AS n FROM fact_tree_cover_loss WHERE country = :c AND year = :y"
    hostile = "x' OR '1'='1"   # made up for the test: must be bound as a value, not SQL
    assert panel_sql(panel, text, {"c": hostile, "y": 2020}).first().n == 0
