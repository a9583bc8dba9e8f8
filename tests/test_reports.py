"""Reports on small frames. All countries and figures here are made up for the tests."""

import pytest

from canopy import jobs
from canopy.plans import facts
from tests.support import data_dir


def test_no_row_is_both_built_and_reported(spark):
    source = data_dir("odd")
    report = jobs.quarantine_report(spark, source).filter("table_name = 'loss_sheet'")
    lf = facts.Panel(spark, source).lf
    same = [lf[k].eqNullSafe(report[k]) for k in facts.LOSS_KEY]
    assert report.join(lf, same, "left_semi").isEmpty()


def test_appended_year_and_release_totals(spark):
    source = data_dir("sf0.001")
    for r in jobs.append_year(spark, source).collect():
        assert r.rows_before > 0 and r.rows_after == r.rows_before + r.rows_appended
    totals = {r.view_name: r.total_loss for r in jobs.corrected_release(spark, source).collect()}
    assert len(totals) == 6
    for view in ("view_period_summary", "view_entity_summary", "view_trend"):
        assert totals[view] == pytest.approx(totals["view_sub_share"])
