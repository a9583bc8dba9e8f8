"""Tables that swap whole years, and the panel that is kept current from them.

All rows and corrections built here are made up for the tests.
"""

import datetime as dt

import pytest

from canopy import jobs
from canopy.plans import panel_upkeep
from canopy.plans.facts import Panel
from tests.support import assert_same_rows, data_dir, run_sql

SCHEMA = "country string, value double, year int"


def _rows(table):
    return sorted(map(tuple, table.read().collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refreshed_panel_log_matches_reference_sql(spark, scale):
    source = data_dir(scale)
    assert_same_rows(jobs.refresh_panel(spark, source),
                     run_sql(source, panel_upkeep.REFRESH_PANEL_SQL))
