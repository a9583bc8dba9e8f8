"""Physical plans: no Python in the hot path, top-k instead of full sorts, lookups
broadcast, filters pushed to the Parquet scan."""

import pytest

from canopy import jobs
from tests.support import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_JOBS = [n for n in ("rank_value", "view_trend", "view_entity_summary", "share_top20",
                         "intensity_trend_all", "tier_spread_all", "clean_names", "quality_main",
                         "revision_batches", "dup_keys", "loss_rate_quantiles", "check_rate",
                         "aggregate_global", "compare_all", "trend_yoy")]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rankings_use_take_ordered(spark):
    plan = _plan(jobs.rank_value(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_alias_lookup_is_broadcast_and_threshold_filter_reaches_scan(spark):
    df = jobs.rank_value(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "EqualTo(threshold,30)" in text


def test_conflict_resolution_is_a_hash_aggregate(spark):
    plan = _plan(jobs.build_loss_fact.__globals__["Panel"](spark, data_dir("sf0.001")).lf)
    assert "HashAggregate" in plan and "SortAggregate" not in plan
