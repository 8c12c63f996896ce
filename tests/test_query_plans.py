"""Tests for the physical plan properties that determine whether a query scales."""

import inspect
import re
from functools import partial

import pytest

from shelfcast import plans
from shelfcast.operators import feed
from shelfcast.operators.relational import narrow_to
from shelfcast.plans.sql import list_statement_names

READ_ONLY_QUERIES = [
    name
    for name in sorted(set(plans.__all__) & set(list_statement_names()))
    if "out_dir" not in inspect.signature(getattr(plans, name)).parameters
]


@pytest.fixture
def plan_of(spark, small_dir, monkeypatch):
    """Return a function that renders a query's physical plan as if every table were too large to broadcast."""
    monkeypatch.setattr(feed, "narrow_to", partial(narrow_to, max_keys=0))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return (
        lambda name: getattr(plans, name)(session, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def find_sales_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "sales_transactions" in line
    ]


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_broadcast_cartesian_product_or_python_udf(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Broadcast|CartesianProduct|EvalPython|InPandas|InArrow", plan)
    assert not any("remark" in scan for scan in find_sales_scans(plan))


@pytest.mark.parametrize(
    "name",
    ["clean_sales", "weekly_demand", "merge_weekly_batches", "approx_weekly_reach"],
)
def test_sales_are_shuffled_once(plan_of, name):
    assert count_shuffles(plan_of(name)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "top_priorities",
        "store_risk_scoring",
        "slow_movers",
        "baseline_backtest_metrics",
        "best_baseline_per_sku",
    ],
)
def test_final_plan_scans_sales_once_with_date_filter_pushdown(plan_of, name):
    """Finding the first and last week of sales requires an earlier scan, which is not part of this plan."""
    (scan,) = find_sales_scans(plan_of(name))
    assert "GreaterThanOrEqual(date," in scan and "LessThan(date," in scan


@pytest.mark.parametrize("name", ["demand_features", "recursive_mean_forecast"])
def test_no_shuffle_after_gap_filling(plan_of, name):
    downstream_plan, explode_node, _ = plan_of(name).partition(
        "Generate explode(sequence("
    )
    assert explode_node and count_shuffles(downstream_plan) == 0


@pytest.mark.parametrize("name", ["top_skus_by_category", "decision_lists"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize("name", ["top_skus", "top_priorities"])
def test_top_n_avoids_global_sort(plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "clean_sales",
        "approx_frequent_skus",
        "demand_features",
        "sku_timelines",
        "safety_stock_targets",
        "dense_panel",
        "late_sales_restatement",
    ],
)
def test_sales_scan_stage_has_no_aggregation(plan_of, name):
    plan = plan_of(name)
    assert find_sales_scans(plan)
    for scan in find_sales_scans(plan):
        assert "Aggregate" not in plan.partition(scan)[0].rpartition("- Exchange ")[2]
