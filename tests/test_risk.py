import csv
import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from shelfcast import plans, schemas
from shelfcast.jobs import publishing
from shelfcast.operators import dashboard
from shelfcast.operators.inventory import reconcile_counts
from shelfcast.operators.risk import (
    HEALTHY,
    MARKDOWN,
    REORDER,
    WATCH,
    score_inventory_risk,
)
from shelfcast.operators.scorecards import build_sku_scorecards
from shelfcast.operators.stock_planning import project_stockouts, plan_transfers
from shelfcast.sources.storage import materialize
from tests.comparing import assert_rows_equal
from tests.making import make_df

WEEKS = (date(2026, 1, 5), date(2026, 1, 12))

# SKUs 4 and 5 are exactly at the thresholds, 7 and 8 have no inventory row, and 9 is not in the catalog.
DEMAND = {"1": 80, "2": 16, "3": 8, "4": 40, "5": 40, "6": 40, "7": 0.5, "8": 0, "9": 8}
LEVELS = {
    "1": (50, 20, 10),
    "2": (100, 20, 10),
    "3": (40, 50, 5),
    "4": (50, 50, 10),
    "5": (40, 10, 0),
    "6": (50, 60, 10),
    "9": (0, 0, 0),
}


@pytest.fixture(scope="module")
def forecast(spark):
    rows = [
        (week, sku, units / 2)
        for sku, units in DEMAND.items()
        for week in reversed(WEEKS)
    ]
    return make_df(spark, schemas.FORECAST, rows)


@pytest.fixture(scope="module")
def stock(spark):
    return make_df(
        spark,
        schemas.INVENTORY_BY_SKU,
        [(sku, 1, *levels) for sku, levels in LEVELS.items()],
    )


@pytest.fixture(scope="module")
def risk(spark, forecast, stock):
    catalog_df = make_df(
        spark,
        schemas.SKU_MASTER,
        [(sku, None, "low" if sku < "3" else None, 10, 6) for sku in "12345678"],
    )
    flag_rows = [
        ("1", "STOCKOUT_RISK"),
        ("1", "STOCKOUT_RISK"),
        ("2", "slow_mover"),
        ("4", "SLOW_MOVER"),
    ]
    flags_df = make_df(spark, "sku_id string, flag string", flag_rows)
    return materialize(score_inventory_risk(forecast, stock, catalog_df, flags_df))


def test_risk_scoring_returns_expected_metrics_and_actions(risk):
    actual_df = risk.select(
        "sku_id",
        "stockout_gap_units",
        "overstock_excess_units",
        "stockout_risk_pct",
        "overstock_ratio",
        "action",
        "sales_at_risk",
        "capital_locked",
    )
    expected = [
        ("1", 30, 0, 100, 0.625, REORDER, 300, 0),
        ("2", 0, 74, 16, 6.25, MARKDOWN, 0, 444),
        ("3", 0, 27, 20, 5, WATCH, 0, 162),
        ("4", 0, 0, 80, 1.25, HEALTHY, 0, 0),
        ("5", 0, 0, 100, 1, HEALTHY, 0, 0),
        ("6", 0, 0, 80, 1.25, REORDER, 0, 0),
        ("7", 0.5, 0, 50, 0, REORDER, 5, 0),
        ("8", 0, 0, 0, 0, HEALTHY, 0, 0),
        ("9", 8, 0, 100, 0, REORDER, 0, 0),
    ]
    assert_rows_equal(actual_df, expected)


def test_zero_closing_stock_is_not_a_stockout(forecast, stock):
    last_week_df = project_stockouts(forecast, stock).filter(
        "sku_id IN ('1', '5', '7') AND week_start = '2026-01-12'"
    )
    assert_rows_equal(
        last_week_df.select("sku_id", "closing_stock", "runout_week"),
        [("1", -30, WEEKS[1]), ("5", 0, None), ("7", -0.5, WEEKS[0])],
    )


def test_transfers_sum_to_movable_units(spark, small_dir):
    shipped_df = plans.stock_transfers(spark, small_dir).groupBy("sku_id").sum("units")
    movable_df = (
        plans.stock_rebalancing(spark, small_dir)
        .filter("movable_units > 0")
        .select("sku_id", "movable_units")
    )
    assert not movable_df.isEmpty()
    assert_rows_equal(shipped_df, movable_df)


def test_floating_point_error_does_not_create_spurious_transfers(spark):
    stores = [
        ("a", 0, 0.2),
        ("b", 0, 0.1),
        ("c", 0, 0.05),
        ("x", 0.3, 0),
        ("y", 0.05, 0),
    ]
    schema = "sku_id string, store_id string, stockout_gap_units double, overstock_excess_units double"
    transfers_df = plan_transfers(
        make_df(spark, schema, [("A", *store) for store in stores])
    )
    assert_rows_equal(
        transfers_df,
        [("A", "a", "x", 0.2), ("A", "b", "x", 0.1), ("A", "c", "y", 0.05)],
    )


def test_sale_at_recount_timestamp_is_applied_before_recount(spark):
    def to_timestamp(day):
        return datetime(2026, 1, 1) + timedelta(days=day)

    counts = [(1, 90, -1), (2, 7, 2), (3, 8, 2), (3, 8, 2), (4, None, 3), (5, -1, 5)]
    recounts_df = make_df(
        spark,
        schemas.INVENTORY_RECOUNTS,
        [(n, "s", "A", stock, 0, 0, to_timestamp(day)) for n, stock, day in counts],
    )
    snapshot_df = make_df(spark, schemas.INVENTORY_SNAPSHOT, [("s", "A", 10, 0, 0)])
    sales_rows = [("s", "A", to_timestamp(day), 1) for day in (-1, 0, 2, 2, 4, 6)]
    sales_df = make_df(
        spark,
        "store_id string, sku_id string, date timestamp_ntz, quantity double",
        sales_rows,
    )
    reconciled_df = reconcile_counts(
        recounts_df, snapshot_df, sales_df, date(2026, 1, 1)
    )
    assert_rows_equal(
        reconciled_df,
        [
            ("s", "A", to_timestamp(2), 8, None, 10, 3, 1),
            ("s", "A", to_timestamp(5), -1, to_timestamp(2), 8, 1, -8),
        ],
    )


@pytest.mark.parametrize(
    ("category", "sku_id", "figures"),
    [
        (None, None, (9, 305, 606, 4)),
        ("low", None, (2, 300, 444, 1)),
        (None, "3", (1, 0, 162, 0)),
        ("low", "3", (0, 0, 0, 0)),
    ],
)
def test_dashboard_filters_combine(risk, category, sku_id, figures):
    assert_rows_equal(
        dashboard.compute_view_kpis(dashboard.filter_risk_view(risk, category, sku_id)),
        [figures],
    )


def test_scorecard_sorts_forecast_by_week_and_requires_risk_row(risk, forecast):
    scorecards_df = build_sku_scorecards(
        risk, forecast.filter("sku_id <> '2'"), ["1", "2", "unknown"]
    )
    assert_rows_equal(
        scorecards_df.select("sku_id", "forecast"),
        [("1", [(WEEKS[0], 40), (WEEKS[1], 40)]), ("2", [])],
    )


def test_scorecards_are_published_as_json_lines(risk, forecast, out):
    out.write_all({"sku_risk_scoring": risk, "forecast_next_8_weeks": forecast})
    publishing.publish_scorecards(out)
    files = Path(out.path("sku_scorecards")).glob("*.json")
    documents = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(documents) == len(DEMAND)
    assert {
        "sku_id": "1",
        "forecast_8w_units": 80,
        "stock_on_hand": 50,
        "action": REORDER,
        "sales_at_risk": 300,
        "capital_locked": 0,
        "forecast": [
            {"week_start": "2026-01-05", "prediction": 40},
            {"week_start": "2026-01-12", "prediction": 40},
        ],
    } in documents


def test_action_lists_are_published_in_rank_order(risk, out):
    publishing.publish_action_lists(out, risk)

    def read_sku_ids(table_name):
        files = sorted(Path(out.path(table_name)).glob("*.csv"))
        return [
            row["sku_id"]
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]

    assert (read_sku_ids("reorder_list"), read_sku_ids("markdown_list")) == (
        list("1769"),
        ["2"],
    )


def test_published_dashboard_serves_filtered_page(spark, awkward_dir, out):
    kpis_df = plans.dashboard_refresh(spark, awkward_dir, out.root, sku_id="A")
    assert_rows_equal(
        kpis_df.filter("view_name = 'All'").select("sku_count", "sku_count_label"),
        [(1, "1")],
    )

    page = publishing.dashboard_page(out, sku_id="A")
    categories = [row.category for row in page["categories"].collect()]
    assert categories == ["", "All", "De\u0301cor", "Décor", "Snacks", "snacks"]
    assert [row.sku_id for row in page["decisions"].collect()] == ["A"]
    recent_df = plans.sku_timelines(spark, awkward_dir).filter(
        "sku_id = 'A' AND week_start >= '2025-10-06'"
    )
    assert_rows_equal(
        page["timeline"].drop("point_number"), recent_df.drop("point_number")
    )
    assert "timeline" not in publishing.dashboard_page(out)
