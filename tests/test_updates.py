from datetime import date, datetime, timedelta
from functools import partial

import pytest

from shelfcast import plans, schemas
from shelfcast.jobs import demand_updates
from shelfcast.jobs.demand_updates import FeatureStore, SalesLedger, WeeklyDemandStore
from shelfcast.jobs.stock_updates import StoreStock
from shelfcast.operators.demand import clean_and_roll_up
from shelfcast.operators.features import demand_features
from shelfcast.operators.panel import dense_panel
from shelfcast.operators.relational import narrow_to
from shelfcast.sources.tables import KeyedTable
from tests.comparing import assert_rows_equal
from tests.making import make_feed_rows, make_df, make_sale, make_sales_df, till_line
from tests.watching import (
    Interrupted,
    get_file_mtimes,
    count_rows_written,
    corrupt_files,
    stop_at,
)

HISTORY = [
    make_sale("2023-03-07"),
    make_sale("2023-03-07", "B"),
    make_sale("2024-06-04"),
    make_sale("2025-12-30"),
]
# A duplicate sale, a late-arriving sale from an already counted customer, and a sale in a new week.
INCREMENTAL_LOAD = [
    HISTORY[2],
    make_sale("2023-03-09", receipt_id="r2", unit_price=20.0),
    make_sale("2026-01-06"),
]


@pytest.fixture
def store(spark, out):
    store = WeeklyDemandStore(out, make_sales_df(spark, HISTORY))
    store.start()
    return store


@pytest.fixture(scope="module")
def rolled_up_at_once(spark):
    return clean_and_roll_up(make_sales_df(spark, HISTORY + INCREMENTAL_LOAD)).collect()


def test_apply_feed_updates_only_affected_weeks_and_is_idempotent(
    spark, out, store, rolled_up_at_once
):
    feed_df = make_df(
        spark,
        schemas.SALES_FEED,
        make_feed_rows([*map(till_line, INCREMENTAL_LOAD), "cut off"]),
    )
    initial_mtimes = get_file_mtimes(out.path("weekly_demand"))
    store.apply_feed(feed_df)
    assert_rows_equal(store.read(), rolled_up_at_once)
    assert initial_mtimes.items() <= get_file_mtimes(out.path("weekly_demand")).items()
    assert count_rows_written(out.path("weekly_demand"), since=initial_mtimes) == 2

    updated_mtimes = get_file_mtimes(out.path("weekly_demand"))
    store.start()
    store.apply_feed(feed_df)
    assert get_file_mtimes(out.path("weekly_demand")) == updated_mtimes
    assert_rows_equal(
        spark.read.parquet(out.path("quarantine", "feed_loads")).select("raw_line"),
        [("cut off",)],
    )


@pytest.mark.parametrize(
    ("owner", "step"),
    [(KeyedTable, "upsert"), (KeyedTable, "append"), (SalesLedger, "append")],
)
def test_interrupted_load_can_be_retried(spark, store, rolled_up_at_once, owner, step):
    with stop_at(owner, step), pytest.raises(Interrupted):
        store.apply(make_sales_df(spark, INCREMENTAL_LOAD))
    store.apply(make_sales_df(spark, INCREMENTAL_LOAD))
    assert_rows_equal(store.read(), rolled_up_at_once)


def test_load_above_broadcast_threshold_matches_full_rebuild(
    spark, store, rolled_up_at_once, monkeypatch
):
    monkeypatch.setattr(demand_updates, "narrow_to", partial(narrow_to, max_keys=0))
    store.apply(make_sales_df(spark, INCREMENTAL_LOAD))
    assert_rows_equal(store.read(), rolled_up_at_once)


@pytest.mark.parametrize("max_keys", [0, 1000])
def test_io_for_late_sales_across_partitions_scales_with_load_size(
    spark, out, monkeypatch, max_keys
):
    monkeypatch.setattr(
        demand_updates, "narrow_to", partial(narrow_to, max_keys=max_keys)
    )
    days = [f"{year}-{month:02}-15" for year in (2024, 2025) for month in range(1, 13)]
    history = [make_sale(day, f"S{i}") for day in days for i in range(100)]
    late_sales = [make_sale(day, "S7", receipt_id="late") for day in days[1::3]]
    store = WeeklyDemandStore(out, make_sales_df(spark, history))
    store.apply(make_sales_df(spark, history[:1]))

    corrupt_files(out.root, "**/part=20240115/*.parquet")
    initial_mtimes = get_file_mtimes(out.root)
    store.apply(make_sales_df(spark, late_sales))
    # Each late sale writes two staging rows (the sale and its weekly demand), one demand row and one ledger row.
    assert count_rows_written(out.root, since=initial_mtimes) == 4 * len(late_sales)
    assert_rows_equal(
        store.read(), clean_and_roll_up(make_sales_df(spark, history + late_sales))
    )


def test_apply_feed_copies_history_only_for_affected_weeks_and_skus(spark, out):
    days = [f"{year}-{month:02}-15" for year in (2024, 2025) for month in range(1, 13)]
    history = [make_sale(day, f"S{i}") for day in days for i in range(100)]
    # A duplicate sale, late-arriving sales, one after the history ends but within its last week, and one in a new week.
    feed_sales = [
        history[0],
        *(
            make_sale(day, "S7", receipt_id="fed")
            for day in (*days[1::3], "2025-12-21", "2026-01-06")
        ),
    ]
    store = WeeklyDemandStore(out, make_sales_df(spark, history))
    store.start()
    initial_mtimes = get_file_mtimes(out.root)
    store.apply_feed(
        make_df(
            spark, schemas.SALES_FEED, make_feed_rows([*map(till_line, feed_sales)])
        )
    )
    assert count_rows_written(out.root, since=initial_mtimes) < len(history) / 10

    other_sku_sales = [history[1], make_sale(days[0], "S8", receipt_id="later")]
    store.apply(make_sales_df(spark, other_sku_sales))
    assert_rows_equal(
        store.read(),
        clean_and_roll_up(make_sales_df(spark, history + feed_sales + other_sku_sales)),
    )


def test_feature_refresh_matches_full_rebuild_without_rewriting_earlier_weeks(
    spark, out
):
    def get_week_start(t):
        return date(2023, 1, 2) + timedelta(weeks=t)

    catalog_df = make_df(
        spark, "sku_id string, category_code int", [("A", 0), ("B", 1), ("unsold", -1)]
    )
    initial_rows = [
        (get_week_start(t), sku, t + 1, 1) for t in range(0, 140, 2) for sku in "AB"
    ]
    new_rows = [(get_week_start(121), "A", 500, 1), (get_week_start(143), "B", 7, 1)]
    weekly_df = make_df(spark, schemas.WEEKLY_UNITS, initial_rows + new_rows)

    store = FeatureStore(out, catalog_df)
    store.rebuild(make_df(spark, schemas.WEEKLY_UNITS, initial_rows))
    for _ in range(2):
        previous_mtimes = get_file_mtimes(out.path("demand_features"))
        store.refresh(weekly_df, changed=make_df(spark, schemas.WEEKLY_UNITS, new_rows))
        assert_rows_equal(
            store.read(), demand_features(dense_panel(weekly_df, catalog_df))
        )
        assert (
            previous_mtimes.items()
            <= get_file_mtimes(out.path("demand_features")).items()
        )
        # Five new weeks for each of three SKUs, plus 18 weeks for SKU A starting at its late-arriving sale.
        assert (
            count_rows_written(out.path("demand_features"), since=previous_mtimes)
            <= 5 * 3 + 18
        )


def test_keeps_latest_recount_regardless_of_arrival_order(spark, out):
    def make_recounts_df(*recounts):
        rows = [
            (recount_id, store_id, "A", units, 0, 0, datetime(2026, 1, day))
            for recount_id, store_id, units, day in recounts
        ]
        return make_df(spark, schemas.INVENTORY_RECOUNTS, rows)

    stock = StoreStock(out)
    stock.start(
        make_df(
            spark,
            schemas.INVENTORY_SNAPSHOT,
            [(store_id, "A", 5, 0, 0) for store_id in ("s1", "s2", "s3")],
        )
    )
    first_load_df = make_recounts_df(
        (1, "s1", 10, 9), (2, "s2", 20, 9), (3, "s4", 40, 9), (4, "s3", None, 9)
    )
    stock.apply(first_load_df, load_id=1)
    stock.apply(
        make_recounts_df((5, "s1", 11, 2), (6, "s2", -21, 9), (7, "s4", 41, 10)),
        load_id=2,
    )
    stock.apply(first_load_df, load_id=1)

    assert_rows_equal(
        stock.read().select("store_id", "stock_on_hand", "recount_id", "status"),
        [
            ("s1", 10, 1, "updated"),
            ("s2", -21, 6, "updated"),
            ("s3", 5, None, "kept"),
            ("s4", 41, 7, "inserted"),
        ],
    )
    rejected_df = spark.read.parquet(out.path("quarantine", "inventory_recounts"))
    assert_rows_equal(
        rejected_df.select("recount_id", "reason"), [(4, "no_stock_on_hand")]
    )


def test_rescoring_updates_the_stored_risk_tables(spark, awkward_dir, out):
    changes_df = plans.risk_rescore_after_recounts(spark, awkward_dir, out.root)
    stored_df = out.read("sku_risk_scoring").select("sku_id", "stock_on_hand", "action")
    assert changes_df.filter("action_changed").count() > 0
    assert_rows_equal(stored_df, changes_df.select("sku_id", "new_stock", "new_action"))
    assert_rows_equal(
        out.read("risk_action_summary"), changes_df.groupBy("new_action").count()
    )
