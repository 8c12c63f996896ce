"""Shuffle volume tests for the sales jobs, measured relative to one full shuffle of the synthetic sales data."""

import pytest

from shelfcast.jobs.demand_updates import SalesLedger, WeeklyDemandStore
from shelfcast.operators import relational
from shelfcast.operators.audit import audit_cleaning
from shelfcast.operators.demand import clean_and_roll_up, restate_units, weekly_units
from shelfcast.schemas import SALE_FIELDS
from shelfcast.sources.results import ResultFolder
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import PartitionedTable, partition_by_day
from tests.comparing import assert_rows_equal

LINE_COUNT = 40_000


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with automatic broadcast joins and runtime Bloom filters disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.optimizer.runtime.bloomFilter.enabled", "false")
    return session


@pytest.fixture(scope="module")
def sales(session):
    """Generate four weeks of distinct, valid sales, one per minute."""
    sales_df = session.range(LINE_COUNT, numPartitions=2).selectExpr(
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2025-01-06') AS date",
        "md5(string(id)) AS receipt_id",
        "string(id % 7) AS store_id",
        "string(id % 100) AS sku_id",
        "md5(string(-id)) AS customer_id",
        *(
            "1D AS quantity",
            "2D AS unit_price",
            "2D AS total_value",
            "0D AS discount_pct",
            "string(NULL) AS promo_id",
        ),
    )
    return materialize(sales_df)


@pytest.fixture(scope="module")
def shuffled_by(spark, sales):
    executor_source = (
        spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    )
    shuffle_counter = executor_source.metricRegistry().counter("shuffleBytesWritten")

    def measure_shuffle_bytes(action):
        bytes_before = shuffle_counter.getCount()
        action()
        return shuffle_counter.getCount() - bytes_before

    full_shuffle_bytes = measure_shuffle_bytes(
        sales.repartition(8, *SALE_FIELDS).toArrow
    )
    return lambda action: measure_shuffle_bytes(action) / full_shuffle_bytes


def test_audit_shuffles_full_rows_only_for_suspected_duplicates(sales, shuffled_by):
    def run_audit():
        audit = audit_cleaning(sales.union(sales.filter("sku_id = '7'")))
        assert_rows_equal(
            audit.totals().select("outcome", "row_count"),
            [("kept", LINE_COUNT), ("repeat", LINE_COUNT // 100)],
        )
        assert len(audit.dropped.collect()) == LINE_COUNT // 100

    assert shuffled_by(run_audit) < 0.6


def test_narrow_to_avoids_full_shuffle_when_keys_exceed_broadcast_limit(
    sales, shuffled_by, monkeypatch
):
    monkeypatch.setattr(relational, "SIEVE_WORDS", 64)
    redelivered_df = sales.filter("sku_id = '7'")
    assert (
        shuffled_by(
            lambda: assert_rows_equal(
                relational.narrow_to(sales, redelivered_df, SALE_FIELDS, 100),
                redelivered_df,
            )
        )
        < 0.2
    )


def ingest_in_two_batches(sales, ingest_batch):
    ingest_batch(sales.filter("date < '2025-01-20'"))
    ingest_batch(sales.filter("date >= '2025-01-20' OR sku_id = '7'"))


def test_ledger_shuffles_each_sale_once(session, sales, shuffled_by, tmp_path):
    ledger = SalesLedger(ResultFolder(session, str(tmp_path)))
    assert shuffled_by(lambda: ingest_in_two_batches(sales, ledger.add)) < 1.3
    assert_rows_equal(
        ledger.read().selectExpr("count(*)", "count(DISTINCT receipt_id)"),
        [(LINE_COUNT, LINE_COUNT)],
    )


def test_sales_write_and_weekly_aggregation_share_one_shuffle(
    session, sales, shuffled_by, tmp_path
):
    store = WeeklyDemandStore(ResultFolder(session, str(tmp_path)))
    assert shuffled_by(lambda: ingest_in_two_batches(sales, store.apply)) < 1.3
    assert_rows_equal(store.read(), clean_and_roll_up(sales))


def test_heavily_duplicated_sale_does_not_change_weekly_demand(
    session, sales, tmp_path
):
    duplicates_df = (
        sales.filter("date = '2025-01-06'")
        .selectExpr("*", f"explode(sequence(1, {LINE_COUNT}))")
        .select(*SALE_FIELDS)
    )
    store = WeeklyDemandStore(ResultFolder(session, str(tmp_path)))
    store.apply(sales.union(duplicates_df))
    assert_rows_equal(store.read(), clean_and_roll_up(sales))


def test_time_ordered_history_is_partitioned_by_week_without_shuffle(
    session, sales, shuffled_by, tmp_path
):
    store = WeeklyDemandStore(
        ResultFolder(session, str(tmp_path)),
        sales.filter("sku_id <> '7' OR store_id <> '0'"),
    )
    store.start()
    assert shuffled_by(lambda: store.apply(sales.filter("sku_id = '7'"))) < 0.2
    assert_rows_equal(store.read(), clean_and_roll_up(sales))


def test_copying_unclustered_rows_avoids_small_files(session, sales, tmp_path):
    table = PartitionedTable(
        session, str(tmp_path / "copy"), sales.schema, partition_by_day("date")
    )
    table.copy_from(sales.repartition(8, "receipt_id"))
    assert table.read().count() == LINE_COUNT
    assert len(list(tmp_path.glob("copy/*/*.parquet"))) == 28


def test_reading_restated_units_does_not_recompute_cleaning(sales, shuffled_by):
    history_df = sales.filter("hour(date) > 0")
    late_df = sales.filter("hour(date) = 0")
    restated_df = restate_units(
        materialize(clean_and_roll_up(history_df, weekly_units)), history_df, late_df
    )
    assert shuffled_by(restated_df.collect) < 0.1
    assert_rows_equal(restated_df, clean_and_roll_up(sales, weekly_units))
