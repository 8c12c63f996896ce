"""Shuffle and write volume tests for jobs over a multi-year history of synthetic sales."""

import pyarrow.parquet as pq
import pytest
from shelfcast.operators.backtesting import (
    DEFAULT_CUTOFFS,
    backtest_predictions,
    baseline_backtest,
)
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.demand import weekly_units
from shelfcast.operators.features import demand_features
from shelfcast.operators.forecasting import recursive_mean
from shelfcast.plans.retail import Retail
from shelfcast.schemas import SKU_WEEK_KEYS
from shelfcast.sources.storage import materialize
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def retail(spark, tmp_path_factory):
    """Build five years of time-ordered receipts with three lines each. Every hundredth line is duplicated."""
    data_dir = tmp_path_factory.mktemp("long")
    line_ids_df = spark.range(200_000, numPartitions=2).selectExpr(
        "if(id % 100 = 1, id - 1, id) AS id"
    )
    line_ids_df.selectExpr(
        "timestampadd(SECOND, id DIV 3 * 2357, TIMESTAMP_NTZ '2021-01-04') AS date",
        "format_string('R%010d', id DIV 3) AS receipt_id",
        "string(id DIV 3 % 7) AS store_id",
        "string(pmod(hash(id), 60)) AS sku_id",
        "string(hash(id DIV 3)) AS customer_id",
        "double(1 + pmod(hash(-id), 5)) AS quantity",
        *(
            "2D AS unit_price",
            "2 * quantity AS total_value",
            "0D AS discount_pct",
            "string(NULL) AS promo_id",
        ),
    ).write.parquet(str(data_dir / "sales_transactions.parquet"))
    spark.range(60).selectExpr(
        "string(id) AS sku_id",
        "'name' AS sku_name",
        "string(id % 3) AS category",
        "2D unit_price",
        "1D cost_price",
    ).write.parquet(str(data_dir / "sku_master.parquet"))
    return Retail(spark, str(data_dir))


def measure_shuffle_bytes(df):
    executor_source = (
        df.sparkSession._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    shuffle_counter = executor_source.metricRegistry().counter("shuffleBytesWritten")
    bytes_before = shuffle_counter.getCount()
    df.write.format("noop").mode("overwrite").save()
    return shuffle_counter.getCount() - bytes_before


def test_full_history_weekly_units_shuffle_less_than_hash_partitioning(retail):
    hash_partitioned_df = weekly_units(clean_sales(retail.sales, SKU_WEEK_KEYS))
    assert measure_shuffle_bytes(retail.weekly()) < 0.85 * measure_shuffle_bytes(
        hash_partitioned_df
    )
    assert_rows_equal(retail.weekly(), hash_partitioned_df)


def test_backtest_does_not_shuffle_history_outside_lookback_window(retail):
    panel_df = materialize(retail.panel(coded=True))
    scorers = dict.fromkeys(DEFAULT_CUTOFFS, recursive_mean)
    full_df, recent_df = (
        backtest_predictions(df, scorers)
        for df in (panel_df, panel_df.filter("week_start > '2024-08-01'"))
    )
    assert measure_shuffle_bytes(full_df) < 1.1 * measure_shuffle_bytes(recent_df)
    assert_rows_equal(full_df, baseline_backtest(panel_df, DEFAULT_CUTOFFS))
