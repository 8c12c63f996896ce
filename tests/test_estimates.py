"""Compare estimates with exact results on the sample tables and on inputs large enough to force approximation."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    length,
    lit,
    rand,
    sequence,
    when,
)

from shelfcast import plans, schemas
from shelfcast.operators import sketches
from shelfcast.operators.backtesting import with_prediction_intervals
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.demand import weekly_units
from shelfcast.plans.retail import Retail
from shelfcast.plans.sql import prepend_dependency_ctes
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.making import make_df, make_sale, make_sales_df


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(query, data_dir):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(prepend_dependency_ctes(query)).fetchall()


def assert_counts_close(estimated_df, exact_rows, worst):
    """Assert that estimated counts are close to exact counts, given rows of two keys and two counts.

    In each count column, at least 95% of estimates must be within 5%, and all must be within
    a relative error of ``worst`` or an absolute error of 3.
    """
    estimates, exact_counts = (
        {tuple(row[:2]): row[2:] for row in rows}
        for rows in (estimated_df.collect(), exact_rows)
    )
    assert estimates.keys() == exact_counts.keys()
    for column in (0, 1):
        errors = [
            (abs(estimates[key][column] - exact[column]), exact[column])
            for key, exact in exact_counts.items()
        ]
        assert sum(error <= 0.05 * exact for error, exact in errors) >= 0.95 * len(
            errors
        )
        assert all(error <= max(3, worst * exact) for error, exact in errors)


def assert_frequent_skus_found(estimates, exact_rows):
    """Assert that all frequent SKUs and no rare ones are reported, with counts within tolerance.

    ``exact_rows`` contains (store ID, SKU ID, store line count, store-SKU line count) tuples.
    """
    estimates = {(row.store_id, row.sku_id): row for row in estimates.collect()}
    for store_id, sku_id, store_lines, sku_lines in exact_rows:
        row = estimates.pop((store_id, sku_id), None)
        if row is None:
            assert sku_lines < 0.001 * store_lines
        else:
            assert sku_lines >= 0.0005 * store_lines and row.store_lines == store_lines
            assert abs(row.estimated_lines - sku_lines) <= 0.0005 * store_lines
    assert not estimates


def test_weekly_reach(spark, data_dir):
    exact_rows = run_exact_query(
        "SELECT week_start, sku_id, transactions, customers FROM weekly_demand",
        data_dir,
    )
    assert_counts_close(
        plans.approx_weekly_reach(spark, data_dir), exact_rows, worst=0.2
    )


def test_customer_rollup(spark, data_dir):
    query = """
        SELECT DISTINCT
            category,
            week_start,
            count(DISTINCT customer_id) OVER (PARTITION BY category, week_start),
            count(DISTINCT customer_id) OVER (PARTITION BY category ORDER BY week_start RANGE INTERVAL 84 DAY PRECEDING)
        FROM clean_sales
        JOIN sku_catalog USING (sku_id)
        WHERE category IS NOT NULL
    """
    assert_counts_close(
        plans.approx_customer_rollup(spark, data_dir),
        run_exact_query(query, data_dir),
        worst=0.15,
    )


def test_demand_quantiles(spark, data_dir):
    query = """
        SELECT category, list(units_sold ORDER BY units_sold)
        FROM weekly_demand
        JOIN sku_catalog USING (sku_id)
        WHERE category IS NOT NULL
        GROUP BY category
    """
    units_by_category = dict(run_exact_query(query, data_dir))
    for category, sku_week_count, *quantiles in plans.approx_demand_quantiles(
        spark, data_dir
    ).collect():
        units = np.array(units_by_category.pop(category))
        assert sku_week_count == len(units) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = np.flatnonzero(units == value) + 1
            assert (
                np.abs(ranks - probability * sku_week_count).min()
                <= 0.005 * sku_week_count + 1
            )
    assert not units_by_category


def test_frequent_skus(spark, data_dir):
    query = """
        SELECT store_id, sku_id, sum(count(*)) OVER (PARTITION BY store_id), count(*)
        FROM clean_sales
        WHERE store_id IS NOT NULL
        GROUP BY store_id, sku_id
    """
    assert_frequent_skus_found(
        plans.approx_frequent_skus(spark, data_dir), run_exact_query(query, data_dir)
    )


def test_frequent_skus_when_cardinality_far_exceeds_sketch_size(spark):
    row_id = col("id")
    sku = when(row_id % 2 == 0, floor(F.pow(rand(1), 3) * 1000)).otherwise(
        row_id + 1000
    )
    sales = spark.range(400_000, numPartitions=6).withColumns(
        {"store_id": lit("s1"), "sku_id": sku.cast("string")}
    )
    exact_counts = (
        sales.groupBy("store_id", "sku_id")
        .agg(lit(400_000), count("*"))
        .where("sku_id < 1000")
    )
    assert_frequent_skus_found(
        sketches.find_frequent_skus(sales), exact_counts.collect()
    )


def test_customer_sketches_stay_small_and_merge_without_double_counting(spark):
    monday = date(2025, 1, 6)
    weeks = [monday + timedelta(weeks=offset) for offset in (0, 12, 13)]
    # Each week has 50,000 customers, with a 50% overlap with the next week in the list.
    sales = make_sales_df(
        spark,
        [
            make_sale(str(week), receipt_id=str(n * 25_000))
            for n, week in enumerate(weeks)
        ],
    )
    first_customer_id = col("receipt_id").cast("int")
    sales = sales.withColumn(
        "customer_id",
        explode(
            sequence(first_customer_id, first_customer_id + 49_999).cast(
                "array<string>"
            )
        ),
    )

    customer_sketches = sketches.build_customer_sketches(
        sales, make_df(spark, "sku_id string, category string", [("A", "x")])
    )
    assert customer_sketches.agg(F.max(length("customers"))).first()[0] < 10_000
    exact_rows = [
        ("x", week, 50_000, rolling_count)
        for week, rolling_count in zip(weeks, (50_000, 75_000, 75_000), strict=True)
    ]
    assert_counts_close(
        sketches.estimate_rolling_customers(customer_sketches), exact_rows, worst=0.05
    )


def test_prediction_intervals_cover_about_80_percent_of_actuals(spark, medium_dir):
    retail = Retail(spark, medium_dir)
    actuals = weekly_units(clean_sales(retail.feed_sales))
    intervals = plans.forecast_intervals(spark, medium_dir).join(
        actuals, ["week_start", "sku_id"], "left"
    )
    pdf = intervals.fillna(0, ["units_sold"]).toPandas()
    assert len(pdf) == 8 * retail.catalog.count()
    assert pdf.prediction.between(pdf.low, pdf.high).all() and (pdf.low >= 0).all()
    assert 0.7 <= pdf.units_sold.between(pdf.low, pdf.high).mean() <= 0.9


def test_prediction_intervals_are_null_without_backtest(spark):
    forecast = make_df(spark, schemas.FORECAST, [(date(2026, 1, 5), "A", 3)])
    intervals = with_prediction_intervals(
        forecast, make_df(spark, schemas.BACKTEST_PREDICTIONS, [])
    )
    assert_rows_equal(intervals.select("prediction", "low", "high"), [(3, None, None)])
