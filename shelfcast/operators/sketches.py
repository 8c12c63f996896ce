"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results are too expensive.

Duplicate lines do not affect distinct counts, so those estimates read valid sales directly and
skip the deduplication shuffle.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from shelfcast.functions.calendar import RECENT_WEEKS
from shelfcast.operators.cleaning import filter_valid_sales, with_week_start
from shelfcast.schemas import SKU_WEEK_KEYS

# 2**13 HyperLogLog registers: at most about 8 KB per sketch, for a standard error near 1.2%.
_HLL_PRECISION = 13
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50_units": 0.5, "p90_units": 0.9, "p99_units": 0.99}


def _id_sketch(column: str) -> Column:
    # Hash the ids first, because the sketch ignores empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_PRECISION)


def estimate_weekly_distinct_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct receipts and customers per week and SKU in a single shuffle."""
    return (
        with_week_start(filter_valid_sales(sales))
        .groupBy(*SKU_WEEK_KEYS)
        .agg(
            hll_sketch_estimate(_id_sketch("receipt_id")).alias("transactions"),
            hll_sketch_estimate(_id_sketch("customer_id")).alias("customers"),
        )
    )


def build_customer_sketches(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``customers`` per category and week.

    Sales lines are pre-aggregated per SKU and week before the catalog join, so a best seller does
    not skew the join.
    """
    return (
        with_week_start(filter_valid_sales(sales))
        .groupBy(*SKU_WEEK_KEYS)
        .agg(_id_sketch("customer_id").alias("customers"))
        .join(
            catalog.filter(isnotnull("category")).select("sku_id", "category"), "sku_id"
        )
        .groupBy("category", "week_start")
        .agg(hll_union_agg("customers").alias("customers"))
    )


def estimate_rolling_customers(
    sketches: DataFrame, weeks: int = RECENT_WEEKS
) -> DataFrame:
    """Estimate distinct customers per category, both weekly and over a trailing window of ``weeks`` weeks."""
    window = (
        Window.partitionBy("category")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * (weeks - 1), 0)
    )
    return sketches.select(
        "category",
        "week_start",
        hll_sketch_estimate("customers").alias("weekly_customers"),
        hll_sketch_estimate(hll_union_agg("customers").over(window)).alias(
            "rolling_customers"
        ),
    )


def estimate_demand_quantiles(weekly: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 units sold per category, over SKU-weeks with sales."""
    quantiles = percentile_approx(
        "units_sold", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        weekly.join(catalog.filter(isnotnull("category")), "sku_id")
        .groupBy("category")
        .agg(
            count("*").alias("sku_weeks"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_skus(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the SKUs on at least ``min_share`` of each store's sales lines, using a frequent-items sketch.

    The sketch is sized to keep the error below a quarter of ``min_share``. A threshold of three quarters
    of ``min_share`` therefore returns every frequent SKU and none with less than half that share.
    """
    max_items_tracked = math.ceil(10 / min_share)
    k = math.ceil(2 / min_share)
    top_skus = call_function(
        "approx_top_k", col("sku_id"), lit(k), lit(max_items_tracked)
    )
    return (
        lines.filter(isnotnull("store_id"))
        .groupBy("store_id")
        .agg(count("*").alias("store_lines"), top_skus.alias("leaders"))
        .select(
            "store_id",
            "store_lines",
            inline("leaders").alias("sku_id", "estimated_lines"),
        )
        .filter(col("estimated_lines") >= 0.75 * min_share * col("store_lines"))
        .select("store_id", "sku_id", "store_lines", "estimated_lines")
    )
