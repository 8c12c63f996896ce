"""Stock levels per SKU and per store, from the snapshot and from later recounts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from shelfcast.functions.numeric import total
from shelfcast.operators.cleaning import (
    coerce_numeric,
    dedupe_exact,
    fill_nulls_with_zero,
)
from shelfcast.schemas import STOCK_LEVEL_FIELDS, STORE_SKU_KEYS

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def _stock_level_aggregations() -> list[Column]:
    return [total(level).alias(level) for level in STOCK_LEVEL_FIELDS]


def inventory_by_sku(snapshot: DataFrame) -> DataFrame:
    """Count stores and sum stock levels per SKU after dropping exact duplicates."""
    return (
        dedupe_exact(snapshot.filter(isnotnull("sku_id")))
        .groupBy("sku_id")
        .agg(
            count_distinct("store_id").alias("stores_with_inventory"),
            *_stock_level_aggregations(),
        )
    )


def with_stock_levels(df: DataFrame, stock: DataFrame) -> DataFrame:
    """Join chain-wide stock levels by SKU, defaulting to 0 for SKUs without inventory."""
    return fill_nulls_with_zero(df.join(stock, "sku_id", "left"), STOCK_LEVEL_FIELDS)


def aggregate_inventory_by_store(snapshot: DataFrame) -> DataFrame:
    """Sum stock levels per store and SKU after dropping exact duplicates."""
    valid_rows = snapshot.filter(isnotnull("store_id") & isnotnull("sku_id"))
    return (
        dedupe_exact(valid_rows)
        .groupBy(*STORE_SKU_KEYS)
        .agg(*_stock_level_aggregations())
    )


def build_opening_stock(snapshot: DataFrame) -> DataFrame:
    """Build the initial store stock table, before any recounts are applied."""
    return aggregate_inventory_by_store(snapshot).withColumns(
        {
            "counted_at": lit(None).cast("timestamp_ntz"),
            "recount_id": lit(None).cast("long"),
            "status": lit(KEPT),
        }
    )


def _with_rejection_reason(recounts: DataFrame) -> DataFrame:
    reasons = (
        when(isnull(name), f"no_{name}")
        for name in (*STORE_SKU_KEYS, "counted_at", *STOCK_LEVEL_FIELDS)
    )
    return coerce_numeric(recounts, STOCK_LEVEL_FIELDS).withColumn(
        "reason", coalesce(*reasons)
    )


def get_rejected_recounts(recounts: DataFrame) -> DataFrame:
    """Return recounts missing a store, SKU, timestamp or stock level; ``reason`` names the first null field."""
    return _with_rejection_reason(recounts).filter(isnotnull("reason"))


def get_latest_recounts(recounts: DataFrame) -> DataFrame:
    """Return the latest valid recount per store and SKU, breaking ties by highest ``recount_id``."""
    return (
        _with_rejection_reason(recounts)
        .filter(isnull("reason"))
        .groupBy(*STORE_SKU_KEYS)
        .agg(
            F.max(struct("counted_at", "recount_id", *STOCK_LEVEL_FIELDS)).alias(
                "newest"
            )
        )
        .select(*STORE_SKU_KEYS, "newest.*")
    )


def get_recount_upserts(
    store_stock: DataFrame, latest_recounts: DataFrame
) -> DataFrame:
    """Return the rows of ``latest_recounts`` to upsert into the store stock table.

    Recounts that are not newer than the stored one are ignored, so arrival order does not matter.
    """
    existing = store_stock.select(
        *STORE_SKU_KEYS, "status", struct("counted_at", "recount_id").alias("stored")
    )
    is_newer = isnull("stored.counted_at") | (
        struct("counted_at", "recount_id") > col("stored")
    )
    status = when(col("status").isin(KEPT, UPDATED), UPDATED).otherwise(INSERTED)
    return (
        existing.join(latest_recounts, list(STORE_SKU_KEYS), "right")
        .filter(is_newer)
        .select(
            *STORE_SKU_KEYS,
            *STOCK_LEVEL_FIELDS,
            "counted_at",
            "recount_id",
            status.alias("status"),
        )
    )


def stock_positions(store_stock: DataFrame) -> DataFrame:
    """Aggregate store stock into chain-wide stock levels and recount coverage per SKU."""
    return store_stock.groupBy("sku_id").agg(
        count("*").alias("stores_with_inventory"),
        count("recount_id").alias("recounted_stores"),
        *_stock_level_aggregations(),
        F.max("counted_at").alias("last_counted_at"),
    )


def reconcile_counts(
    recounts: DataFrame, snapshot: DataFrame, lines: DataFrame, start_date: date
) -> DataFrame:
    """Reconcile each valid recount from ``start_date`` onward with the previous count and the sales in between.

    ``lines`` holds the cleaned sales lines. ``unexplained_units`` is the stock change not explained by sales:
    positive suggests deliveries and negative suggests shrinkage. The first count per store and SKU is compared
    with the snapshot. A sale with the same timestamp as a count is treated as preceding it. Counts with the
    same timestamp are deduplicated by highest ``recount_id``.

    Counts and sales are first aggregated to one row per store, SKU and timestamp. This bounds each window
    partition by the time range regardless of sales volume, and no sale is matched to more than one count.
    """
    valid_recounts = _with_rejection_reason(recounts).filter(isnull("reason"))
    counts = valid_recounts.select(
        *STORE_SKU_KEYS, col("counted_at").alias("date"), "recount_id", "stock_on_hand"
    )
    events = (
        counts.unionByName(
            lines.select(*STORE_SKU_KEYS, "date", "quantity"), allowMissingColumns=True
        )
        .filter((col("date") >= start_date) & isnotnull("store_id"))
        .groupBy(*STORE_SKU_KEYS, "date")
        .agg(
            max_by("stock_on_hand", "recount_id").alias("stock"),
            F.sum("quantity").alias("sold"),
        )
    )
    store_sku_window = Window.partitionBy(*STORE_SKU_KEYS)
    next_counted_at = F.min(when(isnotnull("stock"), col("date"))).over(
        store_sku_window.orderBy(desc("date"))
    )
    count_window = store_sku_window.orderBy("counted_at")
    return (
        events.withColumn("counted_at", next_counted_at)
        .filter(isnotnull("counted_at"))
        .groupBy(*STORE_SKU_KEYS, "counted_at")
        .agg(F.max("stock").alias("counted_stock"), total("sold").alias("units_sold"))
        .join(aggregate_inventory_by_store(snapshot), list(STORE_SKU_KEYS), "left")
        .select(
            *STORE_SKU_KEYS,
            "counted_at",
            "counted_stock",
            lag("counted_at").over(count_window).alias("previous_at"),
            coalesce(
                lag("counted_stock").over(count_window), "stock_on_hand", lit(0.0)
            ).alias("previous_stock"),
            "units_sold",
        )
        .withColumn(
            "unexplained_units",
            col("counted_stock") - col("previous_stock") + col("units_sold"),
        )
    )


def reorder_alerts(daily_units: DataFrame, stock: DataFrame) -> DataFrame:
    """Find the first day each SKU's stock falls below its reorder point, assuming no deliveries.

    SKUs that start below their reorder point are already on the reorder list and raise no alert.
    """
    eligible_stock = stock.filter(col("stock_on_hand") >= col("reorder_point"))
    cumulative_units = F.sum("units_sold").over(
        Window.partitionBy("sku_id").orderBy("day")
    )
    return (
        daily_units.join(eligible_stock, "sku_id")
        .withColumn("remaining", col("stock_on_hand") - cumulative_units)
        .filter(col("remaining") < col("reorder_point"))
        .groupBy("sku_id", "stock_on_hand", "reorder_point")
        .agg(
            F.min("day").alias("alert_date"),
            min_by("remaining", "day").alias("remaining_stock"),
        )
        .select(
            "sku_id", "alert_date", "stock_on_hand", "reorder_point", "remaining_stock"
        )
    )
