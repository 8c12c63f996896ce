"""Streaming jobs that monitor the point-of-sale (POS) feed against a published forecast or a stock snapshot.

Forecast tracking keeps sales within the forecast horizon in streaming state, which stops growing once the
horizon ends. Reorder alerts run indefinitely, so they use a persisted sales ledger instead of streaming state.
Each new forecast or snapshot requires a new stream with its own result folder.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, to_date
from pyspark.sql.streaming import StreamingQuery

from shelfcast import schemas
from shelfcast.jobs.demand_updates import SalesLedger
from shelfcast.operators.backtesting import track_forecast_error
from shelfcast.operators.cleaning import clean_sales, filter_valid_sales
from shelfcast.operators.demand import get_week_span, weekly_units
from shelfcast.operators.feed import parse_feed
from shelfcast.operators.inventory import reorder_alerts
from shelfcast.sources.results import ResultFolder, write_result_table
from shelfcast.sources.tables import KeyedTable, partition_by_hash, partition_by_quarter
from shelfcast.streaming.batches import start_foreach_batch

_SALT_BUCKETS = 1024


def _get_or_create_plan_snapshot(
    out: ResultFolder, name: str, plan_df: DataFrame
) -> DataFrame:
    """Return the plan snapshot, saving it on the first run so that all batches and restarts use the same plan."""
    if not out.has(name):
        write_result_table(plan_df, out.path(name), fmt="parquet")
    return out.spark.read.schema(plan_df.schema).parquet(out.path(name))


def _clean_feed_stream(feed_df: DataFrame, period_filter: Column) -> DataFrame:
    """Clean and deduplicate the feed, keeping the first occurrence of each sales line.

    Streaming deduplication has no map-side aggregation, so a POS terminal that floods the feed with one
    line would cause severe skew. A salted deduplication pass reduces those duplicates first.
    """
    sales_df = filter_valid_sales(parse_feed(feed_df), "line_id").filter(period_filter)
    return clean_sales(
        sales_df.withColumn("salt", pmod(F.hash("line_id"), lit(_SALT_BUCKETS)))
        .drop("line_id")
        .distinct()
    )


def start_forecast_tracking(
    feed_df: DataFrame,
    forecast_df: DataFrame,
    out: ResultFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``forecast_tracking`` with each forecast week's actual units and error."""
    forecast_df = _get_or_create_plan_snapshot(out, "tracked_forecast", forecast_df)
    actuals_table = KeyedTable(
        out.spark,
        out.path("tracked_actuals"),
        schemas.WEEKLY_UNITS,
        schemas.SKU_WEEK_KEYS,
        partition_by_quarter("week_start"),
    )
    if not out.has("forecast_tracking"):
        out.write(
            "forecast_tracking", track_forecast_error(forecast_df, actuals_table.read())
        )

    def process_batch(updated_actuals_df: DataFrame, _batch_id: int) -> None:
        actuals_table.upsert(updated_actuals_df)
        out.write(
            "forecast_tracking", track_forecast_error(forecast_df, actuals_table.read())
        )

    sales_df = _clean_feed_stream(feed_df, get_week_span(forecast_df).holds("date"))
    return start_foreach_batch(
        weekly_units(sales_df), out, "forecast_tracking", process_batch, interval
    )


def reorder_alerts_table(out: ResultFolder) -> KeyedTable:
    """Return the table that ``start_reorder_alerts`` writes alerts to."""
    return KeyedTable(
        out.spark,
        out.path("reorder_alerts"),
        schemas.REORDER_ALERTS,
        ["sku_id"],
        partition_by_hash("sku_id"),
    )


def start_reorder_alerts(
    feed_df: DataFrame,
    stock_df: DataFrame,
    start_date: date,
    out: ResultFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that alerts when sales on or after ``start_date`` reduce a SKU's stock below its reorder point.

    Late data can move an alert to an earlier date but never retract it, because sales only reduce stock.
    """
    stock_df = _get_or_create_plan_snapshot(out, "watched_stock", stock_df)
    alerts_table = reorder_alerts_table(out)
    ledger = SalesLedger(out.subfolder("reorder_alert_lines"))
    daily_units_table = KeyedTable(
        out.spark,
        out.path("daily_units"),
        schemas.DAILY_UNITS,
        ["sku_id", "day"],
        partition_by_quarter("day"),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        sales_df = out.scratch(
            "alert_batch",
            filter_valid_sales(parse_feed(batch_df)).filter(col("date") >= start_date),
        )
        ledger.add(sales_df)
        # Recompute the affected daily totals from the ledger so that replaying a batch is idempotent.
        day = to_date("date").alias("day")
        affected_keys_df = sales_df.select("sku_id", day).distinct()
        daily_units_df = (
            ledger.read_near(sales_df)
            .groupBy("sku_id", day)
            .agg(F.sum("quantity").alias("units_sold"))
        )
        daily_units_table.upsert(
            daily_units_df.join(affected_keys_df, ["sku_id", "day"], "left_semi")
        )
        alerts_table.upsert(
            reorder_alerts(
                daily_units_table.read().join(affected_keys_df, "sku_id", "left_semi"),
                stock_df,
            )
        )

    return start_foreach_batch(feed_df, out, "reorder_alerts", process_batch, interval)
