"""Incremental planning: build the next plan from a stored plan, new sales and inventory recounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import ShelfcastError
from shelfcast.jobs.demand_updates import WeeklyDemandStore
from shelfcast.jobs.planning import write_risk
from shelfcast.jobs.stock_updates import StoreStock
from shelfcast.operators.catalog import sku_catalog, with_category_codes
from shelfcast.operators.demand import get_week_span
from shelfcast.operators.features import HISTORY_WEEKS, demand_features
from shelfcast.operators.forecasting import (
    Trainer,
    forecast_after_span,
    recursive_mean_trainer,
)
from shelfcast.operators.inventory import stock_positions
from shelfcast.operators.panel import dense_panel
from shelfcast.operators.risk import score_inventory_risk
from shelfcast.session import run_concurrently
from shelfcast.sources.inputs import read_dimensions
from shelfcast.sources.results import ResultFolder
from shelfcast.sources.storage import (
    resolve_uri,
    materialize,
    read_marker,
    write_marker,
)

_INPUTS = (
    "sales_transactions",
    "sku_master",
    "inventory_snapshot",
    "sku_inventory_flags",
)
_STORES_MARKER = "_stores"


def replan(
    input_dir: str,
    previous: ResultFolder,
    out: ResultFolder,
    feed: DataFrame,
    recounts: DataFrame,
    trainer: Trainer = recursive_mean_trainer,
) -> DataFrame:
    """Write the next plan to ``out`` and return a per-SKU comparison with the ``previous`` plan.

    ``input_dir`` holds the inputs of the initial plan. The first cycle initializes state stores for weekly
    demand and stock under ``out``. Later cycles reuse them, so each needs only its incremental data. Invalid
    sales lines and recounts are quarantined in ``out``. The tables in ``previous`` are not modified. A cycle
    is idempotent: it can be rerun after a partial failure or with the same inputs.
    """
    spark = out.spark
    if resolve_uri(spark, out.root) == resolve_uri(spark, previous.root):
        raise ShelfcastError(
            "The new plan needs a folder of its own, so that the previous one is kept"
        )
    opening_demand = previous.read("weekly_sku_demand_clean")
    old_risk = previous.read("sku_risk_scoring")
    sales_history, sku_master, snapshot, flags = read_dimensions(
        spark, input_dir, _INPUTS
    ).values()
    state_root = read_marker(spark, previous.path(_STORES_MARKER)) or out.path("stores")
    write_marker(spark, out.path(_STORES_MARKER), state_root)
    state_folder = ResultFolder(spark, state_root)

    def update_demand() -> DataFrame:
        demand_store = WeeklyDemandStore(state_folder, sales_history)
        demand_store.start(opening_demand)
        demand_store.apply_feed(feed, out)
        return materialize(demand_store.read())

    def update_stock() -> DataFrame:
        store_stock = StoreStock(state_folder)
        store_stock.start(snapshot)
        store_stock.apply(recounts, rejects_to=out)
        return materialize(stock_positions(store_stock.read()))

    demand, stock = run_concurrently(spark, [update_demand, update_stock])
    catalog = sku_catalog(sku_master)
    span = get_week_span(demand)
    encoded_catalog = with_category_codes(catalog)
    scorer = trainer(demand_features(dense_panel(demand, encoded_catalog, span)))
    forecast = forecast_after_span(
        dense_panel(demand, encoded_catalog, span.tail(HISTORY_WEEKS)), scorer, span
    )
    out.write_all(
        {
            "weekly_sku_demand_clean": demand,
            "inventory_by_sku": stock,
            "forecast_next_8_weeks": forecast,
        }
    )
    write_risk(
        out,
        score_inventory_risk(out.read("forecast_next_8_weeks"), stock, catalog, flags),
    )
    return compare_plans(
        old_risk, out.read("sku_risk_scoring"), out.read("forecast_next_8_weeks")
    )


def compare_plans(
    old_risk: DataFrame, new_risk: DataFrame, new_forecast: DataFrame
) -> DataFrame:
    """Join each SKU in the new plan to its previous forecast and action, which are null for new SKUs."""
    old_plan = old_risk.selectExpr(
        "sku_id", "forecast_8w_units AS old_forecast_units", "action AS old_action"
    )
    forecast_starts = new_forecast.groupBy("sku_id").agg(
        F.min("week_start").alias("forecast_start")
    )
    new_plan = new_risk.select(
        "sku_id",
        "forecast_8w_units",
        "stock_on_hand",
        "action",
        "sales_at_risk",
        "capital_locked",
    )
    return forecast_starts.join(old_plan, "sku_id", "left").join(new_plan, "sku_id")
