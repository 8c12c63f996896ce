"""Queries that write an initial table and apply incremental updates from the POS feed or inventory recounts."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.demand_updates import FeatureStore, WeeklyDemandStore
from shelfcast.jobs.planning import write_risk
from shelfcast.jobs.replanning import replan
from shelfcast.jobs.stock_updates import StoreStock, rescore_stored_risk
from shelfcast.operators.demand import restate_units
from shelfcast.operators.inventory import stock_positions
from shelfcast.plans.retail import Retail, resolve_result_folder
from shelfcast.session import many_small_groups, small_scan_tasks
from shelfcast.sources.storage import materialize


def weekly_demand_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write weekly demand, then upsert new, late-arriving and redelivered sales from each POS feed batch."""
    retail = Retail(spark, data_dir)
    demand_store = WeeklyDemandStore(
        resolve_result_folder(spark, out_dir), history=retail.sales
    )
    demand_store.start()
    demand_store.apply_feed(retail.table("sales_feed"))
    return demand_store.read()


def demand_features_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feature table, then refresh it with new and late-arriving sales from the POS feed."""
    retail = Retail(spark, data_dir)
    feature_store = FeatureStore(
        resolve_result_folder(spark, out_dir), retail.coded_catalog
    )
    initial_demand = materialize(retail.weekly())
    feature_store.rebuild(initial_demand)
    feature_store.refresh(
        materialize(restate_units(initial_demand, retail.sales, retail.feed_sales)),
        changed=retail.feed_sales,
    )
    return feature_store.read()


def inventory_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the inventory snapshot, then upsert recounts, keeping the latest count per store and SKU."""
    retail = Retail(spark, data_dir)
    store_stock = StoreStock(resolve_result_folder(spark, out_dir))
    store_stock.start(retail.table("inventory_snapshot"))
    store_stock.apply(retail.table("inventory_recounts"))
    return store_stock.read()


def risk_rescore_after_recounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rescore the stored risk table after recounts, reusing the forecast, and report which SKUs changed action."""
    out = resolve_result_folder(spark, out_dir)
    out.write("sku_risk_scoring", Retail(spark, data_dir).risk())
    return rescore_stored_risk(
        out, stock_positions(inventory_upsert(spark, data_dir, out.root))
    )


def replanning_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a plan from the recursive-mean forecast, replan with the POS feed and recounts, and compare the plans."""
    retail = Retail(spark, data_dir)
    out = resolve_result_folder(spark, out_dir)
    previous_plan = out.subfolder("previous_plan")
    with small_scan_tasks(spark), many_small_groups(spark):
        weekly_demand = retail.weekly_demand()
        previous_plan.write_all(
            {
                "weekly_sku_demand_clean": weekly_demand,
                "forecast_next_8_weeks": retail.mean_forecast,
            }
        )
    write_risk(previous_plan, retail.risk(previous_plan.read("forecast_next_8_weeks")))
    feed = retail.table("sales_feed")
    recounts = retail.table("inventory_recounts")
    return replan(data_dir, previous_plan, out.subfolder("new_plan"), feed, recounts)
