"""Dashboard and scorecard queries based on the seasonal-naive forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast import schemas
from shelfcast.jobs import publishing
from shelfcast.operators import dashboard
from shelfcast.operators.relational import union_all
from shelfcast.plans.retail import Retail, resolve_result_folder
from shelfcast.session import run_concurrently
from shelfcast.sources.storage import materialize, create_empty_df


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category: str | None = None,
    sku_id: str | None = None,
) -> DataFrame:
    """Publish the dashboard tables and return overall and per-category headline metrics."""
    retail = Retail(spark, data_dir)
    out = resolve_result_folder(spark, out_dir)
    forecast = materialize(retail.naive_forecast)
    recent_demand = retail.weekly_demand(retail.recent)
    publishing.publish_dashboard(
        out, retail.catalog, retail.risk(forecast), forecast, recent_demand
    )
    return publishing.get_headline_metrics(out, category, sku_id)


def dashboard_page(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard, then write and return the pages for the largest category and its top-priority SKU."""
    out = resolve_result_folder(spark, out_dir)
    dashboard_folder = out.subfolder(publishing.DASHBOARD_FOLDER)
    dashboard_refresh(spark, data_dir, dashboard_folder.root)
    if not (
        largest_view := dashboard.find_largest_view(
            dashboard_folder.read("sku_risk_scoring")
        )
    ):
        return create_empty_df(spark, schemas.PAGE_ENTRIES)
    category, sku_id = largest_view

    def publish_page(name: str, *filters: str) -> DataFrame:
        panels = publishing.write_page(
            dashboard_folder, out.subfolder(f"{name}_page"), *filters
        )
        return dashboard.flatten_panels(panels).select(lit(name).alias("page"), "*")

    return union_all(
        run_concurrently(
            spark,
            [
                lambda: publish_page("category", category),
                lambda: publish_page("sku", category, sku_id),
            ],
        )
    )


def sku_scorecards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one JSON document per SKU with its action, financial impact and weekly forecast."""
    retail = Retail(spark, data_dir)
    out = resolve_result_folder(spark, out_dir)
    out.write(
        "sku_risk_scoring",
        retail.risk(out.store("forecast_next_8_weeks", retail.naive_forecast)),
    )
    return publishing.publish_scorecards(out)


def view_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SKUs by recommended action for each dashboard view."""
    return dashboard.count_actions_per_view(Retail(spark, data_dir).risk())


def decision_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 SKUs by priority for each dashboard view."""
    return dashboard.get_top_decisions_per_view(Retail(spark, data_dir).risk())


def sku_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each SKU's historical weekly demand and forecast into one time series for charting."""
    retail = Retail(spark, data_dir)
    return dashboard.build_sku_timeline(
        retail.weekly(), retail.naive_forecast, retail.catalog
    )


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted dashboard filter options: categories and the SKUs in each view."""
    return dashboard.build_filter_options(Retail(spark, data_dir).catalog)
