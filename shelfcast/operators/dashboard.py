"""Build the tables for the planning dashboard.

A *view* contains either all SKUs (the ``All`` view) or the SKUs of one category. A category that is
itself named ``All`` does not get a separate view.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    when,
)

from shelfcast.functions.labels import format_count, format_millions
from shelfcast.functions.numeric import total
from shelfcast.operators.features import sku_week_window
from shelfcast.operators.relational import (
    with_distributed_rank,
    union_all,
    top_k_per_group,
    with_empty_groups,
)
from shelfcast.operators.risk import REORDER, priority_order

ALL_CATEGORIES = "All"
CURRENCY = "INR"
DECISION_LIST_LIMIT = 50

_DECISION_COLUMNS = (
    "sku_id",
    "sku_name",
    "category",
    "forecast_8w_units",
    "stock_on_hand",
    "sales_at_risk",
    "capital_locked",
    "action",
)


def filter_risk_view(
    risk: DataFrame, category: str | None = None, sku_id: str | None = None
) -> DataFrame:
    """Apply the dashboard's category and SKU filters. ``None`` disables a filter."""
    for column, value in (("category", category), ("sku_id", sku_id)):
        if value is not None:
            risk = risk.filter(col(column) == value)
    return risk


def explode_views(skus: DataFrame) -> DataFrame:
    """Explode each row into one row per view it belongs to (one or two), identified by ``view_name``."""
    views = array_distinct(
        array(lit(ALL_CATEGORIES), coalesce("category", lit(ALL_CATEGORIES)))
    )
    return skus.withColumn("view_name", explode(views))


def _kpi_aggregations() -> list[Column]:
    return [
        count("sku_id").alias("sku_count"),
        total("sales_at_risk").alias("sales_at_risk"),
        total("capital_locked").alias("capital_locked"),
        count_if(col("action") == REORDER).alias("reorder_now_skus"),
    ]


def compute_view_kpis(view: DataFrame) -> DataFrame:
    """Compute the four KPIs for a single view."""
    return view.agg(*_kpi_aggregations())


def compute_kpis_per_view(risk: DataFrame) -> DataFrame:
    """Compute the KPIs for every view. ``All`` has a row even if there are no SKUs."""
    return (
        with_empty_groups(explode_views(risk), "view_name", [ALL_CATEGORIES])
        .groupBy("view_name")
        .agg(*_kpi_aggregations())
    )


def with_kpi_labels(kpis: DataFrame, currency: str = CURRENCY) -> DataFrame:
    """Add a formatted display label for each KPI."""
    return kpis.withColumns(
        {
            "sku_count_label": format_count("sku_count"),
            "sales_at_risk_label": format_millions("sales_at_risk", currency),
            "capital_locked_label": format_millions("capital_locked", currency),
            "reorder_now_label": format_count("reorder_now_skus"),
        }
    )


def count_actions_per_view(risk: DataFrame) -> DataFrame:
    """Return the SKU ``count`` per view and action, omitting actions with no SKUs."""
    return explode_views(risk).groupBy("view_name", "action").count()


def get_top_decisions(view: DataFrame, k: int = DECISION_LIST_LIMIT) -> DataFrame:
    """Return the top ``k`` SKUs of a single view in priority order."""
    return view.orderBy(*priority_order()).limit(k).select(*_DECISION_COLUMNS)


def get_top_decisions_per_view(
    risk: DataFrame, k: int = DECISION_LIST_LIMIT
) -> DataFrame:
    """Return the top ``k`` SKUs by priority for every view, ranked from 1."""
    ranked = top_k_per_group(
        explode_views(risk), "view_name", priority_order(), k, "list_rank"
    )
    return ranked.select("view_name", "list_rank", *_DECISION_COLUMNS)


def facet_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct non-null values in code point order, for use as filter options."""
    return df.select(column).filter(isnotnull(column)).distinct().orderBy(column)


def build_filter_options(catalog: DataFrame) -> DataFrame:
    """Build the category filter options and the SKU filter options per view, each ranked from 1."""
    categories = facet_values(catalog, "category").select(
        lit("category").alias("facet"),
        lit(ALL_CATEGORIES).alias("view_name"),
        col("category").alias("entry"),
    )
    skus = explode_views(catalog).select(
        lit("sku").alias("facet"), "view_name", col("sku_id").alias("entry")
    )
    ranked = with_distributed_rank(
        categories.unionByName(skus), [col("entry")], within=["facet", "view_name"]
    )
    return ranked.withColumnRenamed("rank", "list_rank")


def build_sku_timeline(
    actuals: DataFrame, forecast: DataFrame, skus: DataFrame
) -> DataFrame:
    """Union weekly actuals and forecasts into one numbered time series for each SKU in ``skus``."""

    def select_series(df: DataFrame, series: str, units_col: str) -> DataFrame:
        return df.select(
            "sku_id",
            "week_start",
            lit(series).alias("series"),
            col(units_col).alias("units"),
        )

    return (
        select_series(actuals, "actual", "units_sold")
        .unionByName(select_series(forecast, "forecast", "prediction"))
        .join(skus.select("sku_id").distinct(), "sku_id")
        .withColumn("point_number", row_number().over(sku_week_window()).cast("long"))
    )


def find_largest_view(risk: DataFrame) -> tuple[str, str] | None:
    """Return the category with the most SKUs (ties broken by name) and its highest-priority SKU, if any."""
    sku_counts = (
        risk.filter(col("category") != ALL_CATEGORIES).groupBy("category").count()
    )
    if largest := sku_counts.orderBy(desc("count"), "category").first():
        return (
            largest.category,
            get_top_decisions(filter_risk_view(risk, largest.category), 1)
            .first()
            .sku_id,
        )
    return None


def flatten_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten a page's panels into a long-format table of ``panel``, ``entry``, ``list_rank`` and ``amount``."""

    def select_entries(
        df: DataFrame, panel: Column, entry: Column, amount: Column, sort_key: Column
    ) -> DataFrame:
        columns = [
            panel,
            entry.cast("string"),
            amount.cast("double"),
            sort_key.cast("double"),
        ]
        return df.select(columns).toDF("panel", "entry", "amount", "order")

    kpi_names = ["sku_count", "sales_at_risk", "capital_locked", "reorder_now_skus"]
    kpis = panels["headline"].select(
        posexplode(map_from_arrays(lit(kpi_names), array(kpi_names)))
    )
    priority = col("sales_at_risk") + col("capital_locked")
    small_panels = [
        select_entries(kpis, lit("figures"), col("key"), col("value"), col("pos")),
        select_entries(
            panels["actions"],
            lit("actions"),
            col("action"),
            col("sku_count"),
            -col("sku_count"),
        ),
        select_entries(
            panels["decisions"],
            lit("decisions"),
            col("sku_id"),
            priority,
            -F.round(priority, 6),
        ),
    ]
    if "timeline" in panels:
        series = when(col("series") == "actual", "history").otherwise("forecast")
        small_panels.append(
            select_entries(
                panels["timeline"], series, col("week_start"), col("units"), lit(0)
            )
        )
    rank = row_number().over(Window.partitionBy("panel").orderBy("order", "entry"))

    # Only the SKU options grow with the catalog, so only they need a distributed rank.
    skus = select_entries(
        panels["skus"], lit("sku_options"), col("sku_id"), lit(None), lit(0)
    )
    ranked = (
        union_all(small_panels)
        .withColumn("rank", rank)
        .unionByName(with_distributed_rank(skus, [col("entry")]))
    )
    return ranked.select("panel", "entry", col("rank").alias("list_rank"), "amount")
