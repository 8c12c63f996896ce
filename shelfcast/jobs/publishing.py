"""Publish planning results for the dashboard, buyers and downstream systems."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from shelfcast import schemas
from shelfcast.operators import dashboard
from shelfcast.operators.demand import filter_recent_weeks
from shelfcast.operators.relational import union_all
from shelfcast.operators.risk import MARKDOWN, REORDER
from shelfcast.operators.risk_reports import action_lists, action_summary
from shelfcast.operators.scorecards import build_sku_scorecards
from shelfcast.session import run_concurrently
from shelfcast.sources.results import ResultFolder
from shelfcast.sources.storage import materialize, replace_table

DASHBOARD_FOLDER = "dashboard"

_SCORECARD_TABLE = "scorecard_table"
_TABLE_BY_ACTION = {REORDER: "reorder_list", MARKDOWN: "markdown_list"}


def publish_dashboard(
    folder: ResultFolder,
    catalog: DataFrame,
    risk: DataFrame,
    forecast: DataFrame,
    recent_demand: DataFrame,
) -> None:
    """Overwrite the four tables that the dashboard reads."""
    folder.write_all(
        {
            "sku_master": catalog,
            "sku_risk_scoring": risk,
            "forecast_next_8_weeks": forecast,
            "weekly_demand_recent": recent_demand,
        }
    )


def get_headline_metrics(
    folder: ResultFolder, category: str | None = None, sku_id: str | None = None
) -> DataFrame:
    """Return the labelled KPIs for each view of a published dashboard, with the given filters applied."""
    risk = dashboard.filter_risk_view(folder.read("sku_risk_scoring"), category, sku_id)
    return dashboard.with_kpi_labels(dashboard.compute_kpis_per_view(risk))


def dashboard_page(
    folder: ResultFolder, category: str | None = None, sku_id: str | None = None
) -> dict[str, DataFrame]:
    """Return all panels of a published dashboard for the given filters. The timeline requires ``sku_id``."""
    risk = folder.read("sku_risk_scoring")
    view = dashboard.filter_risk_view(risk, category, sku_id)
    panels = {
        "categories": dashboard.facet_values(folder.read("sku_master"), "category"),
        "skus": dashboard.facet_values(
            dashboard.filter_risk_view(risk, category), "sku_id"
        ),
        "headline": dashboard.with_kpi_labels(dashboard.compute_view_kpis(view)),
        "actions": action_summary(view).orderBy(desc("sku_count"), "action"),
        "decisions": dashboard.get_top_decisions(view),
    }
    if sku_id is not None:
        weekly_demand = folder.read("weekly_demand_recent")
        forecast = folder.read("forecast_next_8_weeks")
        panels["timeline"] = dashboard.build_sku_timeline(
            weekly_demand, forecast, view
        ).orderBy("point_number")
    return panels


def write_page(
    folder: ResultFolder,
    out: ResultFolder,
    category: str | None = None,
    sku_id: str | None = None,
) -> dict[str, DataFrame]:
    """Write each ``dashboard_page`` panel in full to its own table in ``out`` and return the stored tables."""
    panels = dashboard_page(folder, category, sku_id)
    stored_panels = run_concurrently(
        out.spark, (partial(out.store_as_is, *panel) for panel in panels.items())
    )
    return dict(zip(panels, stored_panels, strict=True))


def publish_action_lists(out: ResultFolder, risk: DataFrame) -> DataFrame:
    """Overwrite the reorder and markdown lists, each in rank order, and return the union of the stored tables."""
    actions = action_lists(risk)
    out.write_all(
        {
            name: actions.filter(col("action") == action)
            for action, name in _TABLE_BY_ACTION.items()
        }
    )
    return union_all([out.read(name) for name in _TABLE_BY_ACTION.values()])


def publish_scorecards(out: ResultFolder) -> DataFrame:
    """Write one JSON scorecard per SKU from the stored risk and forecast tables, and return the stored scorecards.

    A Parquet copy is also written so that lookups do not have to parse every JSON document.
    """
    scorecards = build_sku_scorecards(
        out.read("sku_risk_scoring"), out.read("forecast_next_8_weeks")
    )
    replace_table(
        materialize(scorecards, out.path(_SCORECARD_TABLE)),
        out.path("sku_scorecards"),
        "json",
    )
    return out.spark.read.json(
        out.path("sku_scorecards"), schema=schemas.SCORECARDS, mode="FAILFAST"
    )


def publish_run(catalog: DataFrame, out: ResultFolder) -> None:
    """Publish all outputs of a completed planning run. Dashboard tables are written to a subfolder."""
    risk = out.read("sku_risk_scoring")
    forecast = out.read("forecast_next_8_weeks")
    recent_demand = filter_recent_weeks(out.read("weekly_sku_demand_clean"))
    publish_dashboard(
        out.subfolder(DASHBOARD_FOLDER), catalog, risk, forecast, recent_demand
    )
    publish_action_lists(out, risk)
    publish_scorecards(out)


def read_scorecards(out: ResultFolder) -> DataFrame:
    """Read the published scorecards from their Parquet copy."""
    out.require(_SCORECARD_TABLE)
    return out.spark.read.schema(schemas.SCORECARDS).parquet(out.path(_SCORECARD_TABLE))
