"""Four-stage planning pipeline that builds fourteen result tables from seven raw inputs.

Each stage reads the persisted output of earlier stages, so it can also be run on its own.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from shelfcast import schemas
from shelfcast.functions.calendar import require_mondays
from shelfcast.jobs.intake import count_records, read_sales_export
from shelfcast.jobs.progress import EXPLORE, FORECAST, INGEST, RISK, STAGES, Stage
from shelfcast.models.demand import fit_demand_model
from shelfcast.operators.backtesting import backtest, backtest_metrics
from shelfcast.operators.catalog import (
    find_rejected_skus,
    sku_catalog,
    with_category_codes,
)
from shelfcast.operators.cleaning import dedupe_exact
from shelfcast.operators.demand import clean_and_roll_up
from shelfcast.operators.exploration import (
    seasonality,
    slow_movers,
    top_skus,
    weekly_trend,
)
from shelfcast.operators.features import demand_features
from shelfcast.operators.forecasting import Trainer, final_forecast
from shelfcast.operators.inventory import inventory_by_sku
from shelfcast.operators.panel import dense_panel
from shelfcast.operators.quality import quality_report
from shelfcast.operators.risk import score_inventory_risk
from shelfcast.operators.risk_reports import action_summary, impact_summary
from shelfcast.session import cached, run_concurrently, small_scan_tasks
from shelfcast.sources.inputs import (
    PLANNING_INPUTS,
    read_dimensions,
    read_input,
    read_projected,
    require_inputs,
)
from shelfcast.sources.results import ResultFolder
from shelfcast.sources.storage import materialize

log = logging.getLogger(__name__)


def run_ingest(
    input_dir: str, out: ResultFolder, date_format: str | None = None
) -> None:
    """Clean the inputs and write weekly demand, inventory by SKU, anomaly flags and a data quality report.

    ``date_format`` is the Spark datetime pattern for non-ISO sales dates. Nothing is written unless all
    seven inputs exist with their required columns and at least one sale has a parseable date. Malformed
    sales lines and SKU master rows that later stages exclude are quarantined. Counts of valid and
    dropped sales records are written to ``audit/sales_record_counts``.
    """
    spark = out.spark
    paths = require_inputs(out.spark, input_dir, PLANNING_INPUTS)
    read_sales = partial(
        read_sales_export, spark, paths["sales_transactions"], date_format
    )
    sales, dimensions = run_concurrently(
        spark, [read_sales, partial(read_dimensions, spark, input_dir)]
    )
    write_tasks = [
        lambda: out.write("weekly_sku_demand_clean", clean_and_roll_up(sales.rows)),
        lambda: out.write(
            "inventory_by_sku", inventory_by_sku(dimensions["inventory_snapshot"])
        ),
        lambda: out.write(
            "anomaly_flags", dedupe_exact(dimensions["sku_inventory_flags"])
        ),
        lambda: out.write("data_quality_report", quality_report(dimensions)),
        lambda: out.subfolder("audit").write(
            "sales_record_counts", count_records(sales)
        ),
        lambda: out.quarantine("broken_sales_lines", sales.broken_lines()),
        lambda: out.quarantine(
            "sku_master", find_rejected_skus(dimensions["sku_master"])
        ),
    ]
    with INGEST.attempt(out), small_scan_tasks(spark):
        run_concurrently(spark, write_tasks)


def run_exploration(out: ResultFolder) -> None:
    """Write EDA tables for stored weekly demand: trend, top sellers, flagged slow movers and seasonality."""
    weekly_df = _read_weekly_units(out)
    flags = out.read("anomaly_flags")
    with EXPLORE.attempt(out), cached(weekly_df):
        out.write_all(
            {
                "eda_weekly_trend": weekly_trend(weekly_df),
                "eda_top_20_skus": top_skus(weekly_df),
                "eda_slow_movers": slow_movers(flags, weekly_df),
                "eda_week_of_year": seasonality(weekly_df),
            }
        )


def _read_weekly_units(out: ResultFolder) -> DataFrame:
    return out.read("weekly_sku_demand_clean").select(*schemas.WEEKLY_UNITS.names)


def run_forecast(
    input_dir: str,
    out: ResultFolder,
    trainer: Trainer = fit_demand_model,
    cutoffs: Sequence[date] = (),
) -> None:
    """Backtest at each cutoff, and forecast the next eight weeks with a model trained on all history.

    Without ``cutoffs``, the folds are counted back from the latest week.
    """
    weekly_df = _read_weekly_units(out)
    catalog = sku_catalog(read_input(out.spark, input_dir, "sku_master"))
    with FORECAST.attempt(out):
        panel = materialize(dense_panel(weekly_df, with_category_codes(catalog)))
        with cached(demand_features(panel)) as features:
            backtest_task = partial(
                backtest, panel, trainer, cutoffs, features=features
            )
            forecast_task = partial(final_forecast, panel, trainer, features=features)
            predictions, forecast = run_concurrently(
                out.spark, [backtest_task, forecast_task]
            )
        write_backtest(out, predictions)
        out.write("forecast_next_8_weeks", forecast)


def write_backtest(out: ResultFolder, predictions: DataFrame) -> None:
    """Write backtest predictions and per-fold metrics."""
    stored_predictions = out.store("forecast_backtest_predictions", predictions)
    out.write("forecast_backtest_metrics", backtest_metrics(stored_predictions))


def run_risk(
    input_dir: str, out: ResultFolder, forecast_path: str | None = None
) -> None:
    """Score inventory risk against the run's forecast, or a CSV or Parquet forecast at ``forecast_path``.

    An external forecast must contain ``week_start``, ``sku_id`` and ``prediction``, in any order.
    Extra columns are ignored.
    """
    catalog = sku_catalog(read_input(out.spark, input_dir, "sku_master"))
    if forecast_path is None:
        forecast = out.read("forecast_next_8_weeks")
    else:
        forecast = read_projected(out.spark, forecast_path, schemas.FORECAST)
    write_risk(
        out,
        score_inventory_risk(
            forecast, out.read("inventory_by_sku"), catalog, out.read("anomaly_flags")
        ),
    )


def write_risk(out: ResultFolder, risk_scores: DataFrame) -> None:
    """Write the risk scores and their action and impact summaries."""
    with RISK.attempt(out):
        risk_scores = out.store("sku_risk_scoring", risk_scores)
        out.write_all(
            {
                "risk_action_summary": action_summary(risk_scores),
                "risk_impact_summary": impact_summary(risk_scores),
            }
        )


def run_planning(
    input_dir: str,
    out: ResultFolder,
    trainer: Trainer = fit_demand_model,
    cutoffs: Sequence[date] = (),
    stages: Collection[Stage] = STAGES,
    resume: bool = False,
    date_format: str | None = None,
    forecast_path: str | None = None,
) -> list[Stage]:
    """Run ``stages`` (all four by default) and return those that ran. With ``resume``, skip completed stages."""
    require_mondays(*cutoffs)
    stage_runners = {
        INGEST: partial(run_ingest, input_dir, out, date_format),
        EXPLORE: partial(run_exploration, out),
        FORECAST: partial(run_forecast, input_dir, out, trainer, cutoffs),
        RISK: partial(run_risk, input_dir, out, forecast_path),
    }
    executed_stages = []
    for stage, run_stage in stage_runners.items():
        if stage in stages and not (resume and stage.is_finished(out)):
            log.info("Running the %s stage", stage.name)
            run_stage()
            executed_stages.append(stage)
    return executed_stages
