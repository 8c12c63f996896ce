from pathlib import Path

import pytest

from shelfcast.errors import MissingInputError
from shelfcast.jobs.planning import run_planning
from shelfcast.operators.forecasting import recursive_mean_trainer
from shelfcast.sources.inputs import PLANNING_INPUTS, read_input
from shelfcast.sources.results import write_result_table

STATEMENT_BY_TABLE = {
    "weekly_sku_demand_clean": "weekly_demand",
    "inventory_by_sku": "inventory_by_sku",
    "anomaly_flags": "anomaly_flags",
    "data_quality_report": "data_quality_report",
    "eda_weekly_trend": "explore_demand",
    "eda_top_20_skus": "top_skus",
    "eda_slow_movers": "slow_movers",
    "eda_week_of_year": "week_of_year_seasonality",
    "forecast_backtest_metrics": "baseline_backtest_metrics",
    "forecast_backtest_predictions": "baseline_backtest_predictions",
    "forecast_next_8_weeks": "recursive_mean_forecast",
}


@pytest.fixture(scope="module")
def csv_dir(spark, small_dir, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    for name in PLANNING_INPUTS:
        write_result_table(
            read_input(spark, small_dir, name).repartition(3),
            str(export_dir / f"{name}.csv"),
        )
    return str(export_dir)


def test_nothing_is_written_when_inputs_are_missing(tmp_path, out):
    with pytest.raises(MissingInputError, match=", ".join(PLANNING_INPUTS)):
        run_planning(str(tmp_path), out)
    assert not Path(out.root).exists()
