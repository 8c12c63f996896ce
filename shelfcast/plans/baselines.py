"""Queries for model inputs and the two baseline forecasts, which require no training."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.modelling import write_backtest_splits
from shelfcast.operators import backtesting, features, forecasting
from shelfcast.operators.backtesting import DEFAULT_CUTOFFS
from shelfcast.plans.retail import Retail, resolve_result_folder


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand for every SKU and week, zero-filling weeks with no sales."""
    return Retail(spark, data_dir).panel()


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: lags, rolling means, calendar features and category code."""
    return features.demand_features(Retail(spark, data_dir).panel(coded=True))


def forecast_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's latest year of demand and the features for its first forecast week."""
    retail = Retail(spark, data_dir)
    panel = retail.panel(retail.history.tail(features.HISTORY_WEEKS), coded=True)
    state = features.build_history_state(panel, retail.history.last).withColumns(
        features.build_next_week_features()
    )
    return state.select("sku_id", "week_start", "history", *features.MODEL_FEATURES)


def backtest_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Write the train/test split for each backtest fold and return a per-SKU summary of the splits."""
    folds = write_backtest_splits(
        resolve_result_folder(spark, out_dir), demand_features(spark, data_dir), cutoffs
    )
    return backtesting.describe_folds(folds)


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast eight weeks per SKU using its sales from 52 weeks earlier."""
    return Retail(spark, data_dir).naive_forecast


def recursive_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast eight weeks per SKU using a recursive four-week moving average."""
    return Retail(spark, data_dir).mean_forecast


def baseline_backtest_predictions(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Return recursive-mean and seasonal-naive predictions with actuals for each backtest cutoff."""
    return Retail(spark, data_dir).baseline_backtest(cutoffs)


def baseline_backtest_metrics(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Compute recursive-mean and seasonal-naive error metrics for each backtest fold."""
    return backtesting.backtest_metrics(
        Retail(spark, data_dir).baseline_backtest(cutoffs)
    )


def baseline_error_breakdown(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Break down baseline backtest errors by category and forecast horizon."""
    retail = Retail(spark, data_dir)
    return backtesting.error_breakdown(
        retail.baseline_backtest(cutoffs), retail.catalog
    )


def best_baseline_per_sku(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Return each SKU's best baseline by backtest error, with that baseline's eight-week forecast."""
    retail = Retail(spark, data_dir)
    panel = retail.panel(backtesting.backtest_span([*cutoffs, retail.history.last]))
    return backtesting.choose_baseline(
        backtesting.baseline_backtest(panel, cutoffs),
        forecasting.forecast_after_span(
            panel, forecasting.recursive_mean, retail.history
        ),
        forecasting.seasonal_naive_forecast(panel, retail.catalog, retail.horizon),
    )


def baseline_backtest_all_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both baselines from every possible forecast origin to show how accuracy varies over the year."""
    return backtesting.evaluate_rolling_baselines(Retail(spark, data_dir).panel())
