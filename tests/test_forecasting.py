"""Tests for features, recursive forecasts and backtests on a linear trend: SKU A sells t + 1 units in zero-based week t."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shelfcast import plans, schemas
from shelfcast.functions.calendar import WeekSpan
from shelfcast.operators import backtesting, features, forecasting
from shelfcast.operators.panel import dense_panel
from shelfcast.sources.storage import materialize
from tests.comparing import assert_rows_equal
from tests.making import make_df


def week(t):
    return date(2023, 1, 2) + timedelta(weeks=t)


def make_scorer(prediction_expr):
    return lambda df: df.withColumn("prediction", expr(prediction_expr))


@pytest.fixture(scope="module")
def panel(spark):
    """Build the dense test panel. SKU B is in the catalog but has no sales; SKU Z has sales but is not in the catalog."""
    weekly = make_df(
        spark,
        schemas.WEEKLY_UNITS,
        [(week(t), sku, t + 1, 0) for t in range(120) for sku in "AZ"],
    )
    catalog = make_df(
        spark,
        "sku_id string, category string, category_code int",
        [("A", "x", 0), ("B", None, -1)],
    )
    return materialize(dense_panel(weekly, catalog))


def forecast_sku_a(panel, prediction_expr, horizon=8):
    forecast = forecasting.recursive_forecast(
        make_scorer(prediction_expr),
        features.build_history_state(panel, week(111)),
        horizon,
    )
    rows = forecast.filter("sku_id = 'A'").sort("week_start").collect()
    assert [row.week_start for row in rows] == [
        week(112 + step) for step in range(horizon)
    ]
    return [row.prediction for row in rows]


def test_panel_contains_every_week_for_each_catalog_sku(panel):
    assert_rows_equal(
        panel.groupBy("sku_id").agg(count("*"), F.sum("units_sold")),
        [("A", 120, 7260), ("B", 120, 0)],
    )


def test_features_start_in_53rd_week_and_exclude_target_week(panel):
    features_df = features.demand_features(panel)
    assert features_df.count() == 136
    first_week_df = features_df.filter("sku_id = 'A'").sort("week_start").limit(1)
    assert_rows_equal(
        first_week_df.select("week_start", "units_sold", *features.HISTORY_FEATURES),
        [(week(52), 53, 52, 51, 49, 40, 27, 1, 50.5, 46, 26.5)],
    )


def test_inference_features_match_training_features(panel):
    columns = [*schemas.SKU_WEEK_KEYS, *features.MODEL_FEATURES]
    state = features.build_history_state(panel, *map(week, range(51, 119))).withColumns(
        features.build_next_week_features()
    )
    assert_rows_equal(
        state.select(columns), features.demand_features(panel).select(columns)
    )


def test_short_history_produces_zero_lags_and_partial_means(panel):
    state = (
        features.build_history_state(panel, week(2))
        .withColumns(features.build_next_week_features())
        .filter("sku_id = 'A'")
    )
    assert_rows_equal(
        state.select("history", *features.HISTORY_FEATURES),
        [([3, 2, 1], 3, 2, 0, 0, 0, 0, 2, 2, 2)],
    )


def test_recursive_forecast_uses_prior_predictions(panel):
    assert forecast_sku_a(panel, "roll4")[:2] == [110.5, 110.875]


def test_predictions_are_clipped_at_zero_before_next_step(panel):
    assert forecast_sku_a(panel, "if(lag1 = 0, 7, lag1 - 50)", horizon=4) == [
        62,
        12,
        0,
        7,
    ]


def test_horizon_can_span_multiple_query_plans(panel):
    assert forecast_sku_a(panel, "lag13 + 13", horizon=15) == list(range(113, 128))


def test_backtest_metrics_with_fixed_scorer(panel):
    predictions = backtesting.backtest(
        panel, lambda _train_df: make_scorer("lag1"), [week(111)]
    )
    metrics = backtesting.backtest_metrics(predictions)
    assert_rows_equal(metrics, [(week(111), 8, 36 / 932, 416 / 932, 2.25, 26)])
    assert_rows_equal(
        backtesting.backtest_summary(metrics), [(1, 36 / 932, 416 / 932, 1 - 36 / 416)]
    )


def test_each_fold_trains_on_weeks_up_to_its_cutoff(panel):
    def train_max_scorer(train_df):
        return make_scorer(f"{train_df.agg(F.max('units_sold')).first()[0]}D")

    predictions = backtesting.backtest(
        panel, train_max_scorer, [week(60), week(115), week(119)]
    )
    fold_counts = predictions.groupBy("fold_cutoff", "prediction").count()
    assert_rows_equal(fold_counts, [(week(60), 61, 16), (week(115), 116, 8)])


def test_fold_with_cutoff_before_panel_start_predicts_zero(panel):
    predictions = backtesting.backtest_predictions(
        panel, {week(-7): forecasting.recursive_mean}
    )
    assert_rows_equal(
        predictions.filter("sku_id = 'A'"),
        [(week(t), "A", t + 1, 0, 0, week(-7)) for t in (0, 1)],
    )


def test_backtest_summary_without_folds_returns_one_row(panel):
    metrics = backtesting.backtest_metrics(
        backtesting.backtest(panel, forecasting.recursive_mean_trainer, [week(200)])
    )
    assert_rows_equal(backtesting.backtest_summary(metrics), [(0, None, None, None)])


def test_split_includes_cutoff_week_in_training_set(panel):
    train_range, test_range = (
        df.agg(F.min("week_start"), F.max("week_start"))
        for df in backtesting.split_at_cutoff(panel, week(99))
    )
    assert_rows_equal(train_range, [(week(0), week(99))])
    assert_rows_equal(test_range, [(week(100), week(107))])


def test_rolling_cutoffs_match_default_spacing():
    assert (
        backtesting.rolling_cutoffs(WeekSpan.ending(date(2025, 12, 29), 100))
        == backtesting.DEFAULT_CUTOFFS
    )


def test_stored_splits_contain_all_features(spark, awkward_dir, out):
    plans.backtest_splits(spark, awkward_dir, out.root)
    test_df = spark.read.parquet(
        out.path("backtest_splits", "fold_cutoff=2025-08-04", "split=test")
    )
    assert_rows_equal(
        test_df,
        backtesting.split_at_cutoff(
            plans.demand_features(spark, awkward_dir), date(2025, 8, 4)
        )[1],
    )


def test_rejects_non_monday_cutoff(spark, awkward_dir):
    with pytest.raises(ValueError, match="2025-08-05"):
        plans.backtest_splits(
            spark, awkward_dir, cutoffs=[date(2025, 8, 4), date(2025, 8, 5)]
        )
