"""Multi-week demand forecasting.

A *scorer* adds a ``prediction`` column to a feature DataFrame, and a *trainer* fits a scorer on
training data. The boosted tree model and the baseline both implement this interface.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    isnotnull,
    posexplode,
    reverse,
)

from shelfcast.functions.calendar import (
    HORIZON_WEEKS,
    WEEKS_PER_YEAR,
    WeekSpan,
    add_weeks,
    week_spine,
)
from shelfcast.functions.numeric import clip_at_zero
from shelfcast.operators.cleaning import fill_nulls_with_zero
from shelfcast.operators.demand import get_week_span
from shelfcast.operators.features import (
    demand_features,
    build_history_state,
    build_next_week_features,
)
from shelfcast.schemas import FORECAST, SKU_WEEK_KEYS
from shelfcast.sources.storage import materialize

Scorer = Callable[[DataFrame], DataFrame]
Trainer = Callable[[DataFrame], Scorer]

RECURSIVE_MEAN_WEEKS = 4

# Materialize the forecast state at this step interval to keep the query plan small.
_STEPS_PER_PLAN = 13


def recursive_mean(features: DataFrame) -> DataFrame:
    """Predict next week's demand as the mean of the last four weeks (the baseline scorer)."""
    return features.withColumn("prediction", col(f"roll{RECURSIVE_MEAN_WEEKS}"))


def recursive_mean_trainer(_training_rows: DataFrame) -> Scorer:
    """Return the baseline scorer, which requires no training."""
    return recursive_mean


def predict_demand(scorer: Scorer, features: DataFrame) -> DataFrame:
    """Predict demand one week ahead, clipped at 0 and not rounded."""
    return scorer(features).withColumn("prediction", clip_at_zero("prediction"))


def recursive_forecast(
    scorer: Scorer, state: DataFrame, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Forecast one week at a time, feeding each prediction back into the history state.

    Each SKU's history is stored in a single row, so a step needs neither a shuffle nor an action.
    """
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one week, not {horizon}")
    features = build_next_week_features()
    next_state_columns = [
        *(name for name in state.columns if name not in ("history", "week_start")),
        concat(array("prediction"), "history").alias("history"),
        add_weeks("week_start", 1).alias("week_start"),
    ]
    for step in range(horizon):
        if step and step % _STEPS_PER_PLAN == 0:
            state = materialize(state)
        state = predict_demand(scorer, state.withColumns(features)).select(
            *next_state_columns
        )

    predictions = posexplode(reverse(F.slice("history", 1, horizon))).alias(
        "step", "prediction"
    )
    return state.select("sku_id", "fold_cutoff", predictions).select(
        add_weeks("fold_cutoff", col("step") + 1).alias("week_start"),
        "sku_id",
        "prediction",
        "fold_cutoff",
    )


def forecast_after_span(
    panel: DataFrame, scorer: Scorer, span: WeekSpan, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Forecast every panel SKU for the weeks that follow ``span``."""
    return recursive_forecast(
        scorer, build_history_state(panel, span.last), horizon
    ).select(*FORECAST.names)


def final_forecast(
    panel: DataFrame,
    trainer: Trainer,
    horizon: int = HORIZON_WEEKS,
    features: DataFrame | None = None,
) -> DataFrame:
    """Train on the full panel and forecast from its last week, using precomputed ``features`` if provided."""
    scorer = trainer(demand_features(panel) if features is None else features)
    return forecast_after_span(panel, scorer, get_week_span(panel), horizon)


def seasonal_naive(
    targets: DataFrame, history: DataFrame, period: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Add ``naive{period}``: the SKU's units sold ``period`` weeks before each target week, or 0 if missing."""
    column = f"naive{period}"
    lagged = history.select(
        add_weeks("week_start", period).alias("week_start"),
        "sku_id",
        col("units_sold").alias(column),
    )
    return fill_nulls_with_zero(
        targets.join(lagged, list(SKU_WEEK_KEYS), "left"), [column]
    )


def seasonal_naive_forecast(
    weekly: DataFrame, catalog: DataFrame, weeks: WeekSpan
) -> DataFrame:
    """Forecast ``weeks`` for every catalog SKU using its units sold 52 weeks earlier."""
    targets = catalog.select(week_spine(weeks).alias("week_start"), "sku_id")
    prior_year = weekly.filter(weeks.shift(-WEEKS_PER_YEAR).holds())
    return seasonal_naive(targets, prior_year).withColumnRenamed(
        "naive52", "prediction"
    )


def aggregate_forecast_totals(forecast: DataFrame) -> DataFrame:
    """Compute total and average weekly forecast demand per SKU."""
    return (
        forecast.filter(isnotnull("sku_id"))
        .groupBy("sku_id")
        .agg(
            F.sum("prediction").alias("forecast_8w_units"),
            avg("prediction").alias("avg_weekly_forecast"),
        )
    )
