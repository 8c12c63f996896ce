"""Rolling-origin backtests: forecast from past cutoffs and compare with actual sales."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    isnotnull,
    lead,
    lit,
    percentile_approx,
    row_number,
    sqrt,
    try_divide,
    when,
)

from shelfcast import schemas
from shelfcast.functions.accuracy import absolute_error, bias_ratio, mae, wape
from shelfcast.functions.calendar import (
    HORIZON_WEEKS,
    WEEKS_PER_YEAR,
    WeekSpan,
    weeks_between,
)
from shelfcast.functions.numeric import clip_at_zero
from shelfcast.operators.cleaning import fill_nulls_with_zero
from shelfcast.operators.demand import get_week_span
from shelfcast.operators.features import (
    HISTORY_WEEKS,
    demand_features,
    build_history_state,
    sku_week_window,
    with_cutoffs,
)
from shelfcast.operators.forecasting import (
    RECURSIVE_MEAN_WEEKS,
    Scorer,
    Trainer,
    aggregate_forecast_totals,
    recursive_forecast,
    recursive_mean,
)
from shelfcast.operators.relational import union_all
from shelfcast.session import cached, run_concurrently
from shelfcast.sources.storage import create_empty_df

# The last training week of each standard fold.
DEFAULT_CUTOFFS = (date(2025, 8, 4), date(2025, 10, 6), date(2025, 11, 3))

# One baseline must beat the other by more than floating-point noise to be chosen.
_TIE_TOLERANCE = 1e-9


def rolling_cutoffs(
    span: WeekSpan, weeks_back: Sequence[int] = (21, 12, 8)
) -> tuple[date, ...]:
    """Return cutoffs offset from the latest week. The default matches the spacing of the standard folds."""
    return tuple(span.last - timedelta(weeks=weeks) for weeks in weeks_back)


def filter_cutoffs_in_span(
    span: WeekSpan, cutoffs: Sequence[date], horizon: int = HORIZON_WEEKS
) -> list[date]:
    """Return the sorted, distinct cutoffs whose test period overlaps ``span``."""
    return [
        cutoff
        for cutoff in sorted(set(cutoffs))
        if span & WeekSpan.after(cutoff, horizon)
    ]


def backtest_span(cutoffs: Sequence[date], horizon: int = HORIZON_WEEKS) -> WeekSpan:
    """Return the week span needed to forecast and evaluate all folds. Training may need earlier weeks."""
    return WeekSpan(
        WeekSpan.ending(min(cutoffs), HISTORY_WEEKS).first,
        WeekSpan.after(max(cutoffs), horizon).last,
    )


def split_at_cutoff(
    df: DataFrame, cutoff: date, horizon: int = HORIZON_WEEKS
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set, up to and including the cutoff week, and a test set of the next ``horizon`` weeks."""
    test_weeks = WeekSpan.after(cutoff, horizon)
    return df.filter(col("week_start") <= cutoff), df.filter(test_weeks.holds())


def assign_folds(
    df: DataFrame, cutoffs: Sequence[date], horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Return the rows of all folds, labelled with ``fold_cutoff`` and a ``split`` of train or test."""
    weeks_ahead = weeks_between("fold_cutoff", "week_start")
    return (
        with_cutoffs(df, cutoffs)
        .filter(weeks_ahead <= horizon)
        .withColumn("split", when(weeks_ahead <= 0, "train").otherwise("test"))
    )


def describe_folds(folds: DataFrame) -> DataFrame:
    """Summarise the weeks covered and units sold per fold, split and SKU."""
    return folds.groupBy("fold_cutoff", "split", "sku_id").agg(
        count("*").alias("week_count"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.sum("units_sold").alias("units_sold"),
    )


def select_holdout_weeks(
    panel: DataFrame, cutoffs: Sequence[date], horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Return each fold's test rows, with the seasonal-naive forecast as ``naive52``."""
    with_naive = panel.withColumn(
        "naive52", F.lag("units_sold", WEEKS_PER_YEAR, 0.0).over(sku_week_window())
    )
    return (
        assign_folds(with_naive, cutoffs, horizon)
        .filter(col("split") == "test")
        .drop("split")
    )


def align_forecast(holdout: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left-join each fold's predictions to its holdout rows, using 0 for SKUs with no history."""
    aligned = holdout.join(predictions, ["fold_cutoff", *schemas.SKU_WEEK_KEYS], "left")
    return fill_nulls_with_zero(aligned, ["prediction"]).select(
        *schemas.BACKTEST_PREDICTIONS.names
    )


def backtest_predictions(
    panel: DataFrame, scorers: Mapping[date, Scorer], horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Return actual units, the scorer's forecast and the seasonal-naive forecast for each fold's holdout weeks.

    Folds may overlap, so ``fold_cutoff`` is part of the key.
    """
    if not scorers:
        return create_empty_df(panel.sparkSession, schemas.BACKTEST_PREDICTIONS)
    forecasts = [
        recursive_forecast(scorer, build_history_state(panel, cutoff), horizon)
        for cutoff, scorer in scorers.items()
    ]
    backtest_panel = panel.filter(backtest_span(list(scorers), horizon).holds())
    return align_forecast(
        select_holdout_weeks(backtest_panel, list(scorers), horizon),
        union_all(forecasts),
    )


def baseline_backtest(
    panel: DataFrame, cutoffs: Sequence[date], horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Backtest the recursive-mean baseline. It needs no training, so all folds are forecast in one pass."""
    state = build_history_state(panel, *cutoffs, depth=RECURSIVE_MEAN_WEEKS)
    return align_forecast(
        select_holdout_weeks(panel, cutoffs, horizon),
        recursive_forecast(recursive_mean, state, horizon),
    )


def backtest(
    panel: DataFrame,
    trainer: Trainer,
    cutoffs: Sequence[date] = (),
    horizon: int = HORIZON_WEEKS,
    features: DataFrame | None = None,
) -> DataFrame:
    """Train one model per cutoff concurrently and return the backtest predictions.

    ``cutoffs`` defaults to the rolling cutoffs. The panel is read many times, so materialize it first.
    Features have no look-ahead, so all folds train on slices of one ``features`` table, which may be precomputed.
    """
    span = get_week_span(panel)
    cutoffs = filter_cutoffs_in_span(span, cutoffs or rolling_cutoffs(span), horizon)
    with cached(
        demand_features(panel) if features is None else features
    ) as cached_features:
        training_tasks = [
            partial(trainer, split_at_cutoff(cached_features, cutoff)[0])
            for cutoff in cutoffs
        ]
        scorers = run_concurrently(panel.sparkSession, training_tasks)
    return backtest_predictions(
        panel, dict(zip(cutoffs, scorers, strict=True)), horizon
    )


def backtest_metrics(predictions: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Compute pooled WAPE and MAE per fold for the model and the seasonal-naive baseline."""
    return predictions.groupBy("fold_cutoff").agg(
        lit(horizon).alias("horizon_weeks"),
        wape("units_sold", "prediction").alias("model_wape"),
        wape("units_sold", "naive52").alias("seasonal_naive_wape"),
        mae("units_sold", "prediction").alias("model_mae"),
        mae("units_sold", "naive52").alias("naive_mae"),
    )


def backtest_summary(metrics: DataFrame) -> DataFrame:
    """Return one row with the unweighted mean WAPE across folds and the relative reduction versus seasonal naive."""
    return metrics.agg(
        count("*").alias("fold_count"),
        avg("model_wape").alias("mean_model_wape"),
        avg("seasonal_naive_wape").alias("mean_naive_wape"),
    ).withColumn("wape_reduction", 1 - try_divide("mean_model_wape", "mean_naive_wape"))


def error_breakdown(predictions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute WAPE and bias of both forecasts per category and horizon step, pooled across folds."""
    return (
        predictions.join(catalog.filter(isnotnull("category")), "sku_id")
        .groupBy(
            "category",
            weeks_between("fold_cutoff", "week_start").cast("int").alias("weeks_ahead"),
        )
        .agg(
            F.sum("units_sold").alias("units_sold"),
            wape("units_sold", "prediction").alias("model_wape"),
            wape("units_sold", "naive52").alias("seasonal_naive_wape"),
            bias_ratio("units_sold", "prediction").alias("model_bias_ratio"),
            bias_ratio("units_sold", "naive52").alias("naive_bias_ratio"),
        )
    )


def choose_baseline(
    predictions: DataFrame, mean_forecast: DataFrame, naive_forecast: DataFrame
) -> DataFrame:
    """Select each SKU's baseline and its forecast by lowest backtest error. Ties go to seasonal naive."""
    errors = predictions.groupBy("sku_id").agg(
        absolute_error("units_sold", "prediction").alias("recursive_error"),
        absolute_error("units_sold", "naive52").alias("naive_error"),
    )
    mean_totals = aggregate_forecast_totals(mean_forecast).select(
        "sku_id", col("forecast_8w_units").alias("by_mean")
    )
    naive_totals = aggregate_forecast_totals(naive_forecast).select(
        "sku_id", col("forecast_8w_units").alias("by_naive")
    )
    candidates = mean_totals.join(naive_totals, "sku_id").join(errors, "sku_id", "left")
    mean_is_better = col("naive_error") - col("recursive_error") > _TIE_TOLERANCE
    return fill_nulls_with_zero(candidates, ["recursive_error", "naive_error"]).select(
        "sku_id",
        "recursive_error",
        "naive_error",
        when(mean_is_better, "recursive_mean")
        .otherwise("seasonal_naive")
        .alias("method"),
        when(mean_is_better, col("by_mean"))
        .otherwise(col("by_naive"))
        .alias("forecast_8w_units"),
    )


def evaluate_rolling_baselines(
    panel: DataFrame, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Compute both baselines' WAPE at every origin with a year of history and a full horizon of actuals.

    Each panel row is a forecast origin whose lags and leads share one window, so the panel
    is neither replicated per origin nor shuffled again.
    """
    steps = range(1, horizon + 1)
    window = sku_week_window()
    origins = panel.select(
        col("week_start").alias("fold_cutoff"),
        *(
            F.lag("units_sold", lag).over(window).alias(f"past{lag}")
            for lag in range(RECURSIVE_MEAN_WEEKS)
        ),
        *(
            F.lag("units_sold", WEEKS_PER_YEAR - step)
            .over(window)
            .alias(f"naive{step}")
            for step in steps
        ),
        *(
            lead("units_sold", step).over(window).alias(f"actual{step}")
            for step in steps
        ),
    ).filter(isnotnull("naive1") & isnotnull(f"actual{horizon}"))

    recent_units = [col(f"past{lag}") for lag in range(RECURSIVE_MEAN_WEEKS)]
    for step in steps:
        origins = origins.withColumn(
            f"mean{step}", clip_at_zero(sum(recent_units) / len(recent_units))
        )
        recent_units = [col(f"mean{step}"), *recent_units[:-1]]

    actual_units = F.sum(sum(col(f"actual{step}") for step in steps))
    mean_error, naive_error = (
        F.sum(
            sum(
                F.abs(col(f"actual{step}") - col(f"{baseline}{step}")) for step in steps
            )
        )
        for baseline in ("mean", "naive")
    )
    return origins.groupBy("fold_cutoff").agg(
        actual_units.alias("units_sold"),
        try_divide(mean_error, actual_units).alias("model_wape"),
        try_divide(naive_error, actual_units).alias("seasonal_naive_wape"),
    )


def with_prediction_intervals(
    forecast: DataFrame, predictions: DataFrame, coverage: float = 0.8
) -> DataFrame:
    """Add ``low`` and ``high`` prediction interval bounds for weekly demand at the nominal ``coverage``.

    Bounds come from residual quantiles per horizon step in the same method's backtest ``predictions``,
    and are null for steps without any. Count errors grow with the square root of the demand level, so
    residuals are scaled by it to pool them across SKUs.
    """
    scale = sqrt(col("prediction") + 1)
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    residual_quantiles = predictions.groupBy(
        weeks_between("fold_cutoff", "week_start").alias("weeks_ahead")
    ).agg(
        percentile_approx(
            (col("units_sold") - col("prediction")) / scale, quantile_levels
        ).alias("errors")
    )
    low, high = (
        when(
            isnotnull("errors"),
            clip_at_zero(col("prediction") + scale * col("errors")[i]),
        )
        for i in (0, 1)
    )
    return (
        forecast.withColumn("weeks_ahead", row_number().over(sku_week_window()))
        .join(
            broadcast(residual_quantiles), "weeks_ahead", "left"
        )  # Small enough to broadcast: one row per step.
        .select(*forecast.columns, low.alias("low"), high.alias("high"))
    )


def track_forecast_error(forecast: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the weekly error of a published forecast against the actuals available so far."""
    return (
        fill_nulls_with_zero(
            forecast.join(actuals, list(schemas.SKU_WEEK_KEYS), "left"), ["units_sold"]
        )
        .groupBy("week_start")
        .agg(
            F.sum("prediction").alias("forecast_units"),
            F.sum("units_sold").alias("actual_units"),
            absolute_error("units_sold", "prediction").alias("absolute_error"),
            wape("units_sold", "prediction").alias("wape"),
        )
    )
