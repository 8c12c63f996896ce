"""Build the demand model's twelve features for past weeks (training) and for the next week (inference).

Training and inference features match for SKUs with a full year of history.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    explode,
    get,
    lit,
    month,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    weekofyear,
    when,
)

from shelfcast import schemas
from shelfcast.functions.calendar import (
    WEEKS_PER_YEAR,
    add_weeks,
    require_mondays,
    seasonal_wave,
    weeks_between,
)
from shelfcast.functions.numeric import null_to_zero

# Lag offsets and rolling mean window sizes, in weeks.
LAGS = (1, 2, 4, 13, 26, 52)
MEAN_WINDOWS = (4, 13, 52)

HISTORY_WEEKS = max(*LAGS, *MEAN_WINDOWS)
HISTORY_FEATURES = (
    *(f"lag{weeks}" for weeks in LAGS),
    *(f"roll{weeks}" for weeks in MEAN_WINDOWS),
)
MODEL_FEATURES = (*HISTORY_FEATURES, "sin52", "cos52", "category_code")


def sku_week_window() -> WindowSpec:
    """Return a window partitioned by SKU and ordered by week. On weekly data, the week count bounds partition size."""
    return Window.partitionBy("sku_id").orderBy("week_start")


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add the ISO ``week_of_year`` and the ``month`` of each week's Monday."""
    return df.withColumns(
        {"week_of_year": weekofyear("week_start"), "month": month("week_start")}
    )


def with_seasonal_terms(df: DataFrame, period: int = WEEKS_PER_YEAR) -> DataFrame:
    """Add a cyclical encoding of the week of year, named ``sin52`` and ``cos52`` by default."""
    sine, cosine = seasonal_wave("week_start", period)
    return df.withColumns({f"sin{period}": sine, f"cos{period}": cosine})


def with_lag_features(panel: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add ``lagN``, the SKU's units N weeks earlier, or null if there is not enough history."""
    return panel.withColumns(
        {
            f"lag{weeks}": F.lag("units_sold", weeks).over(sku_week_window())
            for weeks in lags
        }
    )


def with_rolling_means(
    panel: DataFrame, windows: Sequence[int] = MEAN_WINDOWS
) -> DataFrame:
    """Add ``rollN``, the SKU's mean units over the preceding N weeks, or null if the window is incomplete."""
    prior_weeks = row_number().over(sku_week_window()) - 1

    def trailing_mean(weeks: int) -> Column:
        return when(
            prior_weeks >= weeks,
            F.sum("units_sold").over(sku_week_window().rowsBetween(-weeks, -1)) / weeks,
        )

    return panel.withColumns(
        {f"roll{weeks}": trailing_mean(weeks) for weeks in windows}
    )


def drop_warmup(features: DataFrame) -> DataFrame:
    """Drop each SKU's first year, in which some lag or rolling features are still null."""
    return features.dropna(subset=list(HISTORY_FEATURES))


def demand_features(panel: DataFrame) -> DataFrame:
    """Build the training table from a dense panel with category codes. No feature leaks the target week's sales."""
    features = with_seasonal_terms(
        with_calendar_features(
            drop_warmup(with_rolling_means(with_lag_features(panel)))
        )
    )
    return features.select(*schemas.DEMAND_FEATURES.names)


def with_cutoffs(df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Explode each row into one row per ``fold_cutoff``, so that all folds are processed in one pass."""
    require_mondays(*cutoffs)
    return df.withColumn(
        "fold_cutoff", explode(lit(sorted(set(cutoffs))).cast("array<date>"))
    )


def build_history_state(
    panel: DataFrame, *cutoffs: date, depth: int = HISTORY_WEEKS
) -> DataFrame:
    """Build the initial forecast state from each SKU's history as of each cutoff.

    ``history`` holds at most ``depth`` weekly unit totals, newest first, and ``week_start`` is the next
    week to predict. ``category_code`` is retained if the panel has it.
    """
    lag = weeks_between("week_start", "fold_cutoff")
    sku_cols = [name for name in ("sku_id", "category_code") if name in panel.columns]
    sorted_history = sort_array(
        collect_list(struct("week_start", "units_sold")), asc=False
    )
    return (
        with_cutoffs(panel, cutoffs)
        .filter(lag.between(0, depth - 1))
        .groupBy(*sku_cols, "fold_cutoff")
        .agg(sorted_history["units_sold"].alias("history"))
        .withColumn("week_start", add_weeks("fold_cutoff", 1))
    )


def build_next_week_features() -> dict[str, Column]:
    """Return the feature expressions for a history state's next week, keyed by feature name.

    Lags beyond the available history default to 0, and rolling means allow partial windows.
    """

    def trailing_mean(weeks: int) -> Column:
        recent_units = F.slice("history", 1, weeks)
        return null_to_zero(
            try_divide(
                aggregate(recent_units, lit(0.0), lambda acc, x: acc + x),
                size(recent_units),
            )
        )

    sine, cosine = seasonal_wave("week_start")
    return {
        **{f"lag{weeks}": null_to_zero(get("history", weeks - 1)) for weeks in LAGS},
        **{f"roll{weeks}": trailing_mean(weeks) for weeks in MEAN_WINDOWS},
        "sin52": sine,
        "cos52": cosine,
    }
