"""Access to the input tables and the derived DataFrames shared by most queries."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.calendar import (
    HORIZON_WEEKS,
    RECENT_WEEKS,
    WEEKS_PER_YEAR,
    WeekSpan,
)
from shelfcast.operators.backtesting import baseline_backtest, backtest_span
from shelfcast.operators.catalog import sku_catalog, with_category_codes
from shelfcast.operators.cleaning import (
    clean_sales,
    filter_valid_sales,
    with_week_start,
)
from shelfcast.operators.demand import clean_and_roll_up, get_sales_span, weekly_units
from shelfcast.operators.feed import parse_feed
from shelfcast.operators.forecasting import (
    RECURSIVE_MEAN_WEEKS,
    forecast_after_span,
    recursive_mean,
    seasonal_naive_forecast,
)
from shelfcast.operators.inventory import inventory_by_sku
from shelfcast.operators.panel import dense_panel
from shelfcast.operators.risk import score_inventory_risk
from shelfcast.schemas import SKU_WEEK_KEYS
from shelfcast.sources.inputs import read_input
from shelfcast.sources.results import ResultFolder
from shelfcast.sources.storage import materialize, new_workspace_path


class Retail:
    """Lazily built DataFrames backed by one input folder.

    Deduplicating sales is the most expensive step in nearly every query. Methods that take ``weeks``
    filter first, so a query over eight weeks of a five-year history shuffles only those weeks.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw input table by name."""
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def sales(self) -> DataFrame:
        """Raw sales transactions."""
        return self.table("sales_transactions")

    @cached_property
    def feed_sales(self) -> DataFrame:
        """Valid sales from the POS feed with ``week_start``, materialized to avoid reparsing."""
        return materialize(
            with_week_start(filter_valid_sales(parse_feed(self.table("sales_feed"))))
        )

    @cached_property
    def flags(self) -> DataFrame:
        """Raw inventory flags set by buyers."""
        return self.table("sku_inventory_flags")

    @cached_property
    def catalog(self) -> DataFrame:
        """The validated catalog, with one row per SKU."""
        return sku_catalog(self.table("sku_master"))

    @cached_property
    def coded_catalog(self) -> DataFrame:
        """The catalog with category codes."""
        return with_category_codes(self.catalog)

    @cached_property
    def stock(self) -> DataFrame:
        """Inventory per SKU, aggregated across all stores."""
        return inventory_by_sku(self.table("inventory_snapshot"))

    @cached_property
    def history(self) -> WeekSpan:
        """The span of weeks from the first sale to the last."""
        return get_sales_span(self.sales)

    @property
    def recent(self) -> WeekSpan:
        """The latest 13 weeks of sales history."""
        return self.history.tail(RECENT_WEEKS)

    @property
    def horizon(self) -> WeekSpan:
        """The weeks in the forecast horizon."""
        return self.history.following(HORIZON_WEEKS)

    @property
    def horizon_a_year_ago(self) -> WeekSpan:
        """The forecast horizon shifted back 52 weeks, used by the seasonal-naive forecast."""
        return self.horizon.shift(-WEEKS_PER_YEAR)

    def _sales_in(self, weeks: WeekSpan | None) -> DataFrame:
        return self.sales if weeks is None else self.sales.filter(weeks.holds("date"))

    def lines(self, weeks: WeekSpan | None = None) -> DataFrame:
        """Return cleaned sales lines."""
        return clean_sales(self._sales_in(weeks))

    def line_demand(self, weeks: WeekSpan | None = None) -> DataFrame:
        """Return cleaned sales lines with demand column names, for aggregations that can skip the weekly rollup."""
        return self.lines(weeks).withColumnsRenamed(
            {"quantity": "units_sold", "total_value": "revenue"}
        )

    def weekly(self, weeks: WeekSpan | None = None) -> DataFrame:
        """Aggregate units and revenue for each week and SKU with sales.

        The full history is range-partitioned by week to reduce shuffle size. For a subset of weeks, the savings
        would not justify the extra scan needed to compute the partition boundaries.
        """
        if weeks is None:
            return clean_and_roll_up(self.sales, weekly_units)
        return weekly_units(clean_sales(self._sales_in(weeks), SKU_WEEK_KEYS))

    def weekly_demand(self, weeks: WeekSpan | None = None) -> DataFrame:
        """Compute all eight demand metrics for each week and SKU with sales."""
        return clean_and_roll_up(self._sales_in(weeks))

    def panel(self, weeks: WeekSpan | None = None, coded: bool = False) -> DataFrame:
        """Build the dense panel, optionally limited to ``weeks``, with category codes if ``coded`` is true."""
        span = self.history if weeks is None else self.history & weeks
        return dense_panel(
            self.weekly(weeks), self.coded_catalog if coded else self.catalog, span
        )

    @cached_property
    def naive_forecast(self) -> DataFrame:
        """The seasonal-naive forecast for every catalog SKU."""
        return seasonal_naive_forecast(
            self.weekly(self.horizon_a_year_ago), self.catalog, self.horizon
        )

    @cached_property
    def mean_forecast(self) -> DataFrame:
        """The recursive-mean forecast for every catalog SKU."""
        return forecast_after_span(
            self.panel(self.history.tail(RECURSIVE_MEAN_WEEKS)),
            recursive_mean,
            self.history,
        )

    def baseline_backtest(self, cutoffs: Sequence[date]) -> DataFrame:
        """Return backtest predictions for the recursive-mean and seasonal-naive baselines."""
        return baseline_backtest(self.panel(backtest_span(cutoffs)), cutoffs)

    def risk(self, forecast: DataFrame | None = None) -> DataFrame:
        """Score inventory risk using ``forecast``, which defaults to the seasonal-naive forecast."""
        forecast = self.naive_forecast if forecast is None else forecast
        return score_inventory_risk(forecast, self.stock, self.catalog, self.flags)


def resolve_result_folder(
    spark: SparkSession, out_dir: str | None, fmt: str = "csv"
) -> ResultFolder:
    """Return the result folder for ``out_dir``, defaulting to a new path in the shared workspace."""
    return ResultFolder(
        spark, new_workspace_path(spark) if out_dir is None else out_dir, fmt
    )
