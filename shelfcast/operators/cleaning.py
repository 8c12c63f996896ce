"""Validate and deduplicate raw receipt lines to produce demand lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from shelfcast.functions.calendar import week_start
from shelfcast.functions.numeric import nan_to_null
from shelfcast.functions.text import quoted_col, parse_number
from shelfcast.operators.relational import aggregate_groups
from shelfcast.schemas import SALE_FIELDS, SALE_NUMERIC_FIELDS

# Partitioning by this key co-locates duplicates of a sale. It also co-locates a receipt's lines, which aids compression.
RECEIPT_KEY = ("date", "receipt_id")

# The fields required for a line to count as demand, mapped to the rejection reason used when they are null.
_REQUIRED_FIELDS = {
    "date": "no_date",
    "sku_id": "no_sku",
    "quantity": "no_quantity",
    "total_value": "no_value",
}


def coerce_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast ``columns`` (default: all floating-point columns) to double. NaN and unparseable strings become null."""
    dtypes = dict(df.dtypes)
    if columns is None:
        columns = [
            name for name, dtype in dtypes.items() if dtype in ("float", "double")
        ]

    def coerce_column(name: str) -> Column:
        return nan_to_null(
            parse_number(quoted_col(name))
            if dtypes[name] == "string"
            else quoted_col(name)
        )

    return df.withColumns({name: coerce_column(name) for name in columns})


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, treating null and NaN as equal."""
    return coerce_numeric(df).distinct()


def fill_nulls_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in ``columns`` with 0."""
    return df.fillna(0, subset=list(columns))


def drop_incomplete(sales: DataFrame) -> DataFrame:
    """Drop lines without a date, SKU, quantity or value. Other fields may be null."""
    return sales.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_FIELDS)
    )


def filter_positive_sales(sales: DataFrame) -> DataFrame:
    """Drop returns and zero-quantity lines rather than netting them against sales. Free items are kept."""
    return sales.filter((col("quantity") > 0) & (col("total_value") >= 0))


def rejection_reason() -> Column:
    """Return the reason for the first validation rule that a line fails, or null if it is valid."""
    return coalesce(
        *(when(isnull(name), reason) for name, reason in _REQUIRED_FIELDS.items()),
        when(col("quantity") <= 0, "quantity_not_positive"),
        when(col("total_value") < 0, "negative_value"),
    )


def promo_flag(promo_id: Column | str) -> Column:
    """Return 1 if ``promo_id`` is non-null, even for an unknown promotion, and 0 otherwise."""
    return isnotnull(promo_id).cast("int")


def select_sale_fields(sales: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ten fields that identify a sale plus ``extra_cols``, coercing numeric fields for comparison."""
    return coerce_numeric(sales.select(*SALE_FIELDS, *extra_cols), SALE_NUMERIC_FIELDS)


def filter_valid_sales(sales: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the sale fields and ``extra_cols`` of valid lines. Does not deduplicate or shuffle."""
    return filter_positive_sales(
        drop_incomplete(select_sale_fields(sales, *extra_cols))
    )


def with_week_start(sales: DataFrame) -> DataFrame:
    """Add ``week_start``, the Monday of each sale's week."""
    return sales.withColumn("week_start", week_start("date"))


def to_demand_lines(distinct_sales: DataFrame) -> DataFrame:
    """Add the promotion flag and fill null discounts with 0."""
    return fill_nulls_with_zero(distinct_sales, ["discount_pct"]).withColumn(
        "promo_flag", promo_flag("promo_id")
    )


def clean_sales(
    sales: DataFrame, partition_keys: Sequence[str] = RECEIPT_KEY
) -> DataFrame:
    """Return one demand line per distinct valid sale.

    Invalid lines are dropped before the shuffle. Discounts are filled after deduplication, so two lines
    that differ only in a null versus a zero discount remain separate sales.

    Duplicates are rare, so map-side aggregation would hold each input split in memory for little benefit.
    Lines are shuffled by ``partition_keys`` (sale fields or the week), so a later grouping by them needs no shuffle.
    """

    def clean_lines(df: DataFrame) -> DataFrame:
        return to_demand_lines(filter_positive_sales(drop_incomplete(df)).distinct())

    if sales.isStreaming:
        return to_demand_lines(with_week_start(filter_valid_sales(sales).distinct()))
    return aggregate_groups(
        with_week_start(select_sale_fields(sales)), partition_keys, clean_lines
    )
