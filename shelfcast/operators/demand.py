"""Rolling demand lines up to weeks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    try_divide,
    when,
)

from shelfcast.functions.calendar import (
    NO_WEEKS,
    RECENT_WEEKS,
    WeekSpan,
    add_weeks,
    week_start,
)
from shelfcast.functions.numeric import total
from shelfcast.operators.cleaning import (
    RECEIPT_KEY,
    to_demand_lines,
    clean_sales,
    drop_incomplete,
    filter_positive_sales,
    select_sale_fields,
    filter_valid_sales,
    with_week_start,
)
from shelfcast.operators.relational import narrow_to, union_all, aggregate_groups
from shelfcast.schemas import SALE_FIELDS, SKU_WEEK_KEYS
from shelfcast.sources.storage import materialize


def get_week_span(rows: DataFrame, column: str = "week_start") -> WeekSpan:
    """The weeks from the earliest to the latest value of a date or timestamp column. Runs a job."""
    first, last = rows.agg(week_start(F.min(column)), week_start(F.max(column))).first()
    return NO_WEEKS if first is None else WeekSpan(first, last)


def get_sales_span(sales: DataFrame) -> WeekSpan:
    """The weeks from the first to the last usable raw sale. Repeats cannot move either end."""
    return get_week_span(filter_valid_sales(sales), "date")


def filter_recent_weeks(weekly: DataFrame, weeks: int = RECENT_WEEKS) -> DataFrame:
    """The rows of the table's latest ``weeks`` calendar weeks, the same window for every SKU."""
    return weekly.filter(get_week_span(weekly).tail(weeks).holds())


def weekly_units(lines: DataFrame) -> DataFrame:
    """Units and revenue of clean lines per week and SKU with a sale; all that forecasting needs."""
    return lines.groupBy(*SKU_WEEK_KEYS).agg(
        F.sum("quantity").alias("units_sold"), F.sum("total_value").alias("revenue")
    )


def restate_units(
    weekly: DataFrame, history: DataFrame, arrived: DataFrame
) -> DataFrame:
    """The weekly units of the raw sales ``history``, brought up to date with newly ``arrived`` ones.

    Only the weeks and SKUs that the arrivals touch are cleaned and summed again.
    """
    touched = narrow_to(
        with_week_start(history), with_week_start(arrived), SKU_WEEK_KEYS
    )
    restated = materialize(
        weekly_units(
            clean_sales(
                select_sale_fields(touched).unionByName(select_sale_fields(arrived)),
                SKU_WEEK_KEYS,
            )
        )
    )
    return (
        weekly.select(*restated.columns)
        .join(restated, list(SKU_WEEK_KEYS), "left_anti")
        .unionByName(restated)
    )


def _aggregate_sums_and_distinct_counts(
    lines: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Per group, the named ``sums`` and the exact number of non-null values of each ``distinct`` column.

    Each line is repeated once per counted column and the sums ride along on the first repeat, which
    is one copy of the data fewer than ``count_distinct`` beside ``sum`` makes.
    """
    counted = col("_counted")
    return (
        lines.select(
            "*", posexplode(array(*distinct.values())).alias("_counted", "_id")
        )
        .groupBy(*keys, "_counted", "_id")
        .agg(
            *(
                F.sum(when(counted == 0, value)).alias(name)
                for name, value in sums.items()
            )
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(
                count_if((counted == i) & isnotnull("_id")).alias(name)
                for i, name in enumerate(distinct)
            ),
        )
    )


def weekly_demand(lines: DataFrame, *per: str, **further_sums: Column) -> DataFrame:
    """The eight demand measures of clean lines per week and SKU with a sale, and per ``per`` group if given.

    Means are per line, not weighted by quantity. Distinct counts are exact and skip nulls. Any ``further_sums``
    follow the measures.
    """
    sums = {
        "units_sold": col("quantity"),
        "revenue": col("total_value"),
        "prices": col("unit_price"),
        "priced_lines": isnotnull("unit_price").cast("int"),
        "discounts": col("discount_pct"),
        "promoted_lines": col("promo_flag"),
        "lines": lit(1),
        **further_sums,
    }
    distinct = {
        "stores": "store_id",
        "transactions": "receipt_id",
        "customers": "customer_id",
    }
    return _aggregate_sums_and_distinct_counts(
        lines, [*SKU_WEEK_KEYS, *per], sums, distinct
    ).select(
        *SKU_WEEK_KEYS,
        *per,
        "units_sold",
        "revenue",
        try_divide("prices", "priced_lines").alias("avg_unit_price"),
        (col("discounts") / col("lines")).alias("avg_discount_pct"),
        (col("promoted_lines") / col("lines")).alias("promo_txn_share"),
        "transactions",
        "customers",
        "stores",
        *further_sums,
    )


def clean_and_roll_up(
    sales: DataFrame,
    rollup: Callable[[DataFrame], DataFrame] = weekly_demand,
    per: Sequence[str] = (),
) -> DataFrame:
    """Clean raw sales and apply a ``rollup`` by week and SKU, sharing one shuffle between the two.

    With ``per``, each such group is cleaned on its own and the lines keep those columns.
    """

    def summarise(rows: DataFrame) -> DataFrame:
        return rollup(
            to_demand_lines(filter_positive_sales(drop_incomplete(rows)).distinct())
        )

    return aggregate_groups(
        with_week_start(select_sale_fields(sales, *per)),
        SKU_WEEK_KEYS,
        summarise,
        in_ranges=True,
    )


def merge_weekly_rollups(rollups: Sequence[DataFrame]) -> DataFrame:
    """Combine the weekly demand of separately processed batches whose lines are no longer at hand.

    Units and revenue add up exactly. The rest are estimates where batches share a week and SKU:
    means are averaged without weights, receipts and customers are summed, and stores is the
    largest batch value.
    """
    return (
        union_all(rollups)
        .groupBy(*SKU_WEEK_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in ("units_sold", "revenue")),
            *(
                avg(name).alias(name)
                for name in ("avg_unit_price", "avg_discount_pct", "promo_txn_share")
            ),
            *(F.sum(name).alias(name) for name in ("transactions", "customers")),
            F.max("stores").alias("stores"),
        )
    )


def store_weekly_demand(lines: DataFrame) -> DataFrame:
    """Weekly demand of clean lines per store and SKU, with the store's share of the SKU's units that week."""
    per_store = _aggregate_sums_and_distinct_counts(
        lines.filter(isnotnull("store_id")),
        ["week_start", "store_id", "sku_id"],
        sums={"units_sold": col("quantity"), "revenue": col("total_value")},
        distinct={"transactions": "receipt_id", "customers": "customer_id"},
    )
    chain_units = F.sum("units_sold").over(Window.partitionBy(*SKU_WEEK_KEYS))
    return per_store.withColumn("store_share", col("units_sold") / chain_units)


def compute_late_arrival_impact(sales: DataFrame) -> DataFrame:
    """Per week, the units known on the next Monday against the units known in the end.

    A sale arrives with its earliest copy, so resending it never makes it late. A sale without any
    ``loaded_on`` counts as on time.
    """

    def earliest_copies(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SALE_FIELDS).agg(F.min("loaded_on").alias("arrival"))

    lines = aggregate_groups(
        filter_valid_sales(sales, "loaded_on"), RECEIPT_KEY, earliest_copies
    )
    late_sku = when(col("arrival") > add_weeks("week_start", 1), col("sku_id"))
    return (
        with_week_start(lines)
        .withColumn("late_sku", late_sku)
        .groupBy("week_start")
        .agg(
            total("quantity", where=isnull("late_sku")).alias("first_units"),
            F.sum("quantity").alias("final_units"),
            count("late_sku").alias("late_lines"),
            count_distinct("late_sku").alias("restated_skus"),
            F.max("arrival").alias("settled_on"),
        )
    )
