"""Parse and reconcile the POS feed, whose raw CSV lines may be malformed, duplicated or already in the sales history."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
)

from shelfcast.functions.numeric import total
from shelfcast.functions.text import (
    is_csv_record,
    missing_to_null,
    parse_number,
    parse_pos_timestamp,
    split_csv_record,
)
from shelfcast.operators.cleaning import (
    rejection_reason,
    filter_valid_sales,
    with_week_start,
)
from shelfcast.operators.relational import (
    look_up,
    narrow_to,
    union_all,
    aggregate_groups,
)
from shelfcast.schemas import SALE_FIELDS, SALE_NUMERIC_FIELDS, SKU_WEEK_KEYS
from shelfcast.sources.storage import materialize

HEADER = ",".join(SALE_FIELDS)
MALFORMED = "malformed"


def _is_data_line() -> Column:
    return ~col("raw_line").eqNullSafe(HEADER)


def _is_well_formed() -> Column:
    return is_csv_record(col("raw_line"), len(SALE_FIELDS))


def _parse_field(name: str, text: Column) -> Column:
    if name == "date":
        return parse_pos_timestamp(text)
    return parse_number(text) if name in SALE_NUMERIC_FIELDS else missing_to_null(text)


def _evaluate_once(value: Column) -> Column:
    # Optimizer barrier: Spark inlines an expression into every filter that uses it, but not across an explode.
    return explode(array(value))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse well-formed data lines, adding the ten typed sale fields. Unparseable values become null."""
    sale = struct(
        *(
            _parse_field(name, col("_fields")[i]).alias(name)
            for i, name in enumerate(SALE_FIELDS)
        )
    )
    return (
        feed.filter(_is_data_line() & _is_well_formed())
        .withColumn("_fields", _evaluate_once(split_csv_record(col("raw_line"))))
        .withColumn("_sale", _evaluate_once(sale))
        .select(*feed.columns, "_sale.*")
    )


def malformed_lines(feed: DataFrame) -> DataFrame:
    """Return data lines that are null, have the wrong field count, or have invalid quoting."""
    return feed.filter(_is_data_line() & ~_is_well_formed())


def get_rejected_lines(feed: DataFrame) -> DataFrame:
    """Return raw data lines that are malformed or fail validation, each with a rejection ``reason``."""
    invalid_lines = (
        parse_feed(feed)
        .select(*feed.columns, rejection_reason().alias("reason"))
        .filter(isnotnull("reason"))
    )
    return (
        malformed_lines(feed)
        .withColumn("reason", lit(MALFORMED))
        .unionByName(invalid_lines)
    )


def union_and_deduplicate_sales(
    incoming: DataFrame,
    existing: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Union and deduplicate valid sales, adding ``week_start`` and ``is_new`` (true if absent from ``existing``).

    Both inputs go through a single shuffle, which leaves few weeks in each partition. Aggregations by week
    and SKU in ``aggregate`` reuse that partitioning.
    """

    def dedupe_and_aggregate(df: DataFrame) -> DataFrame:
        return aggregate(
            df.groupBy(*SALE_FIELDS, "week_start").agg(
                bool_and("is_new").alias("is_new")
            )
        )

    tagged_inputs = [
        filter_valid_sales(sales).withColumn("is_new", lit(is_new))
        for sales, is_new in ((existing, False), (incoming, True))
    ]
    return aggregate_groups(
        with_week_start(union_all(tagged_inputs)),
        SKU_WEEK_KEYS,
        dedupe_and_aggregate,
        in_ranges=True,
    )


def get_new_sales(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Return the sale fields of distinct valid sales not in ``history``. Pre-filter a large history before calling."""
    return (
        union_and_deduplicate_sales(sales, history)
        .filter("is_new")
        .select(*SALE_FIELDS)
    )


def _count_valid_lines_per_file(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Count each file's valid lines, lines already in ``history``, and first occurrences of new sales."""
    incoming = materialize(
        filter_valid_sales(parse_feed(feed), "file_name", "line_id")
        .groupBy(*SALE_FIELDS, "file_name")
        .agg(count("*").alias("lines"), F.min("line_id").alias("line_id"))
    )
    existing = narrow_to(filter_valid_sales(history), incoming, SALE_FIELDS)
    # Pack the ten fields into a struct to get a null-safe join key.
    sale_key = struct(*SALE_FIELDS).alias("sale")

    keyed_incoming = incoming.select(sale_key, "file_name", "lines", "line_id")
    sale_status = (
        keyed_incoming.unionByName(existing.select(sale_key), allowMissingColumns=True)
        .groupBy("sale")
        .agg(
            bool_or(isnull("lines")).alias("known"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(isnotnull("first_line_id"))
    )
    is_new = ~col("known") & (col("line_id") == col("first_line_id"))
    return (
        look_up(keyed_incoming, sale_status, "sale")
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("usable"),
            total("lines", where=col("known")).alias("known_lines"),
            count_if(is_new).alias("new_lines"),
            total("sale.quantity", where=is_new).alias("new_units"),
        )
    )


def reconcile_feed(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Count each file's data lines by status: malformed, invalid, already loaded, duplicate or new.

    A sale absent from ``history`` counts as new only on its first occurrence across all files.
    """
    line_counts = feed.groupBy("file_name").agg(
        count_if(_is_data_line()).alias("data_lines"),
        count_if(~_is_well_formed()).alias("malformed_lines"),
    )
    return (
        line_counts.join(
            _count_valid_lines_per_file(feed, history), "file_name", "left"
        )
        .fillna(0)
        .select(
            "file_name",
            "data_lines",
            "malformed_lines",
            (col("data_lines") - col("malformed_lines") - col("usable")).alias(
                "unusable_lines"
            ),
            "known_lines",
            (col("usable") - col("known_lines") - col("new_lines")).alias(
                "repeated_lines"
            ),
            "new_lines",
            "new_units",
        )
    )
