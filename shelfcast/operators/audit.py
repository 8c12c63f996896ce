"""Audit which raw sales rows are kept or dropped during cleaning, and why."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    hour,
    inline,
    isnotnull,
    lit,
    row_number,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from shelfcast.functions.numeric import total
from shelfcast.functions.text import quoted_col
from shelfcast.operators.cleaning import (
    coerce_numeric,
    rejection_reason,
    with_week_start,
)
from shelfcast.operators.relational import MAX_BROADCAST_KEYS, sift, aggregate_groups
from shelfcast.schemas import SALE_FIELDS, SALE_NUMERIC_FIELDS
from shelfcast.sources.storage import materialize

KEPT = "kept"
DUPLICATE = "repeat"

_DEDUP_KEY_COLUMNS = ("_hour", "_fingerprint")


class CleaningAudit(NamedTuple):
    """Totals by week and outcome, plus the dropped rows with all their columns and their ``outcome``."""

    weekly_totals: DataFrame
    dropped: DataFrame

    def totals(self) -> DataFrame:
        """Sum row count, quantity and value by outcome across all weeks."""
        return self.weekly_totals.groupBy("outcome").agg(
            *_sum_columns("row_count", "quantity", "total_value")
        )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def audit_cleaning(sales: DataFrame) -> CleaningAudit:
    """Assign exactly one cleaning outcome to each raw row.

    Nearly all sales are valid and unique. These are identified by shuffling only their compact dedup keys and
    aggregated without shuffling the full rows. Only the remaining rows need a full row-level comparison.
    """
    keyed_sales = coerce_numeric(sales, SALE_NUMERIC_FIELDS).withColumns(_dedup_key())
    filter_by_keys = partial(
        sift,
        keyed_sales,
        materialize(_find_duplicate_or_invalid_keys(keyed_sales)),
        _DEDUP_KEY_COLUMNS,
        MAX_BROADCAST_KEYS,
    )
    candidates = materialize(filter_by_keys().drop(*_DEDUP_KEY_COLUMNS))
    unique_sales = filter_by_keys(invert=True).select(
        *SALE_FIELDS, lit(1).alias("count")
    )
    candidate_counts = aggregate_groups(
        candidates, ["date"], lambda df: df.groupBy(*SALE_FIELDS).count()
    )
    dropped = _find_dropped_rows(
        candidates.withColumn("_fingerprint", _sale_fingerprint())
    ).drop("_fingerprint")
    return CleaningAudit(
        materialize(_aggregate_outcomes(candidate_counts.unionByName(unique_sales))),
        dropped,
    )


def _sale_fingerprint() -> Column:
    return F.hash(*SALE_FIELDS)


def _dedup_key() -> dict[str, Column]:
    """Build the hashed dedup key columns. Duplicates always share a key; distinct sales rarely collide."""
    return {
        "_hour": F.hash(to_date("date"), hour("date")),
        "_fingerprint": _sale_fingerprint(),
    }


def _find_duplicate_or_invalid_keys(keyed_sales: DataFrame) -> DataFrame:
    """Return the dedup keys that occur more than once or belong to an invalid row."""

    def find_candidate_keys(df: DataFrame) -> DataFrame:
        is_candidate = (count("*") > 1) | bool_or("unusable")
        return (
            df.groupBy(*_DEDUP_KEY_COLUMNS)
            .agg(is_candidate.alias("in_doubt"))
            .filter("in_doubt")
            .select(*_DEDUP_KEY_COLUMNS)
        )

    keys = keyed_sales.select(
        *_DEDUP_KEY_COLUMNS, isnotnull(rejection_reason()).alias("unusable")
    )
    return aggregate_groups(keys, ["_hour"], find_candidate_keys)


def _aggregate_outcomes(sale_counts: DataFrame) -> DataFrame:
    """Compute totals by week and outcome from distinct sales and their occurrence ``count``."""
    occurrences = col("count")
    row_count = col("rows")
    original = struct(
        coalesce("reason", lit(KEPT)).alias("outcome"), lit(1).alias("rows")
    )
    duplicates = struct(
        lit(DUPLICATE).alias("outcome"), (occurrences - 1).alias("rows")
    )
    return (
        with_week_start(sale_counts)
        .withColumn("reason", rejection_reason())
        .select("*", inline(array(original, duplicates)))
        .filter(row_count > 0)
        .groupBy("week_start", "outcome")
        .agg(
            F.sum(row_count).alias("row_count"),
            total(row_count, where=isnotnull("promo_id")).alias("promo_rows"),
            total(col("quantity") * row_count).alias("quantity"),
            total(col("total_value") * row_count).alias("total_value"),
        )
    )


def _find_dropped_rows(candidates: DataFrame) -> DataFrame:
    """Return the duplicates and invalid originals in ``candidates``; the earliest loaded row is the original.

    A sale may have too many duplicates for one task. To handle this skew, first pick one row per sale
    within each partition, then rank only those rows across partitions to find the original.
    """
    sort_columns = [
        quoted_col(name).asc_nulls_last()
        for name in candidates.columns
        if name not in SALE_FIELDS
    ]

    def is_first_in_group(group_key: Column) -> Column:
        window = Window.partitionBy("_fingerprint", *SALE_FIELDS, group_key).orderBy(
            *sort_columns, "_origin"
        )
        return row_number().over(window) == 1

    partition_id = col("_origin")
    is_first_in_partition = col("_elected")
    is_original = is_first_in_partition & is_first_in_group(
        when(~is_first_in_partition, partition_id)
    )
    return (
        candidates.withColumn("_origin", spark_partition_id())
        .withColumn("_elected", is_first_in_group(partition_id))
        .withColumn(
            "outcome", when(is_original, rejection_reason()).otherwise(DUPLICATE)
        )
        .filter(isnotnull("outcome"))
        .drop("_origin", "_elected")
    )
