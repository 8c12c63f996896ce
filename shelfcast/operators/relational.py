"""Generic join, aggregation and ranking helpers for large or skewed tables."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from shelfcast.functions.numeric import null_to_zero
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.storage import materialize

# Each broadcast key is one 64-bit hash, so this bounds the broadcast at a few tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000

# Maximum Bloom filter size in 64-bit words. Bounds the broadcast size regardless of the number of keys.
SIEVE_WORDS = 1 << 20
_FILTER_BITS_PER_KEY = 4

# A partition is skewed if its row count exceeds this multiple of the mean.
_MAX_TASK_SKEW = 2
# Chained aggregations hold several hash tables per task at once, so large partitions are split.
_SPLIT_TASKS_ABOVE_ROWS = 250_000
# Up to this many partitions, Spark writes shuffle output without sorting. Above it, the map-side sort spills on
# large input splits, so let partitions grow to _MAX_TASK_ROWS before adding more.
_MAX_STREAMED_TASKS = 200
_MAX_TASK_ROWS = 1_000_000


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def collect_distinct_values(rows: DataFrame, column: Column) -> list:
    """Collect the sorted distinct non-null values of a low-cardinality column, such as week or month."""
    return sorted(
        value
        for (value,) in rows.select(column).distinct().collect()
        if value is not None
    )


def with_empty_groups(
    rows: DataFrame, key: str, values: Sequence[str | int]
) -> DataFrame:
    """Add a null-filled placeholder row for each value of ``key`` so that empty groups appear in aggregations."""
    placeholders = rows.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(key)
    )
    return rows.unionByName(placeholders, allowMissingColumns=True)


def aggregate_groups(
    rows: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    in_ranges: bool = False,
) -> DataFrame:
    """Apply ``agg_fn``, a chain of aggregations that all group by ``keys``, minimising shuffles and handling skew.

    Repartitioning by ``keys`` lets the whole chain run with one shuffle, but that shuffle has no map-side
    combine and cannot split a group. A first pass therefore counts rows per partition, and groups in
    skewed partitions fall back to the default plan: partial aggregation and a shuffle at every step.

    ``in_ranges`` uses range partitioning, so each partition holds few values of the first key, at the cost of a
    sampling pass. Adjacent rows then compress together, and the result can be written partitioned by that key
    without another shuffle.
    """
    num_partitions, row_counts = _plan_partitions(rows, keys)
    total_rows = sum(row_counts.values())
    small_partition_rows = _SPLIT_TASKS_ABOVE_ROWS // 10
    skew_threshold = max(
        small_partition_rows, _MAX_TASK_SKEW * total_rows / num_partitions
    )
    skewed_partitions = [
        partition_id
        for partition_id, row_count in row_counts.items()
        if row_count > skew_threshold
    ]

    def repartition_and_aggregate(df: DataFrame) -> DataFrame:
        if in_ranges:
            return agg_fn(
                df.repartitionByRange(
                    min(num_partitions, total_rows // small_partition_rows + 1), *keys
                )
            )
        return agg_fn(df.repartition(num_partitions, *keys))

    if not skewed_partitions:
        return repartition_and_aggregate(rows)
    is_skewed = _hash_partition_id(keys, num_partitions).isin(skewed_partitions)
    skewed = agg_fn(rows.filter(is_skewed))
    return repartition_and_aggregate(rows.filter(~is_skewed)).unionByName(
        skewed.hint("rebalance", keys[0]) if in_ranges else skewed
    )


def _hash_partition_id(keys: Sequence[str], num_partitions: int) -> Column:
    return pmod(F.hash(*keys), lit(num_partitions))


def _plan_partitions(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[int, dict[int, int]]:
    """Return the number of partitions for hash partitioning ``rows`` by ``keys``, and the row count of each."""

    def count_partition_rows(num_partitions: int) -> dict[int, int]:
        return dict(
            rows.groupBy(_hash_partition_id(keys, num_partitions)).count().collect()
        )

    default_partitions = get_shuffle_partitions(rows.sparkSession)
    row_counts = count_partition_rows(default_partitions)
    total_rows = sum(row_counts.values())
    capped_partitions = min(total_rows / _SPLIT_TASKS_ABOVE_ROWS, _MAX_STREAMED_TASKS)
    num_partitions = math.ceil(
        max(default_partitions, capped_partitions, total_rows / _MAX_TASK_ROWS)
    )
    return num_partitions, (
        row_counts
        if num_partitions == default_partitions
        else count_partition_rows(num_partitions)
    )


def look_up(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a ``summary`` grouped by that key.

    AQE splits a hot key across tasks only if both sides come directly from the join's own shuffle.
    The rebalance hint prevents the join from reusing the summary's existing partitioning.
    """
    return rows.join(summary.hint("rebalance"), key, how)


def sift(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    words: int = SIEVE_WORDS,
    invert: bool = False,
) -> DataFrame:
    """Prefilter ``rows``, without shuffling them, using a Bloom filter of the keys in ``wanted``. Null keys match.

    The filter is broadcast as a table of at most ``words`` rows. Rows with the same key are kept or
    dropped together. The false positive rate rises as the filter fills (about 1 in 30 at eight keys
    per word), so an exact step must follow. ``invert`` returns the dropped rows instead.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6 * _FILTER_BITS_PER_KEY), lit(words))
    bit_positions = [
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_FILTER_BITS_PER_KEY)
    ]
    bit_mask = lit(0)
    for bit_position in bit_positions:
        bit_mask = bit_mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_position)
        )
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseOR(bit_mask) == col("_bits")
    )
    return rows.join(
        broadcast(bloom_filter), might_contain, "left_anti" if invert else "left_semi"
    )


def narrow_to(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Prefilter ``rows`` with a semi join on the hashed keys of ``wanted``. Null keys match.

    The 64-bit hashes can collide, so an exact step must follow. Up to about ``max_keys`` distinct hashes are
    broadcast. Larger sets use a shuffle join that can split a hot key. If ``max_keys`` is at least ``SIEVE_WORDS``,
    a Bloom filter of ``max_keys`` words drops most non-matching rows before that shuffle.
    """
    key_hash = xxhash64(*keys)
    distinct_hashes = wanted.select(key_hash.alias("_wanted")).distinct()
    can_broadcast = wanted.agg(approx_count_distinct(key_hash)).first()[0] <= max_keys
    if not can_broadcast and max_keys >= SIEVE_WORDS:
        rows = sift(rows, wanted, keys, max_keys)
    hint = "broadcast" if can_broadcast else "rebalance"
    return rows.join(
        distinct_hashes.hint(hint), key_hash == col("_wanted"), "left_semi"
    )


def top_k_overall(
    rows: DataFrame, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows with a 1-based rank as the first column. The limit is applied before the window."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return rows.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")


def top_k_per_group(
    rows: DataFrame, group: str, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based rank.

    Spark limits each group to ``k`` rows per task before the shuffle, so no task receives all the
    rows of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(*order_by))
    return (
        rows.withColumn(rank_col, row_number)
        .filter(col(rank_col) <= k)
        .withColumn(rank_col, col(rank_col).cast("long"))
    )


def with_distributed_rank(
    rows: DataFrame,
    order_by: Sequence[Column],
    within: Sequence[str] = (),
    accumulate: str | None = None,
) -> DataFrame:
    """Add a 1-based ``rank`` within each group without moving the group to a single partition.

    Groups are defined by the non-null ``within`` columns, and ``order_by`` must have no ties within a
    group. If ``accumulate`` is set, also add that column's ``running_total`` and group total (``list_total``).

    Rows are range partitioned and numbered independently in each partition. The numbers are then offset
    by the preceding partitions' counts, which needs only one summary row per partition and group.
    """
    amount = col(accumulate) if accumulate else lit(0.0)
    local_window = (
        Window.partitionBy("_slice", "_list")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Range boundaries come from sampling, so materialize the partitions before reading them twice.
    partitioned = materialize(
        rows.repartitionByRange(*within, *order_by)
        .withColumns(
            {
                "_slice": spark_partition_id(),
                "_list": struct(*within) if within else lit(0),
            }
        )
        .withColumns(
            {
                "_position": F.row_number().over(local_window),
                "_running": F.sum(amount).over(local_window),
            }
        )
    )

    group_window = Window.partitionBy("_list").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_slice", "_list")
        .agg(count("*").alias("rows"), max_by("_running", "_position").alias("amount"))
        .select(
            "_slice",
            "_list",
            null_to_zero(F.sum("rows").over(preceding_window)).alias("_rows_before"),
            null_to_zero(F.sum("amount").over(preceding_window)).alias(
                "_amount_before"
            ),
            F.sum("amount").over(full_window).alias("list_total"),
        )
    )

    new_columns = [(col("_rows_before") + col("_position")).alias("rank")]
    if accumulate:
        new_columns += [
            (col("_amount_before") + col("_running")).alias("running_total"),
            col("list_total"),
        ]
    return partitioned.join(offsets, ["_slice", "_list"]).select(
        *rows.columns, *new_columns
    )
