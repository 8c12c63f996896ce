"""Random assignment of items to exact-size shards, using a tree of multivariate hypergeometric draws.

Column names follow the urn model: an ``urn`` is a group of items and a ``ball`` is one item.

The root covers all shards and holds the item count of every group. Each node samples without
replacement to fill the left half of its shards exactly, and assigns the remainder to the right half.
The leaves have the same distribution as a global random shuffle, but only counts are processed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.workers import repartition_work
from shelfcast.sources.storage import materialize

_LEVELS_PER_STAGE = 8
_NODES_PER_TASK = 16

# By Hoeffding's bound, deviating from the mean by this multiple of sqrt(n) has probability below 2 ** -57.
_TAIL_CUTOFF = 4.5

# A prime larger than any item count, so modular multiplication by it permutes the item indices.
_STRIDE = (1 << 61) - 1


def assign_shards(groups: DataFrame, shard_size: int, seed: int = 0) -> DataFrame:
    """Assign each item in ``groups`` (``urn``, ``size``) to a shard.

    Returns ``urn``, ``ball`` (the zero-based item index) and ``shard``. Every shard except the last gets
    exactly ``shard_size`` items. Nodes hold one entry per group, so the caller must limit the group count.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    n_shards = -(-total // shard_size)
    full_range = struct(
        "urn", "size", lit(0).cast("long").alias("first"), col("size").alias("count")
    )
    nodes = (
        groups.filter("size > 0")
        .agg(sort_array(collect_list(full_range)).alias("urns"))
        .select(
            lit(0).cast("long").alias("shard"),
            lit(total).cast("long").alias("balls"),
            "urns",
        )
    )
    remaining_draws = _remaining_left_draws(seed)
    children = inline(array(_child_node(left=True), _child_node(left=False)))
    n_levels = max(n_shards - 1, 0).bit_length()
    for level in range(n_levels):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = repartition_work(
                materialize(nodes), 1 << level, _NODES_PER_TASK, "shard"
            )
        left_size = least("balls", lit(shard_size << n_levels - level - 1))
        nodes = (
            nodes.withColumn("room", left_size)
            .withColumn("wanted", remaining_draws)
            .select(children)
            .filter("balls > 0")
        )

    draw = explode(sequence("first", col("first") + col("count") - 1))
    draws = nodes.select("shard", inline("urns")).withColumn("draw", draw)
    item_index = pmod(
        col("draw").cast("decimal(18,0)") * _STRIDE + xxhash64("urn", lit(seed)),
        col("size"),
    )
    return draws.select("urn", item_index.cast("long").alias("ball"), "shard")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in a ``population`` appear in ``draws`` draws without replacement.

    Uses weighted reservoir sampling: each outcome in turn replaces the current choice with probability equal
    to its share of the cumulative mass. Only ratios of consecutive probabilities are needed, avoiding overflow.
    """
    mean = draws * (successes / population)
    max_deviation = _TAIL_CUTOFF * sqrt(least(draws, successes))
    lower_bound = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    upper_bound = least(draws, successes, ceil(mean + max_deviation))

    def update_sample(state: Column, k: Column) -> Column:
        replace_prob = state["odds"] / (1 + state["odds"])
        uniform = shiftrightunsigned(xxhash64(seed, k), 11) / float(1 << 53)
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        choice = when(uniform < replace_prob, k).otherwise(state["choice"])
        return struct(choice.alias("choice"), (replace_prob * pmf_ratio).alias("odds"))

    initial_state = struct(lower_bound.alias("choice"), lit(1e300).alias("odds"))
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_sample)[
        "choice"
    ]


def _remaining_left_draws(seed: int) -> Column:
    """Return how many items the left child still needs before sampling each group, and after the last."""

    def sample_group(state: Column, group: Column) -> Column:
        remaining = element_at(state["wanted"], -1)
        group_seed = xxhash64("shard", "balls", group["urn"], lit(seed))
        n_drawn = sample_hypergeometric(
            state["balls"], group["count"], remaining, group_seed
        )
        return struct(
            (state["balls"] - group["count"]).alias("balls"),
            array_append(state["wanted"], remaining - n_drawn).alias("wanted"),
        )

    return aggregate(
        "urns", struct("balls", array("room").alias("wanted")), sample_group
    )["wanted"]


def _child_node(left: bool) -> Column:
    """Build a child node. Siblings take adjacent ranges of each group's draws, so no item is assigned twice."""

    def split_group(group: Column, index: Column) -> Column:
        n_drawn = col("wanted")[index] - col("wanted")[index + 1]
        first, count = (
            (group["first"], n_drawn)
            if left
            else (group["first"] + n_drawn, group["count"] - n_drawn)
        )
        return struct(
            group["urn"].alias("urn"),
            group["size"].alias("size"),
            first.alias("first"),
            count.alias("count"),
        )

    return struct(
        (2 * col("shard") + (0 if left else 1)).alias("shard"),
        (col("room") if left else col("balls") - col("room")).alias("balls"),
        F.filter(
            transform("urns", split_group), lambda group: group["count"] > 0
        ).alias("urns"),
    )
