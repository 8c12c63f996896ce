"""Mix sources by target weight into shards that are each representative of the overall mix.

Each source's documents are concatenated in a seeded random order, repeated for each additional epoch, and
split into blocks of equal word count. A source's quota is the number of blocks needed to reach its target.
A splitting tree assigns the blocks to shards, and each shard is then shuffled independently. Planning uses
only ids and sizes; text is not shuffled until ``apply_mix``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnan,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions.numeric import null_to_zero, total
from shelfcast.llm.documents import (
    WORD_PATTERN,
    document_key,
    pack_unique_rows,
    text_or_empty,
)
from shelfcast.llm.splitting_tree import assign_shards
from shelfcast.operators.relational import with_distributed_rank
from shelfcast.sources.storage import materialize

MAX_EPOCHS = 3
BLOCK_WORDS = 1024
BLOCKS_PER_SHARD = 128

# Number of hash buckets (``urn``) for sources, which bounds the tree's node size. Collisions do not affect quotas.
_URNS = 4096

# How many words past the document that crosses a target to search for documents that fill the remaining gap.
_LAST_BLOCK_LOOKAHEAD = 30_000


@dataclass(frozen=True)
class MixPlan:
    """Document metadata and shard assignments for a mix.

    ``documents`` has each document's ``key``, ``source``, ``size``, ``source_size`` and ``target``.
    ``placements`` has the ``key``, ``shard`` and ``position`` of every sampled copy.
    """

    documents: DataFrame
    placements: DataFrame

    def report(self) -> DataFrame:
        """Return one row per document, sampled or not. ``taken`` is its word count in the mix, including repeats."""
        shards = self.placements.groupBy("key").agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        n_copies = null_to_zero(array_size("shards"))
        return self.documents.join(shards, "key", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * n_copies).alias("taken"),
            col("source.name").alias("source"),
            n_copies.alias("copies"),
            coalesce("shards", array()).alias("shards"),
        )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""
    ranked = with_distributed_rank(
        documents.select("source").distinct(), [col("source").asc_nulls_last()]
    )
    weight = lit([float(weight) for weight in weights])[
        (col("rank") - 1) % len(weights)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``documents``, allocated to each ``source`` by ``weights``.

    ``weights`` has the columns ``source`` and ``weight``. Each target is capped at ``max_epochs`` times the
    source's word count, and the excess is redistributed by weight. Each document is assigned whole to the block
    where it starts. A document that would cross the target is replaced by shorter subsequent ones if they get
    closer, so a source typically misses its target by a few words and never by more than half a document. The
    plan is deterministic for the same rows and seed.

    Null is a valid source. Sources without a positive weight are not sampled, and a source with multiple weights
    uses the largest. Null, empty and blank texts have size 0 and are never sampled. Texts longer than a block
    are not split. Rows with the same id, source and text are deduplicated; otherwise ids may repeat or be null.
    Extra columns are ignored, and empty input produces an empty mix.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        documents.select(
            _source_document_key().alias("key"),
            _source_join_key(),
            word_count.alias("size"),
        ).distinct()
    )
    sources = materialize(
        _with_quotas(
            _with_targets(
                _build_weighted_sources(doc_sizes, weights), share, max_epochs
            ),
            block_words,
        )
    )
    doc_metadata = doc_sizes.join(sources, "source")

    doc_offsets = materialize(_with_offsets(doc_metadata.filter("size > 0"), seed))
    start = col("epoch") * col("source_size") + col("offset")
    within_target = (
        doc_offsets.withColumn(
            "epoch", explode(lit(list(range(math.ceil(max_epochs)))))
        )
        .filter(start + col("size") <= col("target"))
        .select(
            "key",
            "epoch",
            "urn",
            (col("first_block") + floor(start / block_words)).alias("ball"),
        )
    )
    sampled_docs = within_target.unionByName(_fill_last_blocks(doc_offsets))
    shard_assignments = assign_shards(
        sources.groupBy("urn").agg(F.sum("quota").alias("size")), blocks_per_shard, seed
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("key", "epoch", lit(seed)), "key", "epoch"
    )
    position = (row_number().over(shard_window) - 1).alias("position")
    # Force a sort-merge join. Spark would estimate the assignments' size from the few tree nodes they are
    # expanded from and broadcast them.
    placements = sampled_docs.join(
        shard_assignments.hint("merge"), ["urn", "ball"]
    ).select("key", "shard", position)
    return MixPlan(
        doc_metadata.select("key", "source", "size", "source_size", "target"),
        placements,
    )


def apply_mix(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per sampled copy in ``plan``, with all input columns, ordered by shard and position."""
    sampled_docs = pack_unique_rows(documents, _source_document_key()).join(
        plan.placements, "key"
    )
    return sampled_docs.orderBy("shard", "position").select("row.*")


def _source_document_key() -> Column:
    return document_key("source")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("name")).alias("source")


def _build_weighted_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_documents")
    )
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight")).select(
        _source_join_key(), col("weight").cast("double")
    )
    weighted = totals.join(
        valid_weights.groupBy("source").agg(F.max("weight").alias("weight")),
        "source",
        "left",
    )
    return materialize(weighted.fillna(0, "weight"))


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * col("weight")
        total_words, capped_words, uncapped_weight = sources.agg(
            total("source_size"), total(cap, is_capped), total("weight", ~is_capped)
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (share * total_words - capped_words)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(cap, words_per_weight * col("weight"))
            )
        words_per_weight = next_words_per_weight


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    quota_columns = {
        "quota": ceil(col("target") / block_words),
        "urn": pmod(xxhash64("source"), lit(_URNS)),
    }
    return sources.withColumns(quota_columns).withColumn(
        "first_block", _exclusive_running_sum("quota", ["urn"], "source")
    )


def _exclusive_running_sum(
    amount: str, within: Sequence[str], *order_by: Column | str
) -> Column:
    window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(window) - col(amount)


def _with_offsets(doc_metadata: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, the number of words preceding each document in its source's shuffled order.

    A source with n documents is salted into sqrt(n) buckets. The running sums within and across buckets then
    each process about sqrt(n) rows per window partition, regardless of source skew.
    """
    salt = pmod(xxhash64("key", lit(seed), lit("pile")), ceil(sqrt("source_documents")))
    salted = doc_metadata.withColumn("pile", salt)
    bucket_sizes = salted.groupBy("source", "pile").agg(F.sum("size").alias("words"))
    bucket_offsets = bucket_sizes.select(
        "source",
        "pile",
        _exclusive_running_sum("words", ["source"], "pile").alias("pile_start"),
    )
    offset = col("pile_start") + _exclusive_running_sum(
        "size", ["source", "pile"], xxhash64("key", lit(seed)), "key"
    )
    return salted.join(bucket_offsets, ["source", "pile"]).select(
        *doc_metadata.columns, offset.alias("offset")
    )


def _fill_last_blocks(doc_offsets: DataFrame) -> DataFrame:
    """Select the documents that complete each source's last block.

    Use either the document that crosses the target or the subsequent ones that fit, whichever gets closer.
    """
    gap, size = col("gap"), col("size")
    words_to_target = col("target") % col("source_size") - col("offset")
    boundary_docs = doc_offsets.withColumn("gap", words_to_target).filter(
        (gap > 0) & (gap < size)
    )
    gaps = boundary_docs.select("source", "gap", (col("offset") + size).alias("behind"))
    in_lookahead = (col("offset") - col("behind")).between(0, _LAST_BLOCK_LOOKAHEAD)
    sorted_candidates = sort_array(collect_list(struct("offset", "key", "size"))).alias(
        "queue"
    )
    # Materialize the gaps so Spark sees they are small enough to broadcast, which avoids shuffling a hot source.
    candidates = (
        doc_offsets.join(materialize(gaps), "source")
        .filter(in_lookahead & (size <= gap))
        .groupBy("source")
        .agg(sorted_candidates)
    )

    def make_state(remaining_words: Column, keys: Column) -> Column:
        return struct(remaining_words.alias("lacking"), keys.alias("keys"))

    def add_if_fits(acc: Column, document: Column) -> Column:
        updated = make_state(
            acc["lacking"] - document["size"],
            array_append(acc["keys"], document["key"]),
        )
        return when(document["size"] <= acc["lacking"], updated).otherwise(acc)

    initial_state = make_state(gap, array_repeat("key", 0))
    greedy_fill = aggregate(coalesce("queue", array()), initial_state, add_if_fits)
    selected_keys = when(
        greedy_fill["lacking"] <= size - gap, greedy_fill["keys"]
    ).otherwise(array("key"))
    return boundary_docs.join(candidates, "source", "left").select(
        explode(selected_keys).alias("key"),
        floor(col("target") / col("source_size")).alias("epoch"),
        "urn",
        (col("first_block") + col("quota") - 1).alias("ball"),
    )
