"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

Texts are tokenized into lowercase alphanumeric words and compared as shingles. A shingle's weight decreases
with the number of benchmark items that contain it, so an instruction shared by many items contributes little
to any one match. Out-of-vocabulary shingles, which appear in no item, have full weight in the similarity but
are excluded from fingerprints, where they would only add noise.

1. Look up the weight of every document shingle in a single scan, without shuffling the text.
2. Fingerprint the item-sized windows. Windows with too few in-vocabulary shingles to reach the
   threshold against any item of that length are pruned, which causes no false negatives.
3. Find every item within the Hamming radius using multi-index hashing over blocks of bits.
4. Verify each candidate with the exact weighted Jaccard similarity of the window and the item.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    getbit,
    greatest,
    lit,
    ln,
    lower,
    max_by,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.documents import (
    evaluate_once,
    document_key,
    pack_rows,
    text_or_empty,
    extract_words,
)
from shelfcast.operators.relational import look_up, sift
from shelfcast.sources.storage import materialize

_WORD = r"[\p{L}\p{N}\p{M}]+"
_FULL_WEIGHT = 100
_FINGERPRINT_BITS = 64


@dataclass(frozen=True)
class LeakSettings:
    """Match thresholds and fingerprint search settings for leak detection.

    A verbatim copy has Hamming distance 0 and is always found. A window with similarity 0.8 differs from
    its item in about 7 bits, and exceeds the default ``radius`` in about 1% of cases. Increasing ``blocks``
    shrinks the index but produces more false-positive candidates; it never changes the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14
    blocks: int = 5


DEFAULT_SETTINGS = LeakSettings()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the highest ``similarity`` (0 if clean) and ``leaks`` for each input row.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``leaks`` lists the matched items by ``item_id``, each with
    the ``similarity`` and zero-based ``first_word`` of its best window. Ties go to the earliest window.

    Texts are searched in full, regardless of length. In either table, null texts and texts shorter than a
    shingle never match. Items with identical words are deduplicated, keeping the smallest id. Null ids and
    duplicate rows are preserved, and each row is evaluated on its own text. Extra columns are ignored. If the
    benchmark is empty, every document is clean.
    """
    leak = struct("item_id", "similarity", "first_word")
    leaks = (
        _match_benchmark_items(documents, benchmark, settings)
        .groupBy("key")
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )
    return look_up(
        documents.select(document_key().alias("key")), leaks, "key", "left"
    ).select(
        "key.doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated. All columns are preserved, regardless of name."""
    contaminated_keys = materialize(
        _match_benchmark_items(documents, benchmark, settings).select("key")
    )
    return (
        pack_rows(documents, document_key())
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    vocabulary, items = _build_benchmark_index(benchmark, settings.shingle_words)
    tokenized = documents.select(evaluate_once(key=document_key(), words=_words()))
    shingles = _explode_shingles(tokenized, ["key"], settings.shingle_words)
    matched_shingles = sift(shingles, vocabulary, ["shingle"]).join(
        vocabulary, "shingle"
    )
    windows = materialize(
        _build_candidate_windows(matched_shingles, settings.min_similarity)
    )

    candidates = join_within_hamming_radius(
        windows, items, settings.radius, settings.blocks
    )
    candidate_features = candidates.join(
        items.select("item", "item_id", col("features").alias("item_features")), "item"
    )
    scored = windows.join(candidate_features, ["size", "fingerprint"]).select(
        "*", evaluate_once(similarity=_weighted_jaccard())
    )
    best_start = max_by("first_word", struct("similarity", -col("first_word")))
    return (
        scored.filter(col("similarity") >= settings.min_similarity)
        .groupBy("key", "item", "item_id")
        .agg(F.max("similarity").alias("similarity"), best_start.alias("first_word"))
    )


def _words() -> Column:
    return extract_words(lower(text_or_empty()), _WORD)


def _explode_shingles(
    tokenized: DataFrame, keep_cols: list[str], shingle_words: int
) -> DataFrame:
    """Explode ``words`` into one row per ``shingle`` (a struct of words) with its start ``position``."""
    n_shingles = greatest(F.size("words") - shingle_words + 1, lit(0))
    word_slices = [
        F.slice("words", offset + 1, n_shingles).alias(f"word{offset}")
        for offset in range(shingle_words)
    ]
    return tokenized.select(
        *keep_cols, posexplode(arrays_zip(*word_slices)).alias("position", "shingle")
    )


def _build_benchmark_index(
    benchmark: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary (``shingle``, ``feature``, ``sizes`` of items containing it) and the fingerprinted items."""
    unique_items = benchmark.groupBy(_words().alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    keyed_items = unique_items.withColumns(
        {"item": xxhash64("words"), "size": F.size("words") - shingle_words + 1}
    )
    shingles = _explode_shingles(
        keyed_items, ["item", "item_id", "size"], shingle_words
    )

    weight = ceil(_FULL_WEIGHT / (1 + ln(count("*"))))
    feature = struct(xxhash64("shingle").alias("hash"), weight.alias("weight"))
    items_by_shingle = (
        shingles.select("shingle", "item", "size").distinct().groupBy("shingle")
    )
    vocabulary = materialize(
        items_by_shingle.agg(
            feature.alias("feature"), collect_set("size").alias("sizes")
        )
    )
    items = shingles.join(vocabulary, "shingle").groupBy("item", "item_id", "size")
    items = items.agg(collect_list("feature").alias("features")).withColumn(
        "fingerprint", _simhash()
    )
    return vocabulary, materialize(items)


def _build_candidate_windows(
    matched_shingles: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the ``features`` and ``fingerprint`` of each window that could match an item of ``size`` shingles.

    A window's similarity is bounded by its fraction of in-vocabulary shingles, and never decreases when the
    window is advanced to start at the first of them. A window that starts in one tile of ``size`` positions
    ends by the next, so each group holds at most two tiles regardless of document length.
    """
    size, position = col("size"), col("position")
    tile = floor(position / size)
    tiled = matched_shingles.withColumn("size", explode("sizes")).withColumn(
        "tile", explode(array(tile - 1, tile))
    )
    tiles = tiled.groupBy("key", "size", "tile").agg(
        collect_set(struct("position", "feature")).alias("known")
    )

    def has_min_coverage(shingles_col: str) -> Column:
        return F.size(shingles_col) / size >= min_similarity

    start = col("first_word")
    window_starts = F.filter(
        "known.position", lambda pos: floor(pos / size) == col("tile")
    )
    window_shingles = F.filter(
        "known", lambda shingle: shingle["position"].between(start, start + size - 1)
    )
    return (
        tiles.filter(has_min_coverage("known"))
        .withColumn("first_word", explode(window_starts))
        .select(
            "key",
            "size",
            "first_word",
            evaluate_once(features=window_shingles["feature"]),
        )
        .filter(has_min_coverage("features"))
        .withColumn("fingerprint", _simhash())
    )


def _simhash() -> Column:
    """Compute the SimHash of ``features``: each bit is the weighted majority of that bit across the feature hashes."""

    def append_bit(bits: Column, bit_index: Column) -> Column:
        def add_signed_weight(acc: Column, feature: Column) -> Column:
            return acc + feature["weight"] * (
                2 * getbit(feature["hash"], bit_index) - 1
            )

        majority_bit = aggregate("features", lit(0).cast("long"), add_signed_weight) > 0
        return shiftleft(bits, 1).bitwiseOR(majority_bit.cast("long"))

    return aggregate(
        sequence(lit(_FINGERPRINT_BITS - 1), lit(0)), lit(0).cast("long"), append_bit
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Join each distinct window ``size`` and ``fingerprint`` to every ``item`` of that size within ``radius`` bits.

    By the pigeonhole principle, such fingerprints differ by at most ``radius // blocks`` bits in at least one
    block. Each item is indexed under all such variants of its blocks, so an equi-join finds every match.
    """
    if not 2 <= blocks <= 16:
        raise ValueError("blocks must be from 2 to 16")
    block_width = -(-_FINGERPRINT_BITS // blocks)
    bounds = [_FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_values = [
        shiftrightunsigned("fingerprint", bounds[block]).bitwiseAND(
            (1 << bounds[block + 1] - bounds[block]) - 1
        )
        for block in range(blocks)
    ]
    exploded_blocks = posexplode(array(block_values)).alias("block", "value")
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(radius // blocks + 1)
        for bits in combinations(range(block_width), n)
    ]
    variants = explode(
        transform(lit(flip_masks), lambda mask: col("value").bitwiseXOR(mask))
    )
    index = items.select(
        "item", "size", col("fingerprint").alias("item_print"), exploded_blocks
    ).withColumn("value", variants)
    probes = (
        windows.select("size", "fingerprint").distinct().select("*", exploded_blocks)
    )
    within_radius = (
        bit_count(col("fingerprint").bitwiseXOR(col("item_print"))) <= radius
    )
    # Force a sort-merge join: Spark sizes the index from the items, hundreds of times too small, and may broadcast it.
    candidates = probes.join(index.hint("merge"), ["size", "block", "value"])
    return (
        candidates.filter(within_radius)
        .select("size", "fingerprint", "item")
        .distinct()
    )


def _weighted_jaccard() -> Column:
    """Compute the weighted multiset Jaccard similarity of ``features`` and ``item_features`` in one sorted pass."""
    negated_features = transform(
        "item_features", lambda feature: feature.withField("weight", -feature["weight"])
    )
    zero = lit(0).cast("long")
    oov_weight = (col("size") - F.size("features")).cast("long") * _FULL_WEIGHT

    def make_state(
        hash_: Column, balance: Column, unmatched: Column, weight: Column
    ) -> Column:
        fields = {
            "hash": hash_,
            "balance": balance,
            "unmatched": unmatched,
            "weight": weight,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def add_feature(acc: Column, feature: Column) -> Column:
        prev_balance = when(feature["hash"] == acc["hash"], acc["balance"]).otherwise(
            zero
        )
        balance = prev_balance + feature["weight"]
        unmatched = acc["unmatched"] + F.abs(balance) - F.abs(prev_balance)
        return make_state(
            feature["hash"],
            balance,
            unmatched,
            acc["weight"] + F.abs(feature["weight"]),
        )

    def compute_jaccard(acc: Column) -> Column:
        return (acc["weight"] - acc["unmatched"]) / (acc["weight"] + acc["unmatched"])

    return aggregate(
        sort_array(concat("features", negated_features)),
        make_state(zero, zero, oov_weight, oov_weight),
        add_feature,
        compute_jaccard,
    )
