"""Near-duplicate detection with SimHash, using pigeonhole blocking to find similar fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    inline,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType
from xxhash import xxh64_intdigest

from shelfcast.llm.components import connected_components, with_component
from shelfcast.llm.documents import document_key, pack_unique_rows, text_or_empty
from shelfcast.llm.workers import (
    Batches,
    split_batches_by_size,
    map_batches,
    column_to_list,
)
from shelfcast.operators.relational import look_up, union_all
from shelfcast.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 256

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_BATCH_BYTES = 4 << 20


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, including the document's own.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Texts are never
    truncated. Duplicate rows are preserved, and rows that share an id are fingerprinted independently.
    ``component_id`` is null only if every id in the component is null. Extra columns are ignored.
    """
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    component_ids = grouped.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return look_up(grouped, component_ids, "component").select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row from each of the ``near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept (nulls last). Ties are broken by text hash, then by
    the remaining columns. All columns are preserved regardless of name.
    """
    min_keys = (
        _assign_duplicate_groups(documents, shingle_words, max_distance)
        .groupBy("component")
        .agg(F.min("key").alias("key"))
    )
    return (
        pack_unique_rows(documents, document_key())
        .join(min_keys, "key", "left_semi")
        .select("row.*")
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    texts = documents.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    schema = StructType([texts.schema["key"]]).add("fingerprint", LongType())
    fingerprints = materialize(
        map_batches(
            texts, partial(_fingerprint_batches, shingle_words=shingle_words), schema
        )
    )
    return with_component(
        fingerprints,
        connected_components(find_near_duplicate_pairs(fingerprints, max_distance)),
        "fingerprint",
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        fingerprints = b"".join(
            _compute_simhash(text, shingle_words)
            for text in column_to_list(batch["text"])
        )
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": np.frombuffer(fingerprints, "<i8")}
        )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    """Compute a fingerprint by bitwise majority vote over the shingles' XXH64 hashes; ties give 0."""
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Two such values match on at least one of any ``max_distance + 1`` disjoint bit blocks, so only values
    in the same bucket of a block are compared. The same holds for the bits outside that block, so buckets
    larger than ``max_bucket_size`` can be split recursively without losing pairs. This keeps join groups
    small even if the corpus is very large or skewed, such as when a third of it is variants of one document.

    A pair may be returned more than once.
    """
    n_blocks = max_distance + 1
    remaining_bits = _FINGERPRINT_BITS
    if not 1 <= n_blocks <= _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    pending = fingerprints.select(
        "fingerprint", col("fingerprint").alias("rest"), lit(0).alias("bucket")
    ).distinct()
    small_buckets = []
    while True:
        block_bits = min(remaining_bits // n_blocks, _FINGERPRINT_BITS // 2)
        remaining_bits -= block_bits
        blocks = [
            _move_block_to_bucket(block_index, block_bits)
            for block_index in range(n_blocks)
        ]
        bucketed = materialize(pending.select("fingerprint", inline(array(blocks))))
        oversized_buckets = materialize(
            bucketed.groupBy("bucket").count().filter(col("count") > max_bucket_size)
        )
        if remaining_bits < n_blocks or oversized_buckets.isEmpty():
            break
        small_buckets.append(bucketed.join(oversized_buckets, "bucket", "left_anti"))
        pending = bucketed.join(oversized_buckets, "bucket", "left_semi")

    members = union_all([*small_buckets, bucketed]).select("bucket", "fingerprint")
    candidate_pairs = members.toDF("bucket", "low").join(
        members.toDF("bucket", "high"), "bucket"
    )
    distance = bit_count(col("low").bitwiseXOR(col("high")))
    return candidate_pairs.filter(
        (col("low") < col("high")) & (distance <= max_distance)
    ).select("low", "high")


def _move_block_to_bucket(block_index: int, block_bits: int) -> Column:
    """Remove one block of bits from ``rest`` and hash it into the ``bucket`` key."""
    rest = col("rest")
    start = block_index * block_bits
    shifted = shiftrightunsigned(rest, start)
    high_bits = shiftleft(shiftrightunsigned(shifted, block_bits), start)
    return struct(
        high_bits.bitwiseOR(rest.bitwiseAND((1 << start) - 1)).alias("rest"),
        xxhash64(
            "bucket", lit(block_index), shifted.bitwiseAND((1 << block_bits) - 1)
        ).alias("bucket"),
    )
