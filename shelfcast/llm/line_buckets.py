"""Find MinHash LSH buckets shared by distinct lines without shuffling any text.

Each line produces twenty (bucket, line hash) entries, and nearly all fall in singleton buckets. Entries are
therefore shuffled in packed form, 16 bytes each, and only those in shared buckets are expanded into rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.minhash import LineSimilarity
from shelfcast.llm.workers import (
    Batches,
    split_batches_by_size,
    map_batches,
    column_to_list,
)
from shelfcast.session import get_shuffle_partitions

# Small enough to keep a batch's shingle hashes in the CPU cache across all permutations.
_SIGNATURE_BYTES = 128 << 10
_ENTRIES_PER_CHUNK = 500_000
_GROUPS_PER_PARTITION = 4


def find_shared_buckets(
    lines: DataFrame, n_lines: int, similarity: LineSimilarity
) -> DataFrame:
    """Return (``bucket``, ``line_hash``) rows for buckets with multiple distinct lines, possibly with duplicates.

    ``lines`` has the columns ``line_hash`` and ``line``, and ``n_lines`` is its row count.
    """
    n_partitions = get_shuffle_partitions(lines.sparkSession)
    n_groups = max(
        _GROUPS_PER_PARTITION * n_partitions,
        n_lines * similarity.bands // _ENTRIES_PER_CHUNK,
    )
    pack = partial(_pack_entries_by_group, similarity=similarity, n_groups=n_groups)
    packed = map_batches(lines, pack, "group long, certain boolean, entries binary")
    return packed.groupBy("group", "certain").applyInArrow(
        _filter_shared_entries, "bucket long, line_hash long"
    )


def _pack_entries_by_group(
    batches: Batches, similarity: LineSimilarity, n_groups: int
) -> Batches:
    """Hash-partition entries into groups by bucket and pack each group as binary.

    Two entries are enough to detect a shared bucket. Additional entries from the same chunk are already known
    to be shared, so they are flagged ``certain`` and partitioned by line hash to avoid skew from hot buckets.
    """
    for chunk in _iter_entry_chunks(batches, similarity):
        entries = _sorted_distinct(chunk)
        is_overflow = np.zeros(len(entries), bool)
        is_overflow[2:] = entries[2:, 0] == entries[:-2, 0]
        for known_shared, subset in (
            (False, entries[~is_overflow]),
            (True, entries[is_overflow]),
        ):
            if len(subset):
                group_ids = subset[:, int(known_shared)] % n_groups
                order = np.argsort(group_ids)
                groups, group_starts = np.unique(group_ids[order], return_index=True)
                payloads = [
                    part.tobytes()
                    for part in np.split(subset.take(order, axis=0), group_starts[1:])
                ]
                yield pa.record_batch(
                    {
                        "group": groups,
                        "certain": [known_shared] * len(groups),
                        "entries": payloads,
                    }
                )


def _iter_entry_chunks(
    batches: Batches, similarity: LineSimilarity
) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in split_batches_by_size(batches, "line", _SIGNATURE_BYTES):
        buckets = similarity.band_keys(column_to_list(batch["line"]))
        buffer.append(
            np.column_stack(
                [
                    buckets.ravel(),
                    np.repeat(batch["line_hash"].to_numpy(), similarity.bands),
                ]
            )
        )
        n_buffered += buckets.size
        if n_buffered >= _ENTRIES_PER_CHUNK:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _sorted_distinct(entries: np.ndarray) -> np.ndarray:
    entries = entries.take(np.argsort(entries[:, 0]), axis=0)
    tie_indices = np.flatnonzero(_has_adjacent_duplicate(entries[:, 0]))
    entries[tie_indices] = entries[
        tie_indices[np.lexsort(entries[tie_indices].T[::-1])]
    ]
    is_duplicate = (entries[1:, 0] == entries[:-1, 0]) & (
        entries[1:, 1] == entries[:-1, 1]
    )
    return entries.compress(np.append(True, ~is_duplicate), axis=0)


def _has_adjacent_duplicate(sorted_values: np.ndarray) -> np.ndarray:
    equals_next = sorted_values[1:] == sorted_values[:-1]
    return np.append(equals_next, False) | np.append(False, equals_next)


def _filter_shared_entries(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
    entries = np.frombuffer(b"".join(group["entries"].to_pylist()), np.int64).reshape(
        -1, 2
    )
    if not key[1].as_py():
        entries = _sorted_distinct(entries)
        entries = entries[_has_adjacent_duplicate(entries[:, 0])]
    return pa.table({"bucket": entries[:, 0], "line_hash": entries[:, 1]})
