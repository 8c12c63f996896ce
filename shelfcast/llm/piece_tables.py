"""Array-backed hash tables for short text pieces, with vectorized batch lookups.

Each key stores the piece's bytes and length, so hash collisions never cause false matches.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.pad(values, (0, width)), width)[starts]


def _keys_and_slots(
    pieces: pa.Array, key_bytes: int, slot_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, keys and initial hash slots of the non-empty pieces that fit in a key."""
    data, offsets = bytes_and_offsets(pieces)
    lengths = np.diff(offsets)
    indices = np.flatnonzero((lengths > 0) & (lengths < key_bytes))
    keys = _gather_windows(data, offsets[indices], key_bytes)
    keys *= np.tri(key_bytes, k=-1, dtype=np.uint8).take(lengths[indices], axis=0)
    keys[:, -1] = lengths[indices]
    keys = keys.view("<u8")
    hashes = np.zeros(len(indices), np.uint64)
    for word in keys.T:
        hashes = (hashes ^ word) * _GOLDEN_RATIO
        hashes ^= hashes >> 32
    return indices, keys, (hashes >> 64 - slot_bits).astype(np.int64)


class LengthTable:
    """A static open-addressing hash table mapping pieces to token counts, using 17 bytes per slot."""

    KEY_BYTES = 16

    def __init__(self, pieces: pa.Array, n_tokens: np.ndarray):
        self._slot_bits = (2 * len(pieces) + 1).bit_length()
        self._keys = np.zeros((1 << self._slot_bits, self.KEY_BYTES // 8), np.uint64)
        self._n_tokens = np.zeros(len(self._keys), np.uint8)
        pending, keys, slots = _keys_and_slots(pieces, self.KEY_BYTES, self._slot_bits)
        while len(pending):
            insertable = np.flatnonzero(self._keys[slots, -1] == 0)
            target_slots, first_indices = np.unique(
                slots[insertable], return_index=True
            )
            inserted = insertable[first_indices]
            self._keys[target_slots], self._n_tokens[target_slots] = (
                keys[inserted],
                n_tokens[pending[inserted]],
            )
            pending, keys, slots = (
                np.delete(values, inserted, axis=0) for values in (pending, keys, slots)
            )
            slots = (slots + 1) % len(self._keys)

    def look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each piece, or -1 if it is not in the table."""
        token_counts = np.full(len(pieces), -1, np.int32)
        pending, keys, slots = _keys_and_slots(pieces, self.KEY_BYTES, self._slot_bits)
        while len(pending):
            stored_keys = self._keys.take(slots, axis=0)
            is_hit = (stored_keys == keys).all(axis=1)
            token_counts[pending[is_hit]] = self._n_tokens[slots[is_hit]]
            keep_probing = ~is_hit & (stored_keys[:, -1] != 0)
            pending = pending[keep_probing]
            keys = keys[keep_probing]
            slots = (slots[keep_probing] + 1) % len(self._keys)
        return token_counts


class IdCache:
    """A direct-mapped cache of token ids by piece, using 57 bytes per slot. Collisions evict the existing entry."""

    _KEY_BYTES = 24
    _MAX_IDS = 8

    def __init__(self, slot_bits: int):
        self._slot_bits = slot_bits
        self._keys = np.zeros((1 << slot_bits, self._KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((1 << slot_bits, self._MAX_IDS), "<u4")
        self._counts = np.zeros(1 << slot_bits, np.uint8)

    def look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of cached pieces, their concatenated token ids, and their token counts."""
        indices, keys, slots = _keys_and_slots(pieces, self._KEY_BYTES, self._slot_bits)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        counts = self._counts[slots[is_hit]]
        return (
            indices[is_hit],
            self._ids.take(slots[is_hit], axis=0)[
                np.arange(self._MAX_IDS) < counts[:, None]
            ],
            counts,
        )

    def add(self, pieces: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        """Cache the pieces that fit in a slot, given their concatenated token ids and per-piece token counts."""
        indices, keys, slots = _keys_and_slots(pieces, self._KEY_BYTES, self._slot_bits)
        cacheable = np.flatnonzero(counts[indices] <= self._MAX_IDS)
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        inserted = indices[cacheable[first_indices]]
        self._keys[slots], self._counts[slots] = (
            keys[cacheable[first_indices]],
            counts[inserted],
        )
        self._ids[slots] = _gather_windows(
            ids, (np.cumsum(counts) - counts)[inserted], self._MAX_IDS
        )
