"""Simple-8b encoding of unsigned 32-bit ids, in independently decodable blocks.

The top four bits of each 64-bit word hold a selector, which gives the count and bit width of the ids
packed into the other 60, least significant bits first. One slot per word may be an *escape*: an all-ones
marker that refers to the next id in a separate list. This keeps a rare large id from forcing wider slots
for its neighbours.

Layout, all little-endian:

- header: the id count (64 bits), ids per block (32 bits) and bytes per escaped id (32 bits);
- block index: the first word and first escape of each block (32 bits each), plus an end entry;
- the packed words;
- the escaped ids, zero-padded to a word boundary.
"""

import struct

import numpy as np

BLOCK_IDS = 1024

# Ids per word and bits per id, indexed by selector. The first two selectors encode runs of zeros.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_COUNTS = np.array(COUNTS)
_PAYLOAD_BITS = 60
_HEADER = struct.Struct("<QII")


def encode(ids: np.ndarray, block_size: int = BLOCK_IDS) -> bytes:
    """Encode ``ids``, greedily packing as many as fit into each word."""
    ids = np.asarray(ids, np.uint32)
    best_selectors = _choose_selectors(ids, block_size)
    word_starts = _find_word_starts(best_selectors, block_size)
    selectors = best_selectors[word_starts]
    words = selectors.astype("<u8") << _PAYLOAD_BITS
    is_escaped = np.zeros(len(ids), bool)
    for selector, word_indices, slot_mask in _group_by_selector(selectors):
        positions = word_starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(COUNTS[selector]):
            values = np.minimum(ids[positions + slot], slot_mask)
            is_escaped[positions[values == slot_mask] + slot] = True
            payload |= values << slot * WIDTHS[selector]
        words[word_indices] |= payload

    escape_indices = np.flatnonzero(is_escaped)
    escapes = ids[escape_indices]
    escapes = escapes.astype("<u2" if escapes.max(initial=0) < 1 << 16 else "<u4")
    bounds = np.append(np.arange(0, len(ids), block_size), len(ids))
    offsets = np.column_stack(
        [np.searchsorted(word_starts, bounds), np.searchsorted(escape_indices, bounds)]
    ).astype("<u4")
    header = _HEADER.pack(len(ids), block_size, escapes.itemsize)
    return b"".join(
        [
            header,
            offsets.tobytes(),
            words.tobytes(),
            escapes.tobytes(),
            bytes(-escapes.nbytes % 8),
        ]
    )


def decode(
    encoded: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the ids at positions ``[start, stop)``, unpacking only the blocks that contain them."""
    n_ids, block_size, escape_bytes = _HEADER.unpack_from(encoded)
    stop = n_ids if stop is None else stop
    if not 0 <= start <= stop <= n_ids:
        raise IndexError(f"Ids {start} to {stop} are not within the {n_ids} coded")
    offsets = np.frombuffer(
        encoded, "<u4", 2 * (-(-n_ids // block_size) + 1), _HEADER.size
    ).reshape(-1, 2)
    n_words, n_escapes = offsets[-1].tolist()
    words_offset = _HEADER.size + offsets.nbytes
    (first_word, first_escape), (end_word, end_escape) = offsets[
        [start // block_size, -(-stop // block_size)]
    ]
    words = np.frombuffer(encoded, "<u8", n_words, words_offset)[first_word:end_word]
    escapes = np.frombuffer(
        encoded, f"<u{escape_bytes}", n_escapes, words_offset + 8 * n_words
    )[first_escape:end_escape]
    return _unpack(words, escapes)[start % block_size :][: stop - start]


def _unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = _COUNTS[selectors]
    word_starts = np.cumsum(counts) - counts
    ids = np.zeros(counts.sum(), "<u4")
    is_escaped = np.zeros(len(ids), bool)
    for selector, word_indices, slot_mask in _group_by_selector(selectors):
        positions = word_starts[word_indices]
        payload = words[word_indices]
        for slot in range(COUNTS[selector]):
            values = (payload >> slot * WIDTHS[selector]) & slot_mask
            is_escaped[positions[values == slot_mask] + slot] = True
            ids[positions + slot] = values.astype(np.uint32)
    ids[np.flatnonzero(is_escaped)] = escapes
    return ids


def _group_by_selector(selectors: np.ndarray):
    """Yield the selector, word indices and all-ones slot mask for each nonzero-width selector in use."""
    for selector in np.flatnonzero(np.bincount(selectors)):
        if WIDTHS[selector]:
            yield selector, np.flatnonzero(selectors == selector), np.uint64(
                (1 << WIDTHS[selector]) - 1
            )


def _choose_selectors(ids: np.ndarray, block_size: int) -> np.ndarray:
    """For each start position, choose the selector that packs the most ids without crossing a block boundary."""
    capacity = np.resize(
        np.arange(block_size, 0, -1).clip(max=COUNTS[0]).astype(np.uint8), len(ids)
    )
    best_selectors = np.full(len(ids), len(COUNTS) - 1, np.uint8)
    for count, width in zip(COUNTS[-2::-1], WIDTHS[-2::-1], strict=True):
        n_positions = max(len(ids) - count + 1, 0)
        too_large = (ids >= max((1 << width) - 1, 1)).view(np.uint8)
        escape_counts = np.zeros(n_positions, np.uint8)
        for slot in range(count):
            escape_counts += too_large[slot : slot + n_positions]
        # Ids that fit one selector also fit every selector with fewer, wider slots.
        fits = (escape_counts <= min(width, 1)) & (capacity[:n_positions] >= count)
        if not fits.any():
            break
        best_selectors[:n_positions] -= fits
    return best_selectors


def _find_word_starts(best_selectors: np.ndarray, block_size: int) -> np.ndarray:
    """Return the position of each word's first id, advancing all blocks by one word per iteration."""
    is_word_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), block_size)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + _COUNTS[best_selectors[positions]]
        positions = positions[
            (positions % block_size != 0) & (positions < len(best_selectors))
        ]
    return np.flatnonzero(is_word_start)
