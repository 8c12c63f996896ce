"""Tokenization with pre-token caching, so that each distinct word is tokenized about once per worker.

A byte-level BPE tokenizer never merges across the pre-tokens of its split pattern. This module splits
texts only at guaranteed pre-token boundaries: before whitespace that follows other text, and between
an ASCII letter or digit and punctuation. A *piece* is thus one pre-token or a short sequence of them,
and concatenating the token ids of the pieces gives exactly the ids of the whole text. For any other
kind of tokenizer, each text is a single piece, which is still exact but slower.
"""

import json
import os
import string
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.llm.piece_tables import IdCache, bytes_and_offsets
from shelfcast.llm.workers import column_to_list

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHE_SLOT_BITS = 21
BATCH_BYTES = 2 << 20

_PIECES_PER_CALL = 512

# Non-ASCII code points that are whitespace in any version of Unicode.
_MULTIBYTE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:], "big") for code in _MULTIBYTE_SPACES
]


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded text pieces: text ``i`` is ``distinct[codes[edges[i] : edges[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    edges: np.ndarray

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct piece, over the pieces of each text."""
        return np.diff(
            np.append(0, np.cumsum(values[self.codes], dtype=np.int64))[self.edges]
        )


class PieceEncoder:
    """A tokenizer with a fixed-size cache that maps pieces to their token ids."""

    def __init__(self, definition: str, cache_slot_bits: int = CACHE_SLOT_BITS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = IdCache(cache_slot_bits)
        self._cuts = np.zeros(1 << 16, bool)
        self._token_bytes = None
        if _is_plain_byte_level(settings := json.loads(definition)):
            self._cuts = _build_boundary_table(settings)
            self._token_bytes = _token_bytes(settings)

    def split(self, texts: pa.Array) -> Pieces:
        """Split non-null texts into pieces without copying them."""
        data, offsets = bytes_and_offsets(texts)
        is_boundary = self._cut_marks(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = _split_at_offsets(data, boundaries).dictionary_encode()
        return Pieces(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def encode(self, pieces: pa.Array) -> pa.LargeBinaryArray:
        """Return the token ids of each of the distinct ``pieces`` as little-endian 32-bit integers."""
        hits, cached_ids, cached_counts = self._cache.look_up(pieces)
        misses = np.delete(np.arange(len(pieces)), hits)
        new_ids, new_counts = self._tokenize(new_pieces := pieces.take(misses))
        self._cache.add(new_pieces, new_ids, new_counts)

        offsets = 4 * np.cumsum(np.concatenate([[0], cached_counts, new_counts]))
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.concatenate([cached_ids, new_ids])),
        ]
        order = np.argsort(np.concatenate([hits, misses]), stable=True)
        return pa.Array.from_buffers(pa.large_binary(), len(pieces), buffers).take(
            order
        )

    def _cut_marks(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed pre-token boundaries over all byte offsets, including both ends."""
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(byte_pairs)
        after_multibyte = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80))
        is_boundary[
            after_multibyte[
                np.isin(byte_pairs[after_multibyte], _MULTIBYTE_SPACE_SUFFIXES)
            ]
            + 2
        ] = False
        return is_boundary

    def _tokenize(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the pieces and the token count of each piece.

        The overhead of a tokenizer call is as high as tokenizing a word, so pieces that the tokenizer
        would split anyway are batched into one text. Token byte lengths then map the ids back to pieces.
        """
        data, offsets = bytes_and_offsets(pieces)
        is_batch_boundary = ~self._cut_marks(data)[offsets]
        is_batch_boundary[::_PIECES_PER_CALL] = True
        id_batches = [
            np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                "<u4",
            )
            for text in column_to_list(
                _split_at_offsets(data, offsets[is_batch_boundary])
            )
        ]
        ids = np.concatenate([np.empty(0, "<u4"), *id_batches])
        if is_batch_boundary.all():
            return ids, np.fromiter(map(len, id_batches), np.int64)
        return ids, np.diff(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, side="right")
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> PieceEncoder:
    """Return this Python worker's encoder, whose cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(definition)


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _is_plain_byte_level(settings: dict) -> bool:
    """Return whether a tokenizer uses the standard byte-level pattern and its tokens reproduce the text exactly."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or settings["normalizer"])
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in settings["added_tokens"]
        )
        and "merges" in model
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )


def _build_boundary_table(settings: dict) -> np.ndarray:
    """Flag each byte pair whose second byte starts a pre-token, assuming the first does not end a multibyte space."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[ord("!") :, list(string.whitespace.encode())] = True
    is_boundary[
        np.ix_(
            list((string.ascii_letters + string.digits).encode()),
            list(string.punctuation.encode()),
        )
    ] = True
    for token in settings["added_tokens"]:
        content = list(token["content"].encode())
        is_boundary[content[:-1], content[1:]] = False
    return is_boundary.ravel()


def _token_bytes(settings: dict) -> np.ndarray:
    """Return token byte lengths, indexed by token id. The vocabulary stores each byte as one character."""
    lengths = {
        token_id: len(token) for token, token_id in settings["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode())
        for token in settings["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
