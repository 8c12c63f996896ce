"""Exact token counts using a two-tier map-side lookup, without shuffling the corpus or its pre-tokens."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.llm.documents import select_id_and_text
from shelfcast.llm.piece_tables import LengthTable
from shelfcast.llm.pretokens import (
    BATCH_BYTES,
    PieceEncoder,
    broadcast_tokenizer,
    worker_encoder,
)
from shelfcast.llm.workers import (
    Batches,
    split_batches_by_size,
    map_batches,
    column_to_list,
)

TABLE_PIECES = 100_000
SAMPLE_DOCUMENTS = 5_000

_MAX_SAMPLE_PIECES = 1_000_000


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    table_size: int = TABLE_PIECES,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    Counts match tokenizing the whole text without added special tokens, truncation or padding.
    Each pre-token is first looked up in a broadcast table of the ``table_size`` most frequent ones,
    falling back to the worker's cache and then the tokenizer. The table is built in a single task from
    about ``sample_size`` documents; its contents affect performance but never the counts.

    Null text is treated as empty and has no tokens. Null ids and duplicate rows are preserved, extra
    columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    sample = texts.sample(
        min(1.0, sample_size / max(texts.count(), 1)), seed=0
    ).repartition(1)
    find_frequent = partial(
        _find_frequent_pieces, tokenizer=tokenizer, at_most=table_size
    )
    frequent_pieces = map_batches(
        sample, find_frequent, "piece string, n_tokens long"
    ).toArrow()
    table = LengthTable(
        frequent_pieces["piece"].combine_chunks(),
        frequent_pieces["n_tokens"].to_numpy(),
    )
    count_fn = partial(
        _count_tokens_in_batches,
        tokenizer=tokenizer,
        table=spark.sparkContext.broadcast(table),
    )
    return map_batches(texts, count_fn, "doc_id long, n_bytes long, n_tokens long")


def flag_over_limit(counts: DataFrame, max_tokens: int) -> DataFrame:
    """Add an ``over_limit`` column that flags documents with more than ``max_tokens`` tokens."""
    return counts.withColumn("over_limit", col("n_tokens") > max_tokens)


def _count_piece_tokens(encoder: PieceEncoder, pieces: pa.Array) -> np.ndarray:
    return pc.binary_length(encoder.encode(pieces)).to_numpy() // 4


def _find_frequent_pieces(
    batches: Batches, tokenizer: Broadcast, at_most: int
) -> Batches:
    encoder, piece_counts = worker_encoder(tokenizer.value), Counter()
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        pieces = encoder.split(batch["text"])
        fits_key = pc.binary_length(pieces.distinct).to_numpy() < LengthTable.KEY_BYTES
        batch_counts = np.bincount(pieces.codes, minlength=len(fits_key))[
            fits_key
        ].tolist()
        piece_counts.update(
            dict(
                zip(
                    column_to_list(pieces.distinct.filter(fits_key)),
                    batch_counts,
                    strict=True,
                )
            )
        )
        if len(piece_counts) > _MAX_SAMPLE_PIECES:
            piece_counts = Counter(
                dict(piece_counts.most_common(_MAX_SAMPLE_PIECES // 2))
            )
    frequent_pieces = pa.array(
        [piece for piece, _ in piece_counts.most_common(at_most)], pa.string()
    )
    yield pa.record_batch(
        {
            "piece": frequent_pieces,
            "n_tokens": _count_piece_tokens(encoder, frequent_pieces),
        }
    )


def _count_tokens_in_batches(
    batches: Batches, tokenizer: Broadcast, table: Broadcast
) -> Batches:
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        encoder = worker_encoder(tokenizer.value)
        pieces = encoder.split(batch["text"])
        lengths = table.value.look_up(pieces.distinct)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = _count_piece_tokens(encoder, pieces.distinct.take(misses))
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "n_tokens": pieces.sum_per_text(lengths),
            }
        )
