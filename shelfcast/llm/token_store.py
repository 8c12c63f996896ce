"""Read and write token ids as Simple-8b encoded binary training files.

A store is a directory of ``.s8b`` files and a Parquet ``_index``. Each file is a sequence of *segments*
containing whole documents. The segment layout is little-endian:

- the magic bytes ``S8BTOK01``, then the document count and a CRC-32 of the segment body (32 bits each);
- per document: its id (64 bits), then its token count and a flag for a non-null id (32 bits each);
- the token ids of these documents, encoded with ``simple8b``.

The index records each segment's ``file``, ``offset``, ``n_bytes``, ``n_tokens`` and ``start`` (its global
token offset). Only indexed segments belong to the store. The index is committed last, so partial files
left by a lost executor are never read.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, lpad

from shelfcast.errors import ShelfcastError
from shelfcast.llm import simple8b
from shelfcast.llm.documents import select_id_and_text
from shelfcast.llm.pretokens import (
    BATCH_BYTES,
    PieceEncoder,
    broadcast_tokenizer,
    worker_encoder,
)
from shelfcast.llm.workers import (
    Batches,
    create_file,
    split_batches_by_size,
    split_batches_by_value,
    map_batches,
    new_file_name,
    open_file,
    repartition_work,
    iter_rows,
)
from shelfcast.operators.relational import with_distributed_rank
from shelfcast.sources.storage import exists, resolve_uri, join_path, materialize

_INDEX = "_index"
_MAGIC = b"S8BTOK01"
_HEADER = struct.Struct("<8sII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "<u4")])
_SEGMENTS_PER_TASK = 64


def write_token_store(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    in_file_order: bool = False,
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the token ids in row order.

    Sort ``documents`` first to control the order; the write only shuffles the index. Spark reads the
    largest files first, but a table that is already sorted on disk can use ``in_file_order`` instead of a
    sort. This orders the index by source file name and position within the file. Rows that are not
    file-backed keep their existing order.

    No special tokens are added. Null or empty text is encoded as just ``end_id``. Null ids and duplicate
    rows are preserved, extra columns are ignored, and empty input produces an empty store. Raises
    ``ShelfcastError`` if ``path`` already contains a store.
    """
    spark = documents.sparkSession
    if holds_token_store(spark, path):
        raise ShelfcastError(f"{path} already holds a token store")
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    write_partition = partial(
        _write_file, folder=resolve_uri(spark, path), tokenizer=tokenizer, end_id=end_id
    )
    split_key = _input_split_key(documents) if in_file_order else lit("")
    schema = (
        "task long, file string, split string, offset long, n_bytes long, n_tokens long"
    )
    segments = materialize(
        map_batches(
            select_id_and_text(documents, split_key.alias("split")),
            write_partition,
            schema,
        )
    )
    ranked = with_distributed_rank(
        segments, [col("split"), col("task"), col("offset")], accumulate="n_tokens"
    )
    start = (col("running_total") - col("n_tokens")).alias("start")
    ranked.select("file", "offset", "n_bytes", "n_tokens", start).write.parquet(
        join_path(path, _INDEX)
    )


def holds_token_store(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a committed token store."""
    return exists(spark, join_path(path, _INDEX, "_SUCCESS"))


def read_token_store(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode a store into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, optionally, ``ids``.

    ``start`` is the total token count of all preceding documents. ``ids_crc32`` is the CRC-32 of the decoded
    ids as little-endian 32-bit integers. The read fails if a segment is corrupt.
    """
    if not holds_token_store(spark, path):
        raise ShelfcastError(f"{path} holds no finished token store")
    index = spark.read.parquet(join_path(path, _INDEX, "*.parquet")).select(
        "file", "offset", "n_bytes", "start"
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<long>" if with_ids else ""
    )
    read_partition = partial(
        _read_segments, folder=resolve_uri(spark, path), with_ids=with_ids
    )
    return map_batches(
        repartition_work(index, index.count(), _SEGMENTS_PER_TASK, "start"),
        read_partition,
        schema,
    )


def _input_split_key(documents: DataFrame) -> Column:
    """Build a key for each row's input split that sorts by file path and block offset."""
    try:
        metadata = documents.metadataColumn("_metadata")
    except AnalysisException:
        return lit("")
    return concat_ws(
        " ",
        metadata["file_path"],
        lpad(metadata["file_block_start"].cast("string"), 19, "0"),
    )


def _write_file(
    batches: Batches, folder: str, tokenizer: Broadcast, end_id: int
) -> Batches:
    segments = _encode_segments(batches, tokenizer, end_id)
    if (first_segment := next(segments, None)) is None:
        return
    file_info = {"task": TaskContext.get().partitionId(), "file": new_file_name(".s8b")}
    rows = []
    with create_file(join_path(folder, file_info["file"])) as file:
        for split, segment, n_tokens in chain([first_segment], segments):
            rows.append(
                file_info
                | {
                    "split": split,
                    "offset": file.tell(),
                    "n_bytes": len(segment),
                    "n_tokens": n_tokens,
                }
            )
            file.write(segment)
    yield pa.RecordBatch.from_pylist(rows)


def _encode_segments(
    batches: Batches, tokenizer: Broadcast, end_id: int
) -> Iterator[tuple[str, bytes, int]]:
    for batch in split_batches_by_size(
        split_batches_by_value(batches, "split"), "text", BATCH_BYTES
    ):
        ids, n_tokens = _encode_texts(
            worker_encoder(tokenizer.value), batch["text"], end_id
        )
        doc_table = np.empty(len(batch), _DOCUMENT_DTYPE)
        doc_table["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        doc_table["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        doc_table["n_tokens"] = n_tokens
        body = doc_table.tobytes() + simple8b.encode(ids)
        yield batch["split"][0].as_py(), _HEADER.pack(
            _MAGIC, len(doc_table), zlib.crc32(body)
        ) + body, len(ids)


def _encode_texts(
    encoder: PieceEncoder, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with ``end_id`` after each text, and the token count per text."""
    pieces = encoder.split(texts)
    piece_ids = encoder.encode(pieces.distinct)
    n_tokens = pieces.sum_per_text(pc.binary_length(piece_ids).to_numpy() // 4)
    id_buffer = piece_ids.take(pieces.codes).buffers()[2]
    ids = np.frombuffer(id_buffer or b"", "<u4", n_tokens.sum())
    return np.insert(ids, np.cumsum(n_tokens), end_id), n_tokens + 1


def _read_segments(index: Batches, folder: str, with_ids: bool) -> Batches:
    for file_name, offset, n_bytes, start in iter_rows(index):
        with open_file(join_path(folder, file_name)) as file:
            segment = memoryview(file.read_at(n_bytes, offset).ljust(_HEADER.size))
        magic, n_documents, checksum = _HEADER.unpack_from(segment)
        body = segment[_HEADER.size :]
        if magic != _MAGIC or zlib.crc32(body) != checksum:
            raise ShelfcastError(
                f"The segment at byte {offset} of {file_name} is damaged"
            )
        doc_table = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
        ids = simple8b.decode(body[doc_table.nbytes :])
        doc_offsets = np.append(0, np.cumsum(doc_table["n_tokens"], dtype=np.int64))
        columns = {
            "doc_id": pa.array(doc_table["doc_id"], mask=doc_table["has_id"] == 0),
            "start": start + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids_crc32": [
                zlib.crc32(ids[doc_start:doc_end])
                for doc_start, doc_end in pairwise(doc_offsets)
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                doc_offsets.astype(np.int32), ids.astype(np.int64)
            )
        yield pa.record_batch(columns)
