"""Read WARC archives in parallel splits with verified record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it only
reports *candidates*: possible record offsets, each paired with the next offset. The real records form the
chain starting at offset 0, which pointer jumping resolves in O(log n) rounds for a file with n splits.
Each split is then read from its first offset on that chain.
"""

import base64
import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.errors import ShelfcastError
from shelfcast.functions.numeric import null_to_zero, total
from shelfcast.llm.warc_records import Record, Split
from shelfcast.llm.warc_writer import MANIFEST
from shelfcast.llm.workers import (
    Batches,
    map_batches,
    open_file,
    repartition_work,
    iter_rows,
)
from shelfcast.operators.relational import look_up
from shelfcast.sources.storage import exists, resolve_uri, join_path, materialize

SPLIT_BYTES = 4 << 20

_TASK_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession,
    path: str,
    with_payload: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read one row per record from the archives in a directory's manifest, or all ``.warc[.gz]`` if it has none.

    Columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to_record``, ``page_id``, ``url``,
    ``payload_bytes``, ``payload_digest`` (Base32 SHA-1) and, optionally, ``payload``. The size and digest are
    computed from the stored payload. Missing fields are null. Records may span multiple splits.
    If the record chain is broken, e.g. in a truncated file, the read fails with the file name and offset.
    """
    files = _list_archives(spark, path).where("length > 0")
    splits_per_file = ceil(col("length") / split_bytes)
    n_splits, max_splits = files.agg(
        total(splits_per_file), null_to_zero(F.max(splits_per_file))
    ).first()

    def partition_splits(splits: DataFrame) -> DataFrame:
        stop = least(
            "length", (floor(col("start") / split_bytes) + 1) * split_bytes
        ).alias("stop")
        ranges = splits.select("file", "length", "start", stop)
        return repartition_work(
            ranges, n_splits, max(_TASK_BYTES // split_bytes, 1), "file", "start"
        )

    starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    link_schema = "file string, length long, offset long, onward long"
    candidates = materialize(
        map_batches(
            partition_splits(files.withColumn("start", starts)),
            _find_candidates,
            link_schema,
        )
    )
    entries = _find_split_entry_offsets(files, candidates, max_splits)

    schema = (
        _RECORD_SCHEMA
        if with_payload
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )
    records = map_batches(
        partition_splits(entries),
        partial(_read_splits, schema=schema),
        from_arrow_schema(schema),
    )
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per record.

    A revisit takes its payload size and digest from the referenced response, with that response's ``page_id``
    as ``refers_to``. All three are null if the response is missing from ``records``.
    """
    page_columns = ["page_id", "payload_bytes", "payload_digest"]
    metadata = materialize(
        records.select(*page_columns, "record_type", "record_id", "refers_to_record")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = metadata.where(~is_revisit)
    originals = non_revisits.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.max(struct(*page_columns)).alias("its")
    )
    revisits = look_up(
        metadata.where(is_revisit), originals, "refers_to_record", "left"
    ).select(
        "page_id",
        "its.payload_bytes",
        "its.payload_digest",
        "record_type",
        col("its.page_id").alias("refers_to"),
    )
    return revisits.unionByName(
        non_revisits.select(*page_columns, "record_type"), allowMissingColumns=True
    )


def _list_archives(spark: SparkSession, path: str) -> DataFrame:
    if not exists(spark, join_path(path, MANIFEST)):
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.{warc,warc.gz}")
            .load(path)
        )
        return files.select(col("_metadata.file_path").alias("file"), "length")
    if not exists(spark, join_path(path, MANIFEST, "_SUCCESS")):
        raise ShelfcastError(f"The archives in {path} were never finished")
    file_uri = concat(lit(join_path(resolve_uri(spark, path), "")), "name").alias(
        "file"
    )
    return spark.read.parquet(join_path(path, MANIFEST, "*.parquet")).select(
        file_uri, "length"
    )


def _find_candidates(splits: Batches) -> Batches:
    """Yield each candidate offset with the offset at which its chain exits the split or breaks.

    Paths within a split are compressed locally, leaving only one link to follow per chain and split.
    """
    for uri, length, start, stop in iter_rows(splits):
        with open_file(uri) as file:
            candidates = list(
                Split(file, start, stop, uri.endswith(".gz")).candidates()
            )
        exit_offsets = {}
        for offset, next_offset in reversed(candidates):
            exit_offsets[offset] = exit_offsets.get(next_offset, next_offset)
        if exit_offsets:
            file_columns = {
                "file": [uri] * len(exit_offsets),
                "length": [length] * len(exit_offsets),
            }
            yield pa.record_batch(
                file_columns
                | {"offset": list(exit_offsets), "onward": list(exit_offsets.values())}
            )


def _find_split_entry_offsets(
    files: DataFrame, candidates: DataFrame, max_chain_length: int
) -> DataFrame:
    """Return the first offset in each split that is reachable from byte 0 of its file, as ``start``.

    Uses pointer jumping: each round follows the links from all reached offsets, then doubles each link's span.
    """
    reached = files.select("file", "length", lit(0).cast("long").alias("offset"))
    join_keys = ["file", "length", "offset"]

    def select_targets(df: DataFrame) -> DataFrame:
        return df.select("file", "length", col("onward").alias("offset"))

    links = candidates.where("onward < length").join(
        select_targets(candidates).union(reached).distinct(), join_keys, "left_semi"
    )
    for _ in range(max(max_chain_length - 1, 0).bit_length()):
        links = materialize(links)
        reached = materialize(
            reached.union(select_targets(links.join(reached, join_keys, "left_semi")))
        )
        first_hops = links.select(
            "file",
            "length",
            col("offset").alias("origin"),
            col("onward").alias("offset"),
        )
        links = first_hops.join(links, join_keys).select(
            "file", "length", col("origin").alias("offset"), "onward"
        )
    return reached.withColumnRenamed("offset", "start")


def _read_splits(entries: Batches, schema: pa.Schema) -> Batches:
    rows, buffered_bytes = [], 0
    for uri, _, start, stop in iter_rows(entries):
        for offset, record in _iter_records(uri, start, stop):
            rows.append({"file": uri, "offset": offset} | _record_to_row(record))
            buffered_bytes += len(record.block) + sum(map(len, record.fields.values()))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_records(uri: str, offset: int, stop: int) -> Iterator[tuple[int, Record]]:
    with open_file(uri) as file:
        split = Split(file, offset, stop, uri.endswith(".gz"))
        while offset < stop:
            record, next_offset = split.record_at(offset)
            if record is None:
                raise ShelfcastError(f"No sound record at byte {offset} of {uri}")
            yield offset, record
            offset = next_offset


def _record_to_row(record: Record) -> dict:
    is_http = record.fields.get("content-type", "").startswith("application/http")
    payload = record.block.partition(b"\r\n\r\n")[2] if is_http else record.block
    return {
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "refers_to_record": record.fields.get("warc-refers-to"),
        "page_id": record.fields.get("page-id"),
        "url": record.fields.get("warc-target-uri"),
        "payload_bytes": len(payload),
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload": payload,
    }
