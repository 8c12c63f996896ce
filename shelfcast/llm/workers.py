"""Helpers for running Arrow code on executors: code distribution, batch splitting and file access."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.shipping import ship_package

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def repartition_work(
    df: DataFrame, n_items: int, items_per_task: int, *keys: str
) -> DataFrame:
    """Repartition ``n_items`` small but expensive rows that Spark would otherwise process in a single task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(1, min(n_items, 2 * parallelism), n_items // items_per_task), *keys
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split into non-empty batches in which the non-null ``column`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def split_batches_by_value(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Split into non-empty batches wherever the value of ``column`` changes."""
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch[column]).run_ends.to_pylist()]
        ):
            yield batch.slice(start, end - start)


def column_to_list(column: pa.Array) -> list:
    """Convert a string or binary column to a list, several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of ``batches`` as a tuple."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def new_file_name(extension: str) -> str:
    """Generate a file name that is unique across task attempts, so retries never overwrite existing files."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{extension}"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file in shared storage for writing."""
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file in shared storage for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)
