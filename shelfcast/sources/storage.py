"""File system helpers for paths, marker files and temporary storage shared by all executors."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfcast.errors import ShelfcastError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writer options for Parquet tables with one row per sale or training example, which dominate a job's disk usage.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

# Matches Spark output in a table directory: data files, partition directories, checksums and staging directories.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-|\w+=|\..+\.crc$|_temporary$|\.spark-staging-"
)

_checkpoint_setup_lock = threading.Lock()


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a local path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, so it is unambiguous on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting any existing content."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a marker file, overwriting any existing content."""
    write_small_file(spark, path, text.encode())


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or ``None`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def replace_table(rows: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Overwrite the table at ``path`` with ``rows``, passing ``options`` to the Spark writer.

    Refuses to overwrite a path that does not look like Spark output, so a typo cannot delete unrelated data.
    """
    file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    if file_system.exists(hadoop_path) and not exists(
        rows.sparkSession, join_path(path, "_SUCCESS")
    ):
        for status in file_system.listStatus(hadoop_path):
            if not _SPARK_OUTPUT_PATTERN.match(name := status.getPath().getName()):
                raise ShelfcastError(
                    f"Not replacing {path}: {name} is no part of a stored table"
                )
    rows.write.save(
        path, fmt, "overwrite", **{"partitionOverwriteMode": "static", **options}
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set up and return the checkpoint directory configured by ``spark.checkpoint.dir``.

    Local sessions fall back to a temporary directory. The setting is required on a cluster,
    where a temporary directory would exist on only one node.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise ShelfcastError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="shelfcast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return join_path(ensure_checkpoint_dir(spark), f"shelfcast-{uuid.uuid4().hex}")


def temporary_checkpoint(spark: SparkSession, rows: RDD) -> Callable[[], None]:
    """Mark a new RDD for checkpointing and return a callback that deletes its checkpoint files."""
    rows.checkpoint()

    def delete_checkpoint() -> None:
        if path := rows.getCheckpointFile():
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)

    return delete_checkpoint


def materialize(rows: DataFrame, path: str | None = None, **options) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so they are computed once and survive executor loss.

    By default, the data goes to a new path under the checkpoint directory. Only the returned DataFrame
    references that path, so it is deleted on application exit. Recurring steps pass a persistent ``path``
    so that each run overwrites the previous output. ``options`` are passed to the Spark writer.
    """
    spark = rows.sparkSession
    if path is None:
        path = new_workspace_path(spark)
        rows.write.options(**options).parquet(path)
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
    else:
        replace_table(rows, path, **options)
    return spark.read.schema(rows.schema).parquet(path)
