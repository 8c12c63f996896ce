"""Plain partitioned Parquet tables that support appends or upserts from one writer at a time."""

import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    lit,
    max_by,
    month,
    pmod,
    quarter,
    spark_partition_id,
    struct,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.functions.calendar import week_start
from shelfcast.session import cached, small_scan_tasks
from shelfcast.sources.storage import (
    COMPACT_PARQUET_OPTIONS,
    count_glob_matches,
    exists,
    join_path,
    glob_paths,
    create_empty_df,
    read_marker,
    replace_table,
    write_marker,
)

PARTITION_COLUMN = "part"
LOAD_COLUMN = "load"
HASH_PARTITIONS = 8
MAX_LOADS = 64
# Rows sorted by partition produce at most one file per task plus one per partition.
# Rebalance when the expected file count exceeds that bound by more than this factor.
MAX_SCATTER = 3

_STAGED = "staged"
_PUBLISHED = "published"


def partition_by_quarter(day: str) -> Column:
    """Return a partition key for the calendar quarter, e.g. ``20254``."""
    return year(day) * 10 + quarter(day)


def partition_by_day(day: Column | str) -> Column:
    """Return a partition key for the day, e.g. ``20251229``."""
    return year(day) * 10_000 + month(day) * 100 + F.day(day)


def partition_by_week(day: str) -> Column:
    """Return a partition key for the week, using its Monday in ``yyyyMMdd`` form."""
    return partition_by_day(week_start(day))


def partition_by_hash(key: str, partitions: int = HASH_PARTITIONS) -> Column:
    """Return a partition key from a hash of ``key``, for tables without a time dimension."""
    return pmod(xxhash64(key), lit(partitions)).cast("int")


def _partition_glob(name: str, values: Iterable[int] | None) -> str:
    """Build a glob matching the partition directories for ``values``, or all partitions if ``None``."""
    return f"{name}=*" if values is None else f"{name}={{{','.join(map(str, values))}}}"


class PartitionedTable:
    """A table with one directory per value of ``partition``, a low-cardinality integer expression."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition: Column
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._partition = partition

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows. If ``partitions`` is given, other partitions are pruned before file listing."""
        return self._read_folders(
            _partition_glob(PARTITION_COLUMN, partitions), self._schema
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` belong to."""
        return self.read(self.partitions_of(rows))

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows``."""
        return rows.agg(collect_set(self._partition)).first()[0]

    def in_stored_partition(self) -> Column:
        """Return a predicate that is true for rows belonging to an existing partition."""
        partition_dirs = glob_paths(
            self.spark, join_path(self.path, _partition_glob(PARTITION_COLUMN, None))
        )
        return self._partition.isin(
            [int(directory.rpartition("=")[2]) for directory in partition_dirs]
        )

    def is_started(self) -> bool:
        """Return whether the initial write has completed."""
        return exists(self.spark, join_path(self.path, "_SUCCESS"))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        replace_table(self._laid_out(rows), self.path, partitionBy=PARTITION_COLUMN)

    def copy_from(self, source_df: DataFrame) -> None:
        """Overwrite the table with ``source_df``, which should be cheap to scan twice.

        The data is shuffled only if writing it directly would produce too many small files.
        """
        rows = self._with_part(source_df)
        with small_scan_tasks(rows.sparkSession):
            output_files_df = rows.select(
                spark_partition_id().alias("task"), PARTITION_COLUMN
            ).distinct()
            max_files_if_sorted = count_distinct("task") + count_distinct(
                PARTITION_COLUMN
            )
            needs_rebalance = output_files_df.agg(
                count("*") > MAX_SCATTER * max_files_if_sorted
            ).first()[0]
            replace_table(
                self._laid_out(source_df) if needs_rebalance else rows,
                self.path,
                partitionBy=PARTITION_COLUMN,
                **COMPACT_PARQUET_OPTIONS,
            )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._append(self._laid_out(rows))

    def append_clustered(self, rows: DataFrame) -> None:
        """Append ``rows`` without a shuffle. Each task's rows should span only a few table partitions."""
        with small_scan_tasks(rows.sparkSession):
            self._append(self._with_part(rows), **COMPACT_PARQUET_OPTIONS)

    def _append(self, partitioned_df: DataFrame, **options) -> None:
        # Use a random attempt ID. With the default, Hadoop would also commit files left by a killed append.
        writer = partitioned_df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.options(**options).mode("append").partitionBy(PARTITION_COLUMN).parquet(
            self.path
        )

    def _read_folders(self, pattern: str, schema: StructType) -> DataFrame:
        if not (paths := glob_paths(self.spark, join_path(self.path, pattern))):
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self._schema.names, self._partition.alias(PARTITION_COLUMN))

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        # Rebalance so that small partitions produce one file each and large ones are split across tasks.
        return self._with_part(rows).hint("rebalance", PARTITION_COLUMN)


class KeyedTable(PartitionedTable):
    """A merge-on-read table with one current row per non-null key. Upserts write only the incoming rows.

    ``load=0`` holds the last compacted snapshot, and each upsert adds a directory with the next load
    number. A load becomes visible once Spark commits it, and reads return each key's row from its latest
    load. The table is compacted after ``MAX_LOADS`` upserts to limit how many loads a read must merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition: Column,
    ):
        super().__init__(spark, path, schema, partition)
        self._keys = list(keys)
        self._staging_path = f"{path}.work/staging"
        self._state_path = f"{path}.work/state"

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the latest row per key. If ``partitions`` is given, other partitions are pruned before file listing."""
        last_load = self._last_load()
        partition_pattern = _partition_glob(PARTITION_COLUMN, partitions)
        base_df = self._read_folders(
            f"{LOAD_COLUMN}=0/{partition_pattern}", self._schema
        )
        if not last_load:
            return base_df
        load_pattern = _partition_glob(LOAD_COLUMN, range(1, last_load + 1))
        updates_df = self._read_folders(
            f"{load_pattern}/{partition_pattern}",
            schemas.schema(self._schema, **{LOAD_COLUMN: schemas.INT}),
        )
        latest_df = updates_df.drop(LOAD_COLUMN)
        if last_load > 1:
            latest_row = max_by(struct(*self._schema.names), LOAD_COLUMN).alias("row")
            latest_df = updates_df.groupBy(*self._keys).agg(latest_row).select("row.*")
        return latest_df.unionByName(base_df.join(updates_df, self._keys, "left_anti"))

    def is_started(self) -> bool:
        """Return whether the initial write has completed."""
        return read_marker(self.spark, self._state_path) in (_STAGED, _PUBLISHED)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        write_marker(self.spark, self._state_path, "")
        self._overwrite(self._laid_out(rows))

    def append(self, rows: DataFrame) -> None:
        """Write ``rows`` as the next load, overwriting any partial output from an interrupted attempt."""
        load_path = join_path(self.path, f"{LOAD_COLUMN}={self._last_load() + 1}")
        replace_table(self._laid_out(rows), load_path, partitionBy=PARTITION_COLUMN)

    def upsert(self, updates_df: DataFrame) -> None:
        """Idempotently insert or update rows by key. ``updates_df`` must have one row per key."""
        if not self.is_started():
            self.replace(updates_df)
            return
        with cached(updates_df):
            if not updates_df.isEmpty():
                self.append(updates_df)
        if self._last_load() >= MAX_LOADS:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a single load, so any Parquet reader sees one row per key.

        Spark cannot replace a directory atomically, so the new contents are first written in full to a
        staging directory. An interrupted publish is retried before the table is next used.
        """
        replace_table(self._laid_out(self.read()), self._staging_path)
        write_marker(self.spark, self._state_path, _STAGED)
        self._publish()

    def _last_load(self) -> int:
        if read_marker(self.spark, self._state_path) == _STAGED:
            self._publish()
        return count_glob_matches(
            self.spark,
            join_path(self.path, _partition_glob(LOAD_COLUMN, None), "_SUCCESS"),
        )

    def _publish(self) -> None:
        self._overwrite(self.spark.read.parquet(self._staging_path))

    def _overwrite(self, partitioned_df: DataFrame) -> None:
        replace_table(
            partitioned_df.withColumn(LOAD_COLUMN, lit(0)),
            self.path,
            partitionBy=[LOAD_COLUMN, PARTITION_COLUMN],
        )
        write_marker(self.spark, self._state_path, _PUBLISHED)
