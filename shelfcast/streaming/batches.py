"""Helpers for streaming file sources and ``foreachBatch`` sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources.inputs import INPUT_TABLES
from shelfcast.sources.results import ResultFolder

# Approximate input size limit per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 16 * 1024**3


def read_file_stream(
    spark: SparkSession, folder: str, table: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the input table's declared schema."""
    reader = spark.readStream.schema(INPUT_TABLES[table].schema)
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    out: ResultFolder,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows.

    Checkpoints are stored in the result folder.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", out.path("checkpoints", name))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
