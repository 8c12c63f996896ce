"""Streaming query that serves SKU score requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast import schemas
from shelfcast.jobs.publishing import read_scorecards
from shelfcast.operators.scorecards import lookup_scorecards
from shelfcast.sources.results import ResultFolder
from shelfcast.sources.tables import PartitionedTable, partition_by_day
from shelfcast.streaming.batches import start_foreach_batch


def score_responses_table(out: ResultFolder) -> PartitionedTable:
    """Return the table that ``start_score_requests`` appends responses to."""
    return PartitionedTable(
        out.spark,
        out.path("score_answers"),
        schemas.SCORE_RESPONSES,
        partition_by_day("requested_at"),
    )


def start_score_requests(
    requests: DataFrame, out: ResultFolder, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates requests and responds using the latest scorecards published in ``out``."""
    responses_table = score_responses_table(out)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_requests = batch_df.distinct().join(
            responses_table.read_near(batch_df), "request_id", "left_anti"
        )
        responses_table.append(lookup_scorecards(new_requests, read_scorecards(out)))

    return start_foreach_batch(
        requests, out, "score_requests", process_batch, trigger_interval
    )
