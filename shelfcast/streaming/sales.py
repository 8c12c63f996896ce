"""Streaming jobs that ingest each sale exactly once.

A duplicate may arrive years after the original, so streaming state would have to hold the entire sales
history. These streams are stateless and deduplicate each micro-batch against the stored sales instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.jobs.demand_updates import SalesLedger, WeeklyDemandStore
from shelfcast.operators.cleaning import filter_valid_sales
from shelfcast.operators.feed import parse_feed, get_rejected_lines
from shelfcast.sources.results import ResultFolder
from shelfcast.streaming.batches import start_foreach_batch


def start_clean_sales(
    sales_df: DataFrame, out: ResultFolder, interval: str | None = None
) -> StreamingQuery:
    """Start a query that cleans incoming raw sales and appends them to the ``SalesLedger`` in ``out``."""
    ledger = SalesLedger(out)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ledger.add(batch_df)

    return start_foreach_batch(sales_df, out, "clean_sales", process_batch, interval)


def start_weekly_demand(
    sales_df: DataFrame, out: ResultFolder, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the ``WeeklyDemandStore`` in ``out`` with incoming raw sales."""
    demand_store = WeeklyDemandStore(out)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        demand_store.apply(batch_df)

    return start_foreach_batch(sales_df, out, "weekly_demand", process_batch, interval)


def start_feed_intake(
    feed_df: DataFrame,
    history_df: DataFrame,
    out: ResultFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends POS feed sales not already in ``history_df`` to the ``SalesLedger``.

    Invalid lines are quarantined with a rejection reason.
    """
    ledger = SalesLedger(out, history_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        out.quarantine(f"feed_intake/batch={batch_id}", get_rejected_lines(batch_df))
        ledger.add(out.scratch("feed_batch", filter_valid_sales(parse_feed(batch_df))))

    return start_foreach_batch(feed_df, out, "feed_intake", process_batch, interval)
