"""Streaming query that updates stock positions from store recounts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast import schemas
from shelfcast.jobs.stock_updates import StoreStock
from shelfcast.operators.inventory import stock_positions
from shelfcast.sources.results import ResultFolder
from shelfcast.sources.tables import KeyedTable, partition_by_hash
from shelfcast.streaming.batches import start_foreach_batch


def stock_positions_table(out: ResultFolder) -> KeyedTable:
    """Return the table that ``start_stock_positions`` upserts per-SKU totals into."""
    return KeyedTable(
        out.spark,
        out.path("stock_positions"),
        schemas.STOCK_POSITIONS,
        ["sku_id"],
        partition_by_hash("sku_id"),
    )


def start_stock_positions(
    recounts: DataFrame,
    snapshot: DataFrame,
    out: ResultFolder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains each SKU's stock across all stores, initialized from the inventory ``snapshot``."""
    store_stock = StoreStock(out)
    positions_table = stock_positions_table(out)
    store_stock.start(snapshot)
    if not positions_table.is_started():
        positions_table.replace(stock_positions(store_stock.read()))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_stock.apply(batch_df, batch_id)
        positions_table.upsert(stock_positions(store_stock.read_skus(batch_df)))

    return start_foreach_batch(
        recounts, out, "stock_positions", process_batch, trigger_interval
    )
