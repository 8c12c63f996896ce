"""Incrementally update stock levels and risk scores from store recounts."""

from pyspark.sql import DataFrame

from shelfcast import schemas
from shelfcast.jobs.planning import write_risk
from shelfcast.operators.inventory import (
    get_latest_recounts,
    build_opening_stock,
    get_recount_upserts,
    get_rejected_recounts,
)
from shelfcast.operators.risk import get_action_changes, rescore
from shelfcast.sources.results import ResultFolder
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import KeyedTable, partition_by_hash


class StoreStock:
    """The latest stock levels per store and SKU. Duplicate and late-arriving recounts are safe to apply."""

    def __init__(self, out: ResultFolder):
        self._out = out
        self._table = KeyedTable(
            out.spark,
            out.path("store_stock"),
            schemas.STORE_STOCK,
            schemas.STORE_SKU_KEYS,
            partition_by_hash("sku_id"),
        )

    def read(self) -> DataFrame:
        """Return current stock levels, with the source recount and whether each store-SKU pair was in the snapshot."""
        return self._table.read()

    def read_skus(self, skus: DataFrame) -> DataFrame:
        """Return current stock levels for the SKUs in ``skus``."""
        return self._table.read_near(skus).join(
            skus.select("sku_id").distinct(), "sku_id", "left_semi"
        )

    def start(self, snapshot: DataFrame) -> None:
        """Initialize the table from the snapshot, unless it is already initialized."""
        if not self._table.is_started():
            self._table.replace(build_opening_stock(snapshot))

    def apply(
        self,
        recounts: DataFrame,
        load_id: int = 0,
        rejects_to: ResultFolder | None = None,
    ) -> None:
        """Upsert a batch of recounts and quarantine incomplete records under ``load_id``."""
        (rejects_to or self._out).quarantine(
            f"inventory_recounts/load={load_id}", get_rejected_recounts(recounts)
        )
        self._table.upsert(
            get_recount_upserts(
                self._table.read_near(recounts), get_latest_recounts(recounts)
            )
        )


def rescore_stored_risk(out: ResultFolder, stock: DataFrame) -> DataFrame:
    """Update the stored risk tables from new chain-wide ``stock`` and return the change for each SKU."""
    rescored = materialize(rescore(out.read("sku_risk_scoring"), stock))
    write_risk(out, rescored)
    return get_action_changes(rescored)
