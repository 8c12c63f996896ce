"""Incrementally update stored sales, weekly demand and features as new, late and redelivered sales arrive.

Every step is idempotent, so a partially applied load can safely be retried.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    exists,
    isnotnull,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from shelfcast import schemas
from shelfcast.functions.calendar import weeks_between
from shelfcast.operators.cleaning import (
    to_demand_lines,
    select_sale_fields,
    filter_valid_sales,
    with_week_start,
)
from shelfcast.operators.demand import clean_and_roll_up, get_week_span, weekly_demand
from shelfcast.operators.features import HISTORY_WEEKS, demand_features
from shelfcast.operators.feed import (
    malformed_lines,
    parse_feed,
    union_and_deduplicate_sales,
    get_new_sales,
)
from shelfcast.operators.panel import dense_panel
from shelfcast.operators.relational import collect_distinct_values, narrow_to
from shelfcast.session import cached, many_small_groups, small_scan_tasks
from shelfcast.sources.results import ResultFolder
from shelfcast.sources.storage import (
    COMPACT_PARQUET_OPTIONS,
    materialize,
    new_workspace_path,
)
from shelfcast.sources.tables import (
    KeyedTable,
    PartitionedTable,
    partition_by_quarter,
    partition_by_week,
)


@dataclass(frozen=True)
class _HistorySlice:
    """A subset of historical ``sales``, with an ``old_enough`` predicate for sales in or before the history's last week."""

    sales: DataFrame
    old_enough: Column


class SalesLedger:
    """Cleaned sales lines, stored exactly once even if they are redelivered or arrive late.

    Incoming sales are deduplicated against the table itself and the raw ``history``. Both are partitioned
    by week, the history as a copy created on first use, so a load reads only the affected partitions.
    Loads applied inside an ``expecting`` block do not need the copy.
    """

    def __init__(self, out: ResultFolder, history: DataFrame | None = None):
        schema = schemas.schema(schemas.CLEAN_SALES, discount_given=schemas.BOOLEAN)
        self._table = PartitionedTable(
            out.spark, out.path("clean_sales"), schema, partition_by_week("date")
        )
        self._history_by_week = PartitionedTable(
            out.spark,
            out.path("sales_history"),
            schemas.SALE,
            partition_by_week("date"),
        )
        self._history = history
        self._out = out
        self._excerpt: _HistorySlice | None = None

    def read(self) -> DataFrame:
        """Read all stored sales lines."""
        return self._table.read().select(*schemas.CLEAN_SALES.names)

    def read_near(self, sales: DataFrame) -> DataFrame:
        """Read the stored sales lines for the weeks present in ``sales``."""
        return self._table.read_near(sales).select(*schemas.CLEAN_SALES.names)

    def add(self, sales: DataFrame) -> None:
        """Deduplicate valid raw sales against existing records and append the new ones."""
        with cached(self.seen_like(sales, schemas.SALE_FIELDS)) as existing_sales:
            self.append(get_new_sales(sales, existing_sales))

    def append(self, new_sales: DataFrame) -> None:
        """Append sales that are already valid, distinct, new and clustered so that each task covers few weeks."""
        lines = to_demand_lines(
            with_week_start(new_sales).withColumn(
                "discount_given", isnotnull("discount_pct")
            )
        )
        self._table.append_clustered(lines)

    @contextmanager
    def expecting(self, sales: DataFrame) -> Iterator[None]:
        """Temporarily restrict history lookups to the weeks and SKUs in ``sales``.

        All loads inside the block must come from ``sales``. Extracting the slice takes a single scan,
        which is much cheaper than partitioning the full history by week.
        """
        if self._history is not None and not self._history_by_week.is_started():
            last_week = (
                self._history.agg(F.max("date").alias("date"))
                .select(partition_by_week("date"))
                .first()[0]
            )
            is_late = partition_by_week("date") <= lit(last_week)
            history = with_week_start(filter_valid_sales(self._history))
            late_sales = with_week_start(sales.filter(is_late))
            with small_scan_tasks(self._out.spark):
                matching_history = narrow_to(
                    history, late_sales, schemas.SKU_WEEK_KEYS
                ).select(*schemas.SALE_FIELDS)
                self._excerpt = _HistorySlice(
                    self._out.scratch(
                        "history_excerpt", matching_history, **COMPACT_PARQUET_OPTIONS
                    ),
                    is_late,
                )
        try:
            yield
        finally:
            self._excerpt = None

    def seen_like(self, sales: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return existing sales that match ``sales`` on ``join_keys``, skipping the lookup for new weeks."""
        existing_sales = self.seen_in_weeks_of(sales)
        in_history = (
            self._excerpt.old_enough
            if self._excerpt
            else self._history_by_week.in_stored_partition()
        )
        in_existing_week = self._table.in_stored_partition() | in_history
        return narrow_to(
            existing_sales,
            with_week_start(select_sale_fields(sales)).filter(in_existing_week),
            join_keys,
        )

    def seen_in_weeks_of(self, sales: DataFrame) -> DataFrame:
        """Return the week and original sale fields of existing sales in the weeks present in ``sales``.

        Duplicates of a sale always fall in the same week, so other partitions can be pruned.
        """
        weeks = self._table.partitions_of(sales)
        original_discount = when(col("discount_given"), col("discount_pct"))
        existing_sales = select_sale_fields(
            self._table.read(weeks).withColumn("discount_pct", original_discount)
        )
        if self._excerpt:
            existing_sales = existing_sales.unionByName(
                self._excerpt.sales.filter(partition_by_week("date").isin(weeks))
            )
        elif self._history is not None:
            if not self._history_by_week.is_started():
                self._history_by_week.copy_from(filter_valid_sales(self._history))
            existing_sales = existing_sales.unionByName(
                self._history_by_week.read(weeks)
            )
        return with_week_start(existing_sales)


def _compute_changes(pooled: DataFrame) -> DataFrame:
    """Return each new ``sale`` and the ``demand`` of each affected SKU-week, unioned so they share a shuffle."""
    weekly_df = weekly_demand(
        to_demand_lines(pooled), new_lines=col("is_new").cast("int")
    )
    updated_demand = weekly_df.filter("new_lines > 0").select(
        "week_start", struct(*schemas.WEEKLY_DEMAND.names).alias("demand")
    )
    new_sales = pooled.filter("is_new").select(
        "week_start", struct(*schemas.SALE_FIELDS).alias("sale")
    )
    return updated_demand.unionByName(new_sales, allowMissingColumns=True)


class WeeklyDemandStore:
    """Incrementally maintained weekly demand, equal to a full aggregation of the raw ``history`` and all applied loads."""

    def __init__(self, out: ResultFolder, history: DataFrame | None = None):
        self._out = out
        self._history = history
        self._seen_path = new_workspace_path(out.spark)
        self._ledger = SalesLedger(out.subfolder("weekly_demand_lines"), history)
        self._table = KeyedTable(
            out.spark,
            out.path("weekly_demand"),
            schemas.WEEKLY_DEMAND,
            schemas.SKU_WEEK_KEYS,
            partition_by_quarter("week_start"),
        )

    def read(self) -> DataFrame:
        """Read the current weekly demand."""
        return self._table.read()

    def start(self, weekly_df: DataFrame | None = None) -> None:
        """Initialize the table once with the history's weekly demand, aggregating it if ``weekly_df`` is not given."""
        if self._history is not None and not self._table.is_started():
            with small_scan_tasks(self._out.spark):
                self._table.replace(
                    clean_and_roll_up(self._history) if weekly_df is None else weekly_df
                )

    def apply(self, sales: DataFrame) -> None:
        """Ingest one load of raw sales.

        Means and distinct counts cannot be updated from stored totals, so each SKU-week with a new
        line is re-aggregated from all its lines. New lines are appended to the ledger last, so a retry
        still treats them as new if the upsert did not complete.
        """
        self.start()
        with small_scan_tasks(self._out.spark), many_small_groups(self._out.spark):
            # Materialize instead of caching, because Spark does not reuse a shuffle that reads from a cache.
            existing_sales = materialize(
                self._ledger.seen_like(sales, schemas.SKU_WEEK_KEYS),
                self._seen_path,
                **COMPACT_PARQUET_OPTIONS,
            )
            changes = self._out.scratch(
                "load_changes",
                union_and_deduplicate_sales(sales, existing_sales, _compute_changes),
                **COMPACT_PARQUET_OPTIONS,
            )
        self._table.upsert(
            changes.filter(isnotnull("demand.week_start")).select("demand.*")
        )
        self._ledger.append(changes.filter(isnotnull("sale.date")).select("sale.*"))

    def apply_feed(
        self, feed: DataFrame, rejects_to: ResultFolder | None = None
    ) -> None:
        """Ingest the POS feed as one load per delivery month, oldest first, and quarantine malformed lines."""
        rejects_to = rejects_to or self._out
        feed = feed.withColumn("load", trunc(to_date("delivered_at"), "month"))
        sales = self._out.scratch(
            "feed_sales", filter_valid_sales(parse_feed(feed), "load")
        )
        with self._ledger.expecting(sales):
            for month in collect_distinct_values(feed, col("load")):
                in_load = col("load") == month
                malformed_df = malformed_lines(feed.filter(in_load).drop("load"))
                rejects_to.quarantine(f"feed_loads/load={month:%Y-%m}", malformed_df)
                self.apply(sales.filter(in_load))


class FeatureStore:
    """The demand model's training feature table for a single catalog, which must include category codes."""

    def __init__(self, out: ResultFolder, catalog: DataFrame):
        self._catalog = catalog
        self._table = KeyedTable(
            out.spark,
            out.path("demand_features"),
            schemas.DEMAND_FEATURES,
            schemas.SKU_WEEK_KEYS,
            partition_by_quarter("week_start"),
        )

    def read(self) -> DataFrame:
        """Read the current features."""
        return self._table.read()

    def rebuild(self, weekly_df: DataFrame) -> None:
        """Recompute all features. Required on the initial load and whenever the catalog changes."""
        self._table.replace(demand_features(dense_panel(weekly_df, self._catalog)))

    def refresh(self, weekly_df: DataFrame, changed: DataFrame) -> None:
        """Incrementally update features from ``weekly_df``, given the ``changed`` SKU-weeks.

        New weeks are added for every SKU, and each change recomputes its own week and the following year.
        Demand is read only as far back as the lookback window of those rows.
        """
        stored_weeks = get_week_span(self.read())
        changed_weeks = get_week_span(changed)
        if not (stored_weeks and self._table.is_started()):
            self.rebuild(weekly_df)
            return
        earliest_week = (
            min(changed_weeks.first, stored_weeks.last)
            if changed_weeks
            else stored_weeks.last
        )
        required_weeks = get_week_span(weekly_df).since(
            earliest_week - timedelta(weeks=HISTORY_WEEKS)
        )
        # The collected set is bounded: a SKU has at most one change per calendar week.
        changes_by_sku = changed.groupBy("sku_id").agg(
            collect_set("week_start").alias("changes")
        )
        has_change_in_lookback = exists(
            "changes",
            lambda week: weeks_between(week, "week_start").between(0, HISTORY_WEEKS),
        )
        self._table.upsert(
            demand_features(dense_panel(weekly_df, self._catalog, required_weeks))
            .join(changes_by_sku, "sku_id", "left")
            .filter(~stored_weeks.holds() | has_change_in_lookback)
        )
