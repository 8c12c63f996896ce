"""Streaming tests: each query must match its reference SQL despite out-of-order input and one mid-batch failure."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast import plans, schemas
from shelfcast.jobs.demand_updates import SalesLedger, WeeklyDemandStore
from shelfcast.plans.retail import Retail
from shelfcast.plans.sql import load_statement
from shelfcast.sources.tables import KeyedTable, PartitionedTable
from shelfcast.streaming import monitoring, sales, scoring, stock
from shelfcast.streaming.batches import read_file_stream
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.making import (
    make_arrow_table,
    make_feed_rows,
    make_sale,
    make_sales_df,
    till_line,
)
from tests.watching import corrupt_files, stop_at


@pytest.fixture
def retail(spark, awkward_dir):
    return Retail(spark, awkward_dir)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def deliver(spark, awkward_dir, landing):
    def run_with_restart(table_name, start_query, fail_after):
        source_table = pq.read_table(Path(awkward_dir, f"{table_name}.parquet"))
        shuffled_indices = random.Random(3).sample(
            range(len(source_table)), len(source_table)
        )

        def write_input_files(*parts):
            for part in parts:
                pq.write_table(
                    source_table.take(shuffled_indices[part::3]),
                    landing / f"{part}.parquet",
                )

        def process_pending_files():
            start_query(
                read_file_stream(spark, str(landing), table_name, max_batch_bytes=1)
            ).awaitTermination()

        write_input_files(0)
        process_pending_files()
        write_input_files(1, 2)
        with stop_at(*fail_after, after=True), pytest.raises(
            StreamingQueryException, match="Interrupted"
        ):
            process_pending_files()
        process_pending_files()

    return run_with_restart


def test_clean_sales(deliver, out, awkward_dir):
    deliver(
        "sales_transactions",
        lambda df: sales.start_clean_sales(df, out),
        (SalesLedger, "append"),
    )
    assert_matches_sql(
        SalesLedger(out).read(), load_statement("clean_sales"), awkward_dir
    )


def test_weekly_demand(deliver, out, awkward_dir):
    deliver(
        "sales_transactions",
        lambda df: sales.start_weekly_demand(df, out),
        (KeyedTable, "upsert"),
    )
    assert_matches_sql(
        WeeklyDemandStore(out).read(), load_statement("weekly_demand"), awkward_dir
    )


def test_stock_positions(deliver, retail, out, awkward_dir):
    snapshot_df = retail.table("inventory_snapshot")
    deliver(
        "inventory_recounts",
        lambda df: stock.start_stock_positions(df, snapshot_df, out),
        (KeyedTable, "upsert"),
    )
    assert_matches_sql(
        stock.stock_positions_table(out).read(),
        load_statement("stock_positions"),
        awkward_dir,
    )


def test_reorder_alerts(deliver, retail, out, awkward_dir):
    def start_query(feed_df):
        return monitoring.start_reorder_alerts(
            feed_df, retail.stock, date(2026, 1, 1), out
        )

    deliver("sales_feed", start_query, (KeyedTable, "upsert"))
    assert not Path(out.path("checkpoints", "reorder_alerts", "state")).exists()
    alerts_df = monitoring.reorder_alerts_table(out).read()
    assert not alerts_df.isEmpty()
    assert_matches_sql(alerts_df, load_statement("reorder_alerts"), awkward_dir)


def test_forecast_tracking(deliver, retail, out, awkward_dir):
    def start_query(feed_df):
        return monitoring.start_forecast_tracking(feed_df, retail.naive_forecast, out)

    deliver("sales_feed", start_query, (KeyedTable, "upsert"))
    assert_matches_sql(
        out.read("forecast_tracking"), load_statement("forecast_tracking"), awkward_dir
    )


def test_every_forecast_week_is_tracked_before_any_sale_arrives(
    spark, landing, retail, out
):
    feed_df = read_file_stream(spark, str(landing), "sales_feed")
    monitoring.start_forecast_tracking(
        feed_df, retail.naive_forecast, out
    ).awaitTermination()
    assert_rows_equal(
        out.read("forecast_tracking").select("actual_units", "wape"), [(0.0, None)] * 8
    )


def test_score_requests(spark, deliver, out, awkward_dir):
    plans.sku_scorecards(spark, awkward_dir, out.root)
    deliver(
        "score_requests",
        lambda df: scoring.start_score_requests(df, out),
        (PartitionedTable, "append"),
    )
    assert_matches_sql(
        scoring.score_responses_table(out).read(),
        load_statement("score_answers"),
        awkward_dir,
    )


def test_feed_intake_prunes_unaffected_week_partitions(spark, landing, out):
    history_df = make_sales_df(
        spark, [make_sale("2026-01-06", "old"), make_sale("2026-01-13", "old")]
    )

    def ingest_batch(filename, *records):
        pq.write_table(
            make_arrow_table(
                schemas.SALES_FEED, make_feed_rows(list(map(till_line, records)))
            ),
            landing / filename,
        )
        sales.start_feed_intake(
            read_file_stream(spark, str(landing), "sales_feed"), history_df, out
        ).awaitTermination()

    ingest_batch("1.parquet", make_sale("2026-01-06"), make_sale("2026-01-13"))
    corrupt_files(out.root, "*/part=20260105/*.parquet")
    ingest_batch(
        "2.parquet",
        make_sale("2026-01-13"),
        make_sale("2026-01-13", "old"),
        make_sale("2026-01-14", "new"),
    )
    stored_df = SalesLedger(out).read_near(
        make_sales_df(spark, [make_sale("2026-01-12")])
    )
    assert_rows_equal(stored_df.select("sku_id"), [("A",), ("new",)])


def test_scoring_skips_unaffected_date_partitions_and_json_files(
    spark, landing, out, awkward_dir
):
    def score_batch(filename, *requests):
        rows = [
            (request_id, datetime(2026, 1, day), "A") for request_id, day in requests
        ]
        pq.write_table(
            make_arrow_table(schemas.SCORE_REQUESTS, rows), landing / filename
        )
        scoring.start_score_requests(
            read_file_stream(spark, str(landing), "score_requests"), out
        ).awaitTermination()

    plans.sku_scorecards(spark, awkward_dir, out.root)
    corrupt_files(out.root, "sku_scorecards/*.json")
    score_batch("1.parquet", (1, 5), (2, 6))
    corrupt_files(out.root, "score_answers/part=20260105/*.parquet")
    score_batch("2.parquet", (2, 6), (3, 6))
    assert_rows_equal(
        scoring.score_responses_table(out)
        .read([20260106])
        .select("request_id", "found"),
        [(2, True), (3, True)],
    )
