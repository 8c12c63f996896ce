import csv
import subprocess
import sys
from datetime import date, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfcast import schemas
from shelfcast.errors import MissingInputError, ShelfcastError
from shelfcast.sources import inputs, storage, tables
from shelfcast.sources.results import ResultFolder, write_result_table
from shelfcast.sources.tables import (
    KeyedTable,
    PartitionedTable,
    partition_by_day,
    partition_by_quarter,
    partition_by_week,
)
from tests.comparing import assert_rows_equal
from tests.making import make_df
from tests.watching import Interrupted, get_file_mtimes, stop_at

# Synthetic edge-case strings for CSV readers and writers.
NULL_LIKE_VALUES = [None, "", " ", " padded ", "NA", "null"]
EDGE_CASE_TEXTS = [
    *NULL_LIKE_VALUES,
    "a,b",
    '"',
    'say "hi"',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#1",
    "🌿",
]

WINTER = date(2025, 1, 6)
SUMMER = date(2025, 7, 7)


def test_error_lists_all_missing_inputs(spark, tmp_path):
    (tmp_path / "sku_master.csv").write_text("sku_id\n")
    with pytest.raises(MissingInputError) as exc_info:
        inputs.require_inputs(spark, str(tmp_path), inputs.PLANNING_INPUTS)
    missing_inputs = str(exc_info.value).rpartition(": ")[2].split(", ")
    assert set(missing_inputs) == set(inputs.PLANNING_INPUTS) - {"sku_master"}


def test_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "sku_master.csv").write_text("sku_id,sku_name,category\n")
    with pytest.raises(MissingInputError, match="unit_price, cost_price"):
        inputs.read_input(spark, str(tmp_path), "sku_master")


def test_csv_columns_resolve_by_name_and_extra_columns_are_preserved(spark, tmp_path):
    (tmp_path / "sku_master.csv").write_bytes(
        b"\xef\xbb\xbfcost_price,brand.name,sku_id,category,sku_name,unit_price\r\n"
        b'5d,Acme,007 ,NA,"Tea, ""green""\nlarge",2.50\r\n'
        b'NaN,,a,"",back\\,1e1\r\n'
    )
    master_df = inputs.read_input(spark, str(tmp_path), "sku_master")
    assert master_df.columns == [
        "cost_price",
        "brand.name",
        "sku_id",
        "category",
        "sku_name",
        "unit_price",
    ]
    expected = [
        (None, "Acme", "007 ", None, 'Tea, "green"\nlarge', 2.5),
        (None, None, "a", None, "back\\", 10.0),
    ]
    assert_rows_equal(master_df, expected)


def test_read_projected_preserves_time_of_day_and_nulls_invalid_dates(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        "remark,quantity,date\nx,2,2025-01-06 07:08:09.123456\ny,3,pending\n"
    )
    read_schema = schemas.schema(date=schemas.LOCAL_TIME, quantity=schemas.NUMBER)
    projected_df = inputs.read_projected(
        spark, str(tmp_path / "sales.csv"), read_schema
    )
    assert_rows_equal(
        projected_df, [(datetime(2025, 1, 6, 7, 8, 9, 123456), 2.0), (None, 3.0)]
    )


def test_csv_export_preserves_microseconds(spark, tmp_path):
    requests_df = make_df(
        spark,
        schemas.SCORE_REQUESTS,
        [(2**60 + 1, datetime(2026, 1, 1, 1, 2, 3, 456789), "A ")],
    )
    write_result_table(requests_df, str(tmp_path / "score_requests.csv"))
    assert_rows_equal(
        inputs.read_input(spark, str(tmp_path), "score_requests"), requests_df
    )


def test_parquet_columns_are_cast_to_declared_types(spark, tmp_path):
    file_schema = "store_id int, sku_id string, stock_on_hand long, reorder_point float, safety_stock string"
    make_df(spark, file_schema, [(7, "A", 5, 2.5, "1")]).write.parquet(
        str(tmp_path / "inventory_snapshot.parquet")
    )
    snapshot_df = inputs.read_input(spark, str(tmp_path), "inventory_snapshot")
    assert snapshot_df.schema == schemas.INVENTORY_SNAPSHOT
    assert_rows_equal(snapshot_df, [("7", "A", 5.0, 2.5, 1.0)])


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_stored_results_round_trip_exactly(spark, tmp_path, fmt):
    folder = ResultFolder(spark, str(tmp_path), fmt)
    flags = [(text, text, WINTER, text) for text in EDGE_CASE_TEXTS] + [(None,) * 4]
    forecast = [(WINTER, text, 0.1 + 0.2) for text in EDGE_CASE_TEXTS]
    assert_rows_equal(
        folder.store(
            "anomaly_flags", make_df(spark, schemas.SKU_INVENTORY_FLAGS, flags)
        ),
        flags,
    )
    stored_df = folder.store(
        "forecast_next_8_weeks", make_df(spark, schemas.FORECAST, forecast)
    )
    assert set(map(tuple, stored_df.collect())) == set(forecast)


def test_special_character_sequences_round_trip_through_csv(spark, out):
    special_chars = 'a,"\\ #\0\t\r\n\x1a\x85\u2028\ufeff'
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    products = {(text, text, text, None, None) for text in texts}
    assert (
        set(
            map(
                tuple,
                out.store(
                    "sku_master", make_df(spark, schemas.SKU_MASTER, products)
                ).collect(),
            )
        )
        == products
    )
    flags = {(text, None, None, text) for text in texts}
    stored_df = out.store(
        "anomaly_flags", make_df(spark, schemas.SKU_INVENTORY_FLAGS, flags)
    )
    assert set(map(tuple, stored_df.collect())) == flags


def test_sorted_table_files_have_headers_and_preserve_sort_order(spark, out):
    totals = [(f"S{number:03}", 1.0, float(number % 7)) for number in range(200)]
    out.write(
        "eda_top_20_skus", make_df(spark, schemas.SKU_TOTALS, totals).repartition(4)
    )
    files = sorted(Path(out.path("eda_top_20_skus")).glob("*.csv"))
    written_sku_ids = [
        row["sku_id"]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert written_sku_ids == [
        sku_id for sku_id, _, _ in sorted(totals, key=lambda row: (-row[2], row[0]))
    ]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_stored_result_columns_resolve_by_name(spark, tmp_path, fmt):
    folder = ResultFolder(spark, str(tmp_path), fmt)
    reordered_df = make_df(
        spark,
        "sku_id string, note string, prediction long, week_start date",
        [("A", "x", 2, WINTER)],
    )
    write_result_table(reordered_df, folder.path("forecast_next_8_weeks"), fmt=fmt)
    assert_rows_equal(folder.read("forecast_next_8_weeks"), [(WINTER, "A", 2.0)])
    write_result_table(
        reordered_df.drop("prediction"), folder.path("forecast_next_8_weeks"), fmt=fmt
    )
    with pytest.raises(MissingInputError, match="prediction"):
        folder.read("forecast_next_8_weeks")


def test_reading_incomplete_table_raises(out):
    Path(out.path("sku_risk_scoring")).mkdir(parents=True)
    with pytest.raises(MissingInputError, match="sku_risk_scoring"):
        out.read("sku_risk_scoring")


def test_write_overwrites_partial_table_but_not_unrelated_files(spark, tmp_path):
    (tmp_path / "table" / "_temporary").mkdir(parents=True)
    (tmp_path / "table" / "part-00000.csv").write_text("id\n7\n")
    write_result_table(spark.range(1), str(tmp_path / "table"))
    assert_rows_equal(spark.read.csv(str(tmp_path / "table"), header=True), [("0",)])

    (tmp_path / "notes.txt").write_text("keep me")
    for existing_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ShelfcastError, match="Not replacing"):
            write_result_table(spark.range(1), str(existing_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def fake_session(master, configured_dir):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={storage.CHECKPOINT_SETTING: configured_dir}
        ),
        checkpoint_dirs,
    )


def test_workspace_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = fake_session("yarn", "hdfs:///shared")
    assert storage.new_workspace_path(session).startswith("hdfs:///shared/")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(ShelfcastError, match=storage.CHECKPOINT_SETTING):
        storage.ensure_checkpoint_dir(fake_session("yarn", None)[0])


def test_application_deletes_only_its_own_temp_tables_on_exit(tmp_path):
    (tmp_path / "of_another_run").mkdir()
    script = f"""
from shelfcast.session import build_session
from shelfcast.sources.storage import materialize
rows = build_session("local[1]", {{"spark.checkpoint.dir": "{tmp_path}"}}).range(3)
assert len(materialize(materialize(rows), "{tmp_path}/named").inputFiles()) == 1
"""
    # Capturing the output also waits for the JVM, which inherits the pipes and exits after Python.
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
    )
    assert not list(tmp_path.glob("shelfcast-*"))
    assert (tmp_path / "named" / "_SUCCESS").exists() and (
        tmp_path / "of_another_run"
    ).exists()


def test_partition_values_encode_quarter_week_and_day(spark):
    days_df = make_df(spark, "day date", [(date(2026, 1, 1),), (date(2025, 6, 30),)])
    partitions_df = days_df.select(
        partition_by_quarter("day"), partition_by_week("day"), partition_by_day("day")
    )
    assert_rows_equal(
        partitions_df, [(20261, 20251229, 20260101), (20252, 20250630, 20250630)]
    )


@pytest.fixture
def table(spark, out):
    table = KeyedTable(
        spark,
        out.path("forecast"),
        schemas.FORECAST,
        schemas.SKU_WEEK_KEYS,
        partition_by_quarter("week_start"),
    )
    table.replace(
        make_df(
            spark,
            schemas.FORECAST,
            [(WINTER, "A", 1), (SUMMER, "A", 2), (SUMMER, "B", 3)],
        )
    )
    return table


def test_upsert_keeps_latest_row_per_key_without_rewriting_files(spark, table):
    original_mtimes = get_file_mtimes(table.path)
    table.upsert(make_df(spark, schemas.FORECAST, [(SUMMER, "A", 9), (SUMMER, "C", 5)]))
    table.upsert(make_df(spark, schemas.FORECAST, [(SUMMER, "C", None)]))
    assert_rows_equal(
        table.read(),
        [(WINTER, "A", 1), (SUMMER, "A", 9), (SUMMER, "B", 3), (SUMMER, "C", None)],
    )
    assert_rows_equal(table.read([20251]), [(WINTER, "A", 1)])
    assert original_mtimes.items() <= get_file_mtimes(table.path).items()


def test_uncommitted_load_is_ignored_and_overwritten(spark, table):
    make_df(spark, schemas.FORECAST, [(WINTER, "A", 7)]).write.parquet(
        f"{table.path}/load=1/part=20251"
    )
    assert_rows_equal(
        table.read(), [(WINTER, "A", 1), (SUMMER, "A", 2), (SUMMER, "B", 3)]
    )
    table.upsert(make_df(spark, schemas.FORECAST, [(SUMMER, "A", 9)]))
    assert_rows_equal(
        table.read(), [(WINTER, "A", 1), (SUMMER, "A", 9), (SUMMER, "B", 3)]
    )


def test_table_is_compacted_at_max_loads(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LOADS", 2)
    for units in (8, 9):
        table.upsert(make_df(spark, schemas.FORECAST, [(SUMMER, "A", units)]))
    compacted_df = spark.read.parquet(table.path).drop("part")
    assert_rows_equal(
        compacted_df, [(WINTER, "A", 1, 0), (SUMMER, "A", 9, 0), (SUMMER, "B", 3, 0)]
    )


def test_partition_is_recovered_after_interrupted_compaction(spark, table):
    table.upsert(make_df(spark, schemas.FORECAST, [(SUMMER, "A", 9)]))
    with stop_at(KeyedTable, "_publish"), pytest.raises(Interrupted):
        table.compact()
    make_df(spark, schemas.FORECAST, []).write.mode("overwrite").parquet(
        f"{table.path}/load=0/part=20253"
    )
    assert_rows_equal(
        table.read(), [(WINTER, "A", 1), (SUMMER, "A", 9), (SUMMER, "B", 3)]
    )


def test_append_ignores_temp_files_from_interrupted_append(spark, out):
    table = PartitionedTable(
        spark, out.path("log"), schemas.FORECAST, partition_by_quarter("week_start")
    )
    forecast_df = make_df(spark, schemas.FORECAST, [(WINTER, "A", 1)])
    forecast_df.write.parquet(
        out.path(
            "log", "_temporary", "0", "task_202601010000_0001_m_000000", "part=20251"
        )
    )
    table.append(forecast_df)
    assert_rows_equal(table.read(), forecast_df)
