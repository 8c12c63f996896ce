"""Tests for reading CSV exports and auditing their record counts. All data, valid or malformed, is synthetic."""

import csv
import io
import random
from datetime import date
from pathlib import Path

import pytest

from shelfcast import schemas
from shelfcast.errors import InvalidInputError
from shelfcast.jobs.planning import run_ingest
from shelfcast.operators.feed import HEADER
from shelfcast.sources import csv_records
from shelfcast.sources.inputs import DIMENSIONS, INPUT_TABLES, read_export, read_input
from tests.comparing import assert_rows_equal

THREE_STRING_SCHEMA = schemas.schema(a=schemas.TEXT, b=schemas.TEXT, c=schemas.TEXT)
DAY_FIRST = "dd/MM/yyyy HH:mm:ss"
MONTH_FIRST = "MM/dd/yyyy HH:mm:ss"


@pytest.fixture(scope="module")
def tiny_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "997")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def write_text_file(path, text):
    path.write_bytes(text.encode())
    return str(path)


def make_sale_line(
    sale_date="2025-01-06", receipt_id="r1", customer_id="c1", quantity="2", promo_id=""
):
    return f"{sale_date},{receipt_id},s1,A,{customer_id},{quantity},5,10,0,{promo_id}"


@pytest.mark.parametrize(
    "line_ends", [["\n"], ["\r\n"], ["\n", "\r\n"]], ids=["LF", "CRLF", "mixed"]
)
def test_valid_csv_round_trips_regardless_of_split_boundaries(
    tiny_splits, tmp_path, monkeypatch, line_ends
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 20)
    monkeypatch.setattr(csv_records, "_TILE_LINES", 50)
    rng = random.Random(len(line_ends[-1]))
    buffer = io.StringIO()

    def random_field():
        return "".join(
            rng.choices(
                ["x", " ", '"', "\n", "\r\n", "\\", "é", ","],
                [3] * 7 + [1],
                k=rng.randint(0, 4),
            )
        )

    rows = [(random_field(), random_field(), random_field()) for _ in range(400)] + [
        ("1", "quotes\nx,y,z\na record", "2")
    ]
    for row in [THREE_STRING_SCHEMA.names, *rows]:
        csv.writer(buffer, lineterminator=rng.choice(line_ends)).writerow(row)
    export = read_export(
        tiny_splits,
        write_text_file(tmp_path / "any.csv", buffer.getvalue()),
        THREE_STRING_SCHEMA,
    )
    assert_rows_equal(
        export.rows, [tuple(value or None for value in row) for row in rows]
    )
    assert_rows_equal(export.broken_lines(), [])


def test_multiline_csv_is_parsed_once_by_multiple_tasks(tiny_splits, tmp_path):
    path = write_text_file(
        tmp_path / "store_master.csv",
        'store_id,store_name\ns1,"One\ntwo"\n' + "s2,plain\n" * 1000,
    )
    stores = read_input(tiny_splits, str(tmp_path), "store_master")
    Path(path).write_text("no longer needed")
    assert len(stores.inputFiles()) >= 9
    assert_rows_equal(
        stores.groupBy("store_name").count(), [("One\ntwo", 1), ("plain", 1000)]
    )


def test_header_mismatch_error_includes_file_name(spark, tmp_path):
    write_text_file(tmp_path / "first.csv", "a,b,c\n1,2,3\n4,5,6\n")
    write_text_file(tmp_path / "second.csv", "c,b,a\n1,2,3\n")
    with pytest.raises(
        InvalidInputError, match=r"second\.csv does not start with the header"
    ):
        read_export(spark, str(tmp_path), THREE_STRING_SCHEMA)


def test_ingest_requires_matching_date_format_and_records_dropped_rows(
    spark, tmp_path, out
):
    for name in DIMENSIONS:
        write_text_file(
            tmp_path / f"{name}.csv", ",".join(INPUT_TABLES[name].schema.names)
        )
    lines = [
        make_sale_line("01/06/2025"),
        make_sale_line("31/02/2025"),
        make_sale_line("02/06/2025", quantity="-1"),
        '"cut off',
    ]
    write_text_file(tmp_path / "sales_transactions.csv", "\r\n".join([HEADER, *lines]))
    with pytest.raises(
        InvalidInputError, match=r"No record of .*sales_transactions\.csv has a date"
    ):
        run_ingest(str(tmp_path), out)
    assert not Path(out.root).exists()

    run_ingest(str(tmp_path), out, "dd/MM/yyyy")
    assert_rows_equal(
        out.read("weekly_sku_demand_clean").select("week_start", "promo_txn_share"),
        [(date(2025, 5, 26), 0)],
    )
    expected_counts = [
        ("usable", 1),
        ("no_date", 1),
        ("quantity_not_positive", 1),
        ("malformed", 1),
    ]
    assert_rows_equal(
        out.subfolder("audit").read("sales_record_counts"), expected_counts
    )
    assert_rows_equal(
        spark.read.parquet(out.path("quarantine", "broken_sales_lines")).select("line"),
        [('"cut off',)],
    )
