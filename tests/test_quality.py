import math
from datetime import datetime

from shelfcast import plans, schemas
from shelfcast.operators import catalog, feed
from tests.comparing import assert_rows_equal
from tests.making import (
    make_feed_rows,
    make_df,
    make_sale,
    make_sales_df,
    till_line,
    write_inputs,
)

SKU_MASTER_ROWS = [
    ("A", "Tea", "b", 1.0, math.nan),
    ("A", "Tea", "b", 1.0, None),
    ("B", "Jam", "Z", 1.0, 1.0),
    ("C", "Oil", None, 1.0, 1.0),
    ("D", "Rice", "a", 1.0, 1.0),
    ("D", None, "a", 2.0, 1.0),
    (None, "Salt", "a", 1.0, 1.0),
]


def test_catalog_quarantines_conflicts_and_encodes_categories_of_valid_rows(
    spark, tmp_path, out
):
    encoded_df = plans.sku_catalog(
        spark, write_inputs(tmp_path, sku_master=SKU_MASTER_ROWS), out.root
    )
    assert_rows_equal(
        encoded_df.select("sku_id", "category_code"), [("A", 1), ("B", 0), ("C", -1)]
    )
    quarantined_df = spark.read.parquet(out.path("quarantine", "sku_master")).select(
        "sku_id", "reason"
    )
    assert_rows_equal(
        quarantined_df,
        [("D", "conflicting_rows"), ("D", "conflicting_rows"), (None, "no_sku_id")],
    )


def test_saved_category_codes_are_stable_when_new_categories_appear(spark):
    codes_df = make_df(spark, "category string, category_code int", [("b", 0)])
    encoded_df = catalog.with_category_codes(
        catalog.sku_catalog(make_df(spark, schemas.SKU_MASTER, SKU_MASTER_ROWS)),
        codes_df,
    )
    assert_rows_equal(
        encoded_df.select("sku_id", "category_code"), [("A", 0), ("B", -1), ("C", -1)]
    )


def test_row_is_counted_and_quarantined_once_per_foreign_key_violation(
    spark, tmp_path, out
):
    data_dir = write_inputs(
        tmp_path,
        sku_master=[{"sku_id": "A"}],
        store_master=[{"store_id": "s1"}],
        inventory_snapshot=[
            ("s1", "A", 5, 2, 1),
            ("s1", "A", 5, 2, 1),
            ("s9", "A", None, 2, 1),
            ("s9", "Z", 1, 1, 1),
        ],
    )
    report_df = plans.data_quality_report(spark, data_dir).filter(
        "dataset LIKE 'inventory%'"
    )
    assert_rows_equal(
        report_df,
        [("inventory_snapshot", 4, 5, 1, 1), ("inventory_fk_check", 4, 0, 0, 3)],
    )

    violations_df = plans.foreign_key_violations(spark, data_dir, out.root)
    assert_rows_equal(
        violations_df, [("inventory_sku", "Z", 1), ("inventory_store", "s9", 2)]
    )
    quarantined_df = spark.read.parquet(
        out.path("quarantine", "inventory_sku"),
        out.path("quarantine", "inventory_store"),
    )
    assert_rows_equal(
        quarantined_df.select("check_name", "sku_id"),
        [("inventory_sku", "Z"), ("inventory_store", "A"), ("inventory_store", "Z")],
    )


def test_invalid_feed_values_become_null_and_malformed_lines_are_quarantined(
    spark, tmp_path, out
):
    # Synthetic POS lines, deliberately corrupted.
    lines = [
        feed.HEADER,
        '2026-01-05T10:00:00,"r1, till ""B""", s1 ,"NA",,+2.0,"1,299.00",5d,1e1,n/a',
        None,
        "a,b",
    ]
    parsed_df = plans.parse_sales_feed(
        spark, write_inputs(tmp_path, sales_feed=make_feed_rows(lines)), out.root
    )
    expected = (
        2,
        datetime(2026, 1, 5, 10),
        'r1, till "B"',
        " s1 ",
        None,
        None,
        2.0,
        None,
        None,
        10.0,
        None,
    )
    assert_rows_equal(parsed_df.drop("file_name"), [expected])
    quarantined_df = spark.read.parquet(out.path("quarantine", "sales_feed")).select(
        "line_id", "file_name", "raw_line"
    )
    assert_rows_equal(
        quarantined_df,
        [(3, "tills_2026-01-10.csv", None), (4, "tills_2026-01-10.csv", "a,b")],
    )


def test_reconcile_feed_counts_only_first_occurrence_as_new(spark):
    existing_sale = make_sale(customer_id=None)
    new_sale = make_sale(sku_id="B", quantity=2)
    first_file = [
        feed.HEADER,
        till_line(existing_sale),
        till_line(new_sale),
        till_line(make_sale(quantity=0)),
        "cut off",
    ]
    second_file = [
        till_line(existing_sale),
        till_line(new_sale | {"quantity": "2.00"}),
        till_line(existing_sale | {"discount_pct": 0}),
    ]
    feed_df = make_df(
        spark,
        schemas.SALES_FEED,
        make_feed_rows(first_file)
        + make_feed_rows(second_file, "2026-01-11", first_id=10),
    )
    assert_rows_equal(
        feed.reconcile_feed(
            feed_df, make_sales_df(spark, [existing_sale, existing_sale])
        ),
        [
            ("tills_2026-01-10.csv", 4, 1, 1, 1, 0, 1, 2.0),
            ("tills_2026-01-11.csv", 3, 0, 0, 1, 1, 1, 1.0),
        ],
    )
