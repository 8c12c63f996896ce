import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfcast import plans, schemas
from shelfcast.operators import cleaning, demand
from shelfcast.operators.audit import audit_cleaning
from shelfcast.plans.sql import prepend_dependency_ctes
from shelfcast.sources.inputs import read_input
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.making import make_df, make_sale, make_sales_df

# Synthetic receipt lines: a duplicate pair with different number formatting, three more valid lines, and one line per invalid case.
RECEIPTS_CSV = """\
date,receipt_id,store_id,sku_id,customer_id,quantity,unit_price,total_value,discount_pct,promo_id
2025-01-06,r1,s1,A,c1,2,10,20,,
2025-01-06,r1,s1,A,c1,2.0,10,20,,
2025-01-08,r2,s2,A,c1,1,12,9,25,p1
2025-01-12,r3,s3,A,,3,bad,0,50,p2
2025-01-13,r4,s1,A,c2,4,10,40,0,NA
2025-01-13,r5,s1,B,c2,0,10,0,0,
2025-01-13,r6,s1,B,c2,-1,10,10,0,
2025-01-13,r7,s1,B,c2,1,10,-10,0,
2025-01-13,r8,s1,B,c2,NaN,10,10,0,
2025-01-13,r9,s1,B,c2,1,10,bad,0,
,r10,s1,B,c2,1,10,10,0,
2025-01-13,r11,s1,,c2,1,10,10,0,
"""
SECOND_WEEK = (date(2025, 1, 13), "A", 4, 40, 10, 0, 0, 1, 1, 1)


@pytest.fixture
def receipts(spark, tmp_path):
    (tmp_path / "sales_transactions.csv").write_text(RECEIPTS_CSV)
    return read_input(spark, str(tmp_path), "sales_transactions")


def test_weekly_demand_matches_hand_computed_values(receipts):
    expected = [(date(2025, 1, 6), "A", 6, 29, 11, 25, 2 / 3, 3, 1, 3), SECOND_WEEK]
    assert_rows_equal(demand.weekly_demand(cleaning.clean_sales(receipts)), expected)
    assert_rows_equal(demand.clean_and_roll_up(receipts), expected)


def test_merging_rollups_averages_means_and_takes_max_store_count(receipts):
    in_first_batch = col("receipt_id") == "r3"
    merged = demand.merge_weekly_rollups(
        [
            demand.clean_and_roll_up(receipts.filter(batch_filter))
            for batch_filter in (in_first_batch, ~in_first_batch)
        ]
    )
    assert_rows_equal(
        merged, [(date(2025, 1, 6), "A", 6, 29, 11, 31.25, 0.75, 3, 1, 2), SECOND_WEEK]
    )


def test_dropped_rows_get_first_matching_outcome(receipts):
    expected_outcomes = {
        "r1": "repeat",
        "r5": "quantity_not_positive",
        "r6": "quantity_not_positive",
        "r7": "negative_value",
        "r8": "no_quantity",
        "r9": "no_value",
        "r10": "no_date",
        "r11": "no_sku",
    }
    assert_rows_equal(
        audit_cleaning(receipts).dropped.select("receipt_id", "outcome"),
        expected_outcomes.items(),
    )


def test_deduplication_distinguishes_missing_and_zero_discounts(spark):
    sales = make_sales_df(
        spark,
        [make_sale(discount_pct=discount) for discount in (None, math.nan, 0.0, -0.0)],
    )
    assert_rows_equal(
        cleaning.clean_sales(sales).select("discount_pct"), [(0.0,), (0.0,)]
    )


def test_coerce_numeric_casts_strings_and_nulls_invalid_values(spark):
    df = make_df(
        spark, "amount string, label string", [("2.50", "2.50"), ("two", "two")]
    )
    assert_rows_equal(
        cleaning.coerce_numeric(df, ["amount"]), [(2.5, "2.50"), (None, "two")]
    )


def test_deduplication_keeps_earliest_loaded_row_regardless_of_partitioning(
    spark, awkward_dir
):
    sales = read_input(spark, awkward_dir, "sales_transactions").repartition(7)
    expected_sql = prepend_dependency_ctes(
        "SELECT * FROM sales_outcomes WHERE outcome <> 'kept'"
    )
    assert_matches_sql(audit_cleaning(sales).dropped, expected_sql, awkward_dir)


def test_quarantined_row_counts_match_audit(spark, awkward_dir, out):
    audit = plans.sales_cleaning_audit(spark, awkward_dir, out.root)
    quarantined = spark.read.parquet(out.path("quarantine", "sales_transactions"))
    assert_rows_equal(
        quarantined.groupBy("outcome").count(),
        audit.filter("outcome <> 'kept'").select("outcome", "row_count"),
    )


def test_rollup_is_exact_with_skewed_key_and_many_duplicates(spark):
    hot_key_sales = [
        make_sale(
            sku_id="hot",
            receipt_id=f"r{n}",
            customer_id=f"c{n % 40}",
            store_id=f"s{n % 3}",
        )
        for n in range(900)
    ]
    duplicates = [make_sale(sku_id="copied")] * 900
    long_tail_sales = [make_sale(sku_id=f"S{n}") for n in range(900)]
    weekly = demand.clean_and_roll_up(
        make_sales_df(spark, hot_key_sales + duplicates + long_tail_sales).repartition(
            4
        )
    )
    expected = [
        ("hot", 900, 900, 40, 3),
        *((row["sku_id"], 1, 1, 1, 1) for row in [duplicates[0], *long_tail_sales]),
    ]
    assert_rows_equal(
        weekly.select("sku_id", "units_sold", "transactions", "customers", "stores"),
        expected,
    )


def test_filter_recent_weeks_keeps_13_weeks_including_latest(spark):
    weeks = [date(2025, 9, 29), date(2025, 10, 6), date(2025, 12, 29)]
    weekly = make_df(spark, schemas.WEEKLY_UNITS, [(week, "A", 1, 1) for week in weeks])
    assert_rows_equal(
        demand.filter_recent_weeks(weekly).select("week_start"),
        [(week,) for week in weeks[1:]],
    )


@settings(max_examples=6, deadline=None, database=None)
@given(
    lines=st.lists(
        st.tuples(
            st.integers(0, 20),
            st.sampled_from("AB"),
            st.sampled_from([-1, 0, 0.25, 3]),
            st.sampled_from(["c", "d", None]),
        ),
        min_size=10,
    ),
    partitions=st.integers(1, 5),
)
def test_weekly_demand_matches_python_reference_regardless_of_partitioning(
    spark, lines, partitions
):
    monday = datetime(2025, 1, 6)
    valid_sales_by_key = defaultdict(list)
    for day_offset, sku_id, quantity, customer_id in set(lines):
        if quantity > 0:
            valid_sales_by_key[
                monday.date() + timedelta(weeks=day_offset // 7), sku_id
            ].append((quantity, customer_id))
    expected = [
        (*key, sum(q for q, _ in group), len({c for _, c in group if c}))
        for key, group in valid_sales_by_key.items()
    ]

    sales = [
        make_sale(
            str(monday + timedelta(day_offset)),
            sku_id,
            quantity,
            customer_id=customer_id,
        )
        for day_offset, sku_id, quantity, customer_id in lines
    ]
    weekly = demand.clean_and_roll_up(
        make_sales_df(spark, sales).repartition(partitions)
    )
    assert_rows_equal(
        weekly.select("week_start", "sku_id", "units_sold", "customers"), expected
    )
