import csv
import io
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfcast.functions import text
from shelfcast.functions.calendar import (
    NO_WEEKS,
    WeekSpan,
    seasonal_wave,
    week_spine,
    week_start,
)
from shelfcast.functions.labels import format_count, format_millions
from tests.comparing import assert_rows_equal
from tests.making import make_df

JANUARY = WeekSpan(date(2025, 1, 6), date(2025, 1, 27))


def assert_expression_results(spark, data_type, expression, cases):
    """Assert that the expression over column ``x`` maps each key of ``cases`` to its value."""
    assert_rows_equal(
        make_df(spark, f"x {data_type}", [(x,) for x in cases]).select("x", expression),
        cases.items(),
    )


def test_week_start_truncates_to_monday(spark):
    cases = {
        datetime(2025, 1, 6): date(2025, 1, 6),
        datetime(2025, 1, 12, 23, 59, 59): date(2025, 1, 6),
        datetime(2021, 1, 1): date(2020, 12, 28),
        None: None,
    }
    assert_expression_results(spark, "timestamp_ntz", week_start("x"), cases)


def test_week_span_includes_entire_last_week(spark):
    cases = {
        datetime(2025, 1, 5, 23, 59): False,
        datetime(2025, 1, 6): True,
        datetime(2025, 2, 2, 23, 59): True,
        datetime(2025, 2, 3): False,
    }
    assert_expression_results(spark, "timestamp_ntz", JANUARY.holds("x"), cases)


def test_week_span_arithmetic():
    assert len(JANUARY) == 4
    assert (
        JANUARY.tail(2)
        == JANUARY.since(date(2025, 1, 20))
        == WeekSpan(date(2025, 1, 20), date(2025, 1, 27))
    )
    assert JANUARY.tail(52) == JANUARY.through(date(2025, 6, 2)) == JANUARY
    assert JANUARY.following(4) == JANUARY.shift(4)
    assert not JANUARY & JANUARY.following(8)
    assert not NO_WEEKS and not NO_WEEKS.following(8) and not NO_WEEKS.tail(13)


def test_week_span_rejects_non_monday_bounds():
    with pytest.raises(ValueError, match="2025-01-07"):
        WeekSpan(date(2025, 1, 7), date(2025, 1, 13))


def test_week_spine(spark):
    assert_rows_equal(
        spark.range(1).select(week_spine(JANUARY)),
        [(date(2025, 1, day),) for day in (6, 13, 20, 27)],
    )
    assert_rows_equal(spark.range(1).select(week_spine(NO_WEEKS)), [])


def test_seasonal_wave_wraps_at_week_53_and_is_exact_at_week_26(spark):
    weeks = [date(2020, 12, 28), date(2025, 12, 29), date(2025, 6, 23)]
    week53, week1, week26 = (
        make_df(spark, "x date", [(week,) for week in weeks])
        .select(*seasonal_wave("x"))
        .collect()
    )
    assert tuple(week53) == pytest.approx(tuple(week1))
    assert tuple(week26) == (0.0, -1.0)


def test_parse_number_accepts_only_ascii_decimals(spark):
    valid_cases = {
        "2": 2.0,
        "2.00": 2.0,
        "+2.": 2.0,
        " .5 ": 0.5,
        "-1.5E+2": -150.0,
        "007": 7.0,
    }
    invalid_inputs = [
        "5d",
        "1f",
        "0x1p3",
        "1,299.00",
        "12 pcs",
        "३",
        "1 2",
        "2\n",
        "\t2",
        ".",
        "e5",
        "1e",
        "NaN",
        "inf",
    ]
    assert_expression_results(
        spark,
        "string",
        text.parse_number(col("x")),
        valid_cases | dict.fromkeys([*invalid_inputs, "", None]),
    )


def test_parse_number_accepts_infinity_when_enabled(spark):
    cases = {"Infinity": math.inf, "-inf": -math.inf, "NaN": None}
    assert_expression_results(
        spark, "string", text.parse_number(col("x"), allow_infinity=True), cases
    )


def test_parse_pos_timestamp_accepts_only_supported_formats(spark):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-01-06 07:08:09": datetime(2025, 1, 6, 7, 8, 9),
        "2025-03-30T02:30:00": datetime(2025, 3, 30, 2, 30),
    }
    out_of_range = [
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
        "2025-01-06 24:00:00",
        "2025-01-06 23:59:60",
    ]
    unsupported_formats = [
        "2025-1-6",
        "06/01/2025",
        " 2025-01-06",
        "2025-01-06\n",
        "2025-01-06 07:08",
        "2025-01-06T07:08:09Z",
    ]
    cases = valid_cases | dict.fromkeys(out_of_range + unsupported_formats)
    assert_expression_results(
        spark, "string", text.parse_pos_timestamp(col("x")), cases
    )


def test_missing_value_tokens_match_exactly(spark):
    cases = {
        "": None,
        "NA": None,
        "#N/A N/A": None,
        "na": "na",
        " NA": " NA",
        "NONE": "NONE",
    }
    assert_expression_results(spark, "string", text.missing_to_null(col("x")), cases)


def test_is_csv_record_validates_quoting_and_field_count(spark):
    valid_lines = [
        "a,b",
        ",",
        '"a,""x""",b',
        '"",""',
        '"a\nb",c',
        '"' + 'x""' * 50_000 + '",b',
    ]
    malformed_lines = [
        "a",
        "a,b,c",
        'a"x,b',
        '"a"x,b',
        ' "a",b',
        '"a,b',
        '""",b',
        "",
        None,
        '"' + "x" * 100_000,
    ]
    cases = dict.fromkeys(valid_lines, True) | dict.fromkeys(malformed_lines, False)
    assert_expression_results(spark, "string", text.is_csv_record(col("x"), 2), cases)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a," \n\\🌿', max_size=6), min_size=2, max_size=4),
        min_size=5,
        max_size=30,
    )
)
def test_split_csv_record_round_trips_csv_writer_output(spark, records):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    fields = text.split_csv_record(col("x"))
    assert_expression_results(
        spark, "string", fields, {to_csv_line(record): record for record in records}
    )


def test_label_formatting(spark):
    assert_expression_results(
        spark, "long", format_count("x"), {0: "0", 12_345: "12,345"}
    )
    assert_expression_results(
        spark,
        "double",
        format_millions("x", "INR"),
        {0.0: "INR 0.0M", 1_204_560_000.0: "INR 1204.6M"},
    )
