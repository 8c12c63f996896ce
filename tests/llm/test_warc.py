"""Tests for reading and writing WARC files. All pages and the forged records embedded in them are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from shelfcast.errors import ShelfcastError
from shelfcast.llm import queries
from shelfcast.llm.warc_reader import read_warc, resolve_revisits
from shelfcast.llm.warc_records import Record, Split
from shelfcast.llm.warc_writer import write_warc
from tests.comparing import assert_rows_equal
from tests.llm.making import generate_text, read_table_rows, with_conflicting_columns
from tests.making import make_df

FORGED_RECORD = Record({"WARC-Type": "response", "Page-ID": "666"}, b"forged")


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows).repartition(2)
    )


def expected_record_summary(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def test_sample_pages_round_trip(spark, small_dir):
    rows = read_table_rows(small_dir, "pages", "page_id", "html")
    max_id_by_html = {html: page_id for page_id, html in sorted(rows)}
    expected = [
        expected_record_summary(
            page_id,
            html,
            None if max_id_by_html[html] == page_id else max_id_by_html[html],
        )
        for page_id, html in rows
    ]
    assert_rows_equal(queries.warc_round_trip(spark, small_dir), expected)


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_edge_cases_round_trip_and_duplicate_payloads_refer_to_max_id(
    at_scale, tmp_path, gzip_level
):
    forged_payload = FORGED_RECORD.to_bytes(None).decode() * 3
    long_text = generate_text("long", 5000)
    rows = [
        (1, None, None),
        (2, "http://a/\r\nPage-ID: 9", ""),
        (3, "é", forged_payload),
        (None, "b", long_text),
        (4, "b", long_text),
    ]
    rows += [(5, "c", "twice"), (5, "c", "twice"), (6, "d", "tie"), (6, "e", "tie")]
    rows += [(n, "hot", "🌿\r\n\r\n") for n in range(10, 60)]
    archive_dir = str(tmp_path / "web archives")
    write_warc(
        make_pages_df(at_scale, rows),
        archive_dir,
        gzip_level=gzip_level,
        file_bytes=12_000,
    )

    expected = [
        expected_record_summary(1, None, 2),
        expected_record_summary(2, ""),
        expected_record_summary(3, forged_payload),
        expected_record_summary(None, long_text, 4),
    ]
    expected += [
        expected_record_summary(4, long_text),
        *[expected_record_summary(5, "twice")] * 2,
        expected_record_summary(6, "tie"),
        expected_record_summary(6, "tie", 6),
    ]
    expected += [
        expected_record_summary(n, "🌿\r\n\r\n", None if n == 59 else 59)
        for n in range(10, 60)
    ]
    assert_rows_equal(
        resolve_revisits(read_warc(at_scale, archive_dir, split_bytes=7_000)), expected
    )


def test_archives_are_standard_gzip_and_unlisted_files_are_ignored(spark, tmp_path):
    rows = [
        (1, "a", "small"),
        (2, "b", "small"),
        (3, "c", "not so small"),
        (4, "d", "not so small"),
    ]
    write_warc(make_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=6)
    text = "".join(
        gzip.decompress(path.read_bytes()).decode()
        for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        text.count("WARC/1.1\r\n"),
        text.count("WARC-Type: revisit"),
        text.count("not so small"),
    ) == (4, 1, 1)

    (tmp_path / "part-000000-lost.warc.gz").write_bytes(FORGED_RECORD.to_bytes(1))
    records = read_warc(spark, str(tmp_path)).selectExpr(
        "page_id", "url", "CAST(payload AS STRING)"
    )
    assert_rows_equal(records, [*rows[:2], (3, "c", ""), rows[3]])
    with pytest.raises(ShelfcastError, match="already holds"):
        write_warc(make_pages_df(spark, rows), str(tmp_path))


@pytest.mark.parametrize(
    ("name", "gzip_level"), [("a crawl.warc", None), ("a crawl.warc.gz", 0)]
)
def test_records_embedded_in_payloads_are_candidates_but_not_returned(
    spark, tmp_path, name, gzip_level
):
    payloads = [FORGED_RECORD.to_bytes(gzip_level) * (n % 9) for n in range(40)]
    archive = b"".join(
        Record({"Page-ID": str(n)}, payload).to_bytes(gzip_level)
        for n, payload in enumerate(payloads)
    )
    (tmp_path / name).write_bytes(archive)
    assert (
        len(
            list(
                Split(
                    pa.BufferReader(archive), 0, len(archive), gzip_level is not None
                ).candidates()
            )
        )
        > 150
    )
    records = read_warc(spark, str(tmp_path), split_bytes=401).sort("offset").collect()
    assert [(row.page_id, row.payload) for row in records] == list(enumerate(payloads))


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-5], lambda data: data[:300] + b"?" + data[300:]]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, damage):
    Path(tmp_path, "cut.warc").write_bytes(damage(FORGED_RECORD.to_bytes(None) * 8))
    with pytest.raises(PythonException, match="No sound record at byte .*cut.warc"):
        read_warc(spark, str(tmp_path), split_bytes=290).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(make_pages_df(spark, []), str(tmp_path))
    assert_rows_equal(resolve_revisits(read_warc(spark, str(tmp_path))), [])
