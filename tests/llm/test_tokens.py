import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shelfcast.errors import ShelfcastError
from shelfcast.llm import queries, simple8b
from shelfcast.llm.piece_tables import LengthTable
from shelfcast.llm.pretokens import PieceEncoder
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.token_store import read_token_store, write_token_store
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.making import make_arrow_table

# Synthetic fragments that exercise the split pattern's context-sensitive rules.
FRAGMENTS = [
    *"aZ7é漢🌿'.|<>_ \t\n\r\x0b\x1c\x85\xa0 　​́\0",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(Path(get_tokenizer_path()).read_text(), cache_slot_bits=6)


def expected_index_rows(rows, tokenize):
    ids_per_doc = [[*tokenize(text), 2] for _, text in rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for row, token_ids, offset in zip(rows, ids_per_doc, offsets)
    ]


id_runs_strategy = st.lists(
    st.tuples(st.integers(0, 32), st.integers(0, 300), st.booleans()), max_size=8
)


@settings(deadline=None)
@given(id_runs_strategy, st.sampled_from([1, 7, 256, 1024]), st.data())
def test_simple8b_round_trips_any_range(runs, block_size, data):
    rng = np.random.default_rng(0)
    chunks = [
        np.full(n, (1 << bits) - 1) if all_ones else rng.integers(0, 1 << bits, n)
        for bits, n, all_ones in runs
    ]
    ids = np.concatenate([np.empty(0, int), *chunks])
    encoded = simple8b.encode(ids, block_size)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert len(encoded) % 8 == 0
    assert simple8b.decode(encoded).tolist() == ids.tolist()
    assert simple8b.decode(encoded, start, stop).tolist() == ids[start:stop].tolist()


def test_simple8b_escapes_large_id_without_increasing_bit_width():
    encoded = simple8b.encode([1, 2, 3, 50_000, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 0])
    assert [hex(word) for word in np.frombuffer(encoded[-16:], "<u8")] == [
        "0x50edcba98765f321",
        hex(50_000),
    ]


def test_simple8b_decodes_block_independently_of_earlier_blocks():
    encoded = bytearray(simple8b.encode(np.arange(4096)))
    encoded[64:400] = bytes(336)
    assert simple8b.decode(encoded, 3000, 3005).tolist() == list(range(3000, 3005))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    pieces = encoder.split(pa.array(["cut off", *texts]).slice(1))
    encoded_pieces = encoder.encode(pieces.distinct).to_pylist()
    for text, start, end in zip(texts, pieces.edges, pieces.edges[1:]):
        encoded_text = b"".join(
            encoded_pieces[code] for code in pieces.codes[start:end]
        )
        assert np.frombuffer(encoded_text, "<u4").tolist() == library_ids(text)


def test_splits_text_into_pre_tokens(encoder):
    pieces = encoder.split(pa.array(["It's tea, not tea."]))
    assert pieces.distinct.to_pylist() == ["It", "'s", " tea", ",", " not", "."]


def test_length_table_matches_only_known_pieces():
    known_pieces = sorted({*generate_text(1, 3000).split(), "a", "a\0", "x" * 15})
    unknown_pieces = [
        "a\0\0",
        "x" * 14,
        "x" * 16,
        *(f"{piece}!" for piece in known_pieces),
    ]
    lengths = np.arange(len(known_pieces)) % 15 + 1
    table = LengthTable(pa.array(known_pieces), lengths)
    assert table.look_up(pa.array(known_pieces + unknown_pieces)).tolist() == [
        *lengths,
        *[-1] * len(unknown_pieces),
    ]


def test_sample_token_counts_match_reference_tokenizer(spark, small_dir, library_ids):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), n := len(library_ids(text)), n > 512)
        for doc_id, text in rows
    ]
    assert_rows_equal(queries.token_counts(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("name", "table_pieces"),
    [("byte_bpe_50k", 0), ("byte_bpe_50k", 500), ("word_bpe_49k", 500)],
)
def test_edge_case_token_counts_are_independent_of_lookup_table_size(
    spark, name, table_pieces
):
    tokenizer_path = get_tokenizer_path(f"{name}.json")
    rows = make_edge_case_rows()
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encoding))
        for (doc_id, text), encoding in zip(rows, encodings)
    ]
    assert_rows_equal(
        count_tokens(
            with_conflicting_columns(documents(spark, rows)),
            tokenizer_path,
            table_pieces,
        ),
        expected,
    )


def test_sample_documents_are_stored_in_ascending_id_order(
    at_scale, small_dir, library_ids
):
    rows = sorted(read_table_rows(small_dir, "documents", "doc_id", "text"))
    assert_rows_equal(
        queries.token_files(at_scale, small_dir), expected_index_rows(rows, library_ids)
    )


def test_token_store_round_trips_edge_cases_in_order(at_scale, tmp_path, library_ids):
    df = documents(
        at_scale,
        [
            *make_edge_case_rows(),
            (60, "many " * 450_000),
            (61, "after"),
            (62, "these"),
            (63, "more"),
        ],
    )
    store_dir = str(tmp_path / "token store")
    write_token_store(with_conflicting_columns(df), store_dir, end_id=2)
    Path(store_dir, "part-000000-lost.s8b").write_text("left by a lost executor")

    stored_rows = read_token_store(at_scale, store_dir).sort("start").collect()
    input_rows = df.collect()
    assert [row[:4] for row in stored_rows] == expected_index_rows(
        input_rows, library_ids
    )
    assert [row.ids[:-1] for row in stored_rows] == [
        library_ids(text) for _, text in input_rows
    ]


@pytest.mark.parametrize(
    "split_bytes", ["3k", "1m"], ids=["files in many tasks", "many files in a task"]
)
def test_token_store_preserves_file_order_for_any_split_size(
    spark, tmp_path, library_ids, split_bytes
):
    rows_per_file = [
        [(-n, generate_text((size, n), 40)) for n in range(size)]
        for size in (3, 60, 0, 20)
    ]
    for file_index, file_rows in enumerate(rows_per_file):
        table = make_arrow_table(
            StructType.fromDDL("doc_id long, text string"), file_rows
        )
        table_with_conflicts = table.append_column(
            "split", table["doc_id"]
        ).append_column("_metadata", table["doc_id"])
        pq.write_table(
            table_with_conflicts,
            tmp_path / f"part-{file_index}.parquet",
            row_group_size=5,
        )
    session = spark.newSession()
    for setting, value in {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": "0",
        "minPartitionNum": "1",
    }.items():
        session.conf.set(f"spark.sql.files.{setting}", value)
    df = session.read.parquet(str(tmp_path))
    ordered_rows = sum(rows_per_file, [])
    store_dir = str(tmp_path / "store")
    assert df.select("doc_id", "text").collect() != ordered_rows

    write_token_store(df, store_dir, end_id=2, in_file_order=True)
    assert_rows_equal(
        read_token_store(session, store_dir, with_ids=False),
        expected_index_rows(ordered_rows, library_ids),
    )


def test_token_store_preserves_row_order_for_non_file_source(
    spark, tmp_path, library_ids
):
    df = spark.range(9, numPartitions=3).selectExpr(
        "-id AS doc_id", "repeat('word ', id) AS text"
    )
    write_token_store(df, str(tmp_path), end_id=2, in_file_order=True)
    assert_rows_equal(
        read_token_store(spark, str(tmp_path), with_ids=False),
        expected_index_rows(df.collect(), library_ids),
    )


def test_token_store_rejects_overwrites_and_corrupt_files(spark, tmp_path):
    df = documents(spark, [(1, generate_text(1, 50))])
    write_token_store(df, str(tmp_path), end_id=2)
    with pytest.raises(ShelfcastError, match="already holds"):
        write_token_store(df, str(tmp_path), end_id=2)
    (part_file,) = tmp_path.glob("*.s8b")
    part_file.write_bytes(part_file.read_bytes()[:-9])
    with pytest.raises(PythonException, match="is damaged"):
        read_token_store(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_counts_and_empty_store(spark, tmp_path):
    assert_rows_equal(count_tokens(documents(spark, [])), [])
    write_token_store(documents(spark, []), str(tmp_path), end_id=2)
    assert_rows_equal(read_token_store(spark, str(tmp_path)), [])
