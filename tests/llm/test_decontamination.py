import math
import random
from collections import Counter

import pytest
import regex

from shelfcast.llm import queries
from shelfcast.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    join_within_hamming_radius,
)
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.making import make_df

INSTRUCTION = "Answer the following question with the best of the options"
ITEMS = [
    generate_text("short", 5),
    generate_text("middling", 30),
    generate_text("lengthy", 90),
    "la di da " * 6,
]
ITEMS += [f"{INSTRUCTION}: {generate_text(n, 4)}?" for n in range(3)]


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", rows))


def reference_shingles(text):
    tokens = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    return list(zip(*(tokens[offset:] for offset in range(5))))


def brute_force_matches(text, items):
    """Return each item's best window similarity, if at least 0.8. Windows running past the end of the text are padded."""
    text_shingles = reference_shingles(text)
    leaks = []
    item_frequency = Counter(
        shingle for item in items for shingle in set(reference_shingles(item))
    )

    def sum_weights(counts):
        return sum(
            n * math.ceil(100 / (1 + math.log(item_frequency[shingle] or 1)))
            for shingle, n in counts.items()
        )

    for item_id, item_counts in enumerate(
        Counter(reference_shingles(item)) for item in items
    ):
        size = item_counts.total()
        windows = (
            Counter((text_shingles + [None] * size)[start : start + size])
            for start in range(len(text_shingles))
        )
        if (
            max_similarity := max(
                (
                    sum_weights(window & item_counts)
                    / sum_weights(window | item_counts)
                    for window in windows
                ),
                default=0,
            )
        ) >= 0.8:
            leaks.append((item_id, max_similarity))
    return leaks


@pytest.fixture(scope="module")
def texts():
    _, medium_item, long_item, *_ = ITEMS
    passages = [
        *ITEMS,
        medium_item.replace(" ", ",\n").title(),
        f"{medium_item} {long_item}",
        INSTRUCTION,
        "la di da " * 5,
    ]
    passages += [
        replace_words(long_item, *positions)
        for positions in [(0,), (40,), (0, 89), (40, 41, 42), (20, 60), (9, 30, 70)]
    ]
    return [
        f"{generate_text(n, 3 * n)} {passage} {generate_text(-n, 20)}"
        for n, passage in enumerate(passages)
    ] + [long_item[:-12]]


def test_leaks_match_brute_force_at_max_radius(at_scale, texts):
    exhaustive_settings = LeakSettings(radius=64, blocks=16)
    leaks_df = find_leaks(
        documents(at_scale, enumerate(texts)),
        make_benchmark_df(at_scale, enumerate(ITEMS)),
        exhaustive_settings,
    )
    leaks = [
        [leak[:2] for leak in row.leaks] for row in leaks_df.sort("doc_id").collect()
    ]
    assert leaks == [brute_force_matches(text, ITEMS) for text in texts]
    assert [] in leaks and any(
        similarity < 1 for doc_leaks in leaks for _, similarity in doc_leaks
    )


def test_default_radius_has_high_recall_near_threshold(spark):
    items = [generate_text(n, 52) for n in range(200)]
    corpus = documents(
        spark,
        [
            (n, f"before {replace_words(item, 25)} after")
            for n, item in enumerate(items)
        ],
    )
    contaminated_rows = (
        find_leaks(corpus, make_benchmark_df(spark, enumerate(items)))
        .filter("contaminated")
        .collect()
    )
    assert len(contaminated_rows) >= 196
    assert all(row.leaks == [(row.doc_id, 43 / 53, 1)] for row in contaminated_rows)


@pytest.mark.parametrize(("radius", "blocks"), [(14, 5), (3, 4), (5, 2)])
def test_hamming_join_returns_exactly_the_items_within_radius(spark, radius, blocks):
    rng = random.Random(0)
    items = [(n, n % 2, rng.getrandbits(64)) for n in range(10)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), radius + n % 2))
        for n in range(400)
    )
    windows = [(rng.randint(0, 1), rng.choice(items)[2] ^ mask) for mask in flip_masks]
    expected = [
        (size, fingerprint - 2**63, item)
        for size, fingerprint in set(windows)
        for item, item_size, item_fingerprint in items
        if size == item_size and (fingerprint ^ item_fingerprint).bit_count() <= radius
    ]
    windows_df = make_df(
        spark,
        "size int, fingerprint long",
        [(size, fingerprint - 2**63) for size, fingerprint in windows],
    )
    items_df = make_df(
        spark,
        "item long, size int, fingerprint long",
        [(n, size, fingerprint - 2**63) for n, size, fingerprint in items],
    )
    assert len(expected) > 50
    assert_rows_equal(
        join_within_hamming_radius(windows_df, items_df, radius, blocks), expected
    )


def test_flags_sample_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        set(reference_shingles(text))
        for (text,) in read_table_rows(medium_dir, "benchmark", "text")
    ]
    shingles_by_doc = {
        doc_id: set(reference_shingles(text))
        for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, any(item <= doc_shingles for item in items))
        for doc_id, doc_shingles in shingles_by_doc.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        queries.benchmark_leaks(spark, medium_dir).select("doc_id", "contaminated"),
        expected,
    )


def test_edge_case_rows_are_evaluated_independently(spark):
    item = ITEMS[1]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (4, item),
            (3, item + "!"),
            (3, item),
            (None, ITEMS[2]),
            (5, None),
            (6, ""),
            (7, "one"),
        ],
    )
    contaminated_rows = [
        (51, item),
        (None, item),
        (None, item),
        (60, f"{generate_text(0, 30_000)} {item} {item}"),
        (61, ITEMS[2]),
    ]
    corpus = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + contaminated_rows)
    )

    leaks_df = find_leaks(corpus, benchmark_df)
    expected_leaks = [
        (51, [(3, 1, 0)]),
        *[(None, [(3, 1, 0)])] * 2,
        (60, [(3, 1, 30_000)]),
        (61, [(None, 1, 0)]),
    ]
    expected_clean = [(doc_id, False, 0, []) for doc_id, _ in make_edge_case_rows()]
    assert_rows_equal(
        leaks_df,
        expected_clean
        + [(doc_id, True, 1, doc_leaks) for doc_id, doc_leaks in expected_leaks],
    )
    decontaminated_df = drop_contaminated(corpus, benchmark_df)
    assert decontaminated_df.columns == corpus.columns
    assert_rows_equal(decontaminated_df.select("doc_id", "text"), make_edge_case_rows())


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert_rows_equal(
        find_leaks(documents(spark, [(1, ITEMS[1])]), make_benchmark_df(spark, [])),
        [(1, False, 0, [])],
    )
    assert_rows_equal(
        find_leaks(documents(spark, []), make_benchmark_df(spark, enumerate(ITEMS))), []
    )
