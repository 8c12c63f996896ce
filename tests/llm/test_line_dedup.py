import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.line_dedup import DEFAULT_SIMILARITY, dedup_lines
from shelfcast.llm.minhash import LineSimilarity
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    documents,
    replace_words,
    reference_components,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    words,
)


def shingles(line):
    return {line[start : start + 5] for start in range(len(line) - 4)} or {line}


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_deduplicate(rows):
    """Deduplicate lines by comparing every pair that could be near-duplicates. Document IDs must be unique."""
    shingle_sets = {
        line: shingles(line)
        for _, text in rows
        for line in text.split("\n")
        if words(line)
    }
    pairs = combinations(
        sorted(shingle_sets, key=lambda line: len(shingle_sets[line])), 2
    )
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a]) >= 0.79 * len(shingle_sets[b])
        and jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    component_by_line = reference_components(shingle_sets, similar_pairs)
    first_by_component = {}
    deduplicated_rows = []
    for doc_id, text in sorted(rows):
        lines = list(enumerate(text.split("\n")))
        first_occurrences = {
            n: first_by_component.setdefault(component_by_line[line], (doc_id, n))
            for n, line in lines
            if words(line)
        }
        removed_lines = [
            n for n, first in first_occurrences.items() if first != (doc_id, n)
        ]
        deduplicated_rows.append(
            (
                doc_id,
                "\n".join(line for n, line in lines if n not in removed_lines),
                len(lines),
                removed_lines,
            )
        )
    return deduplicated_rows


def test_dedup_matches_brute_force_on_sample_documents(spark, small_dir):
    expected = brute_force_deduplicate(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(queries.line_dedup(spark, small_dir), expected)


def test_tiling_large_buckets_preserves_all_matches(at_scale):
    """With one row per band, weakly similar lines share LSH buckets, so most matches do not involve the pivot."""
    rng = random.Random(0)
    base = generate_text("base", 40)
    chain = [replace_words(base, *range(n)) for n in range(0, 30, 2)]
    edit_positions = [rng.sample(range(40), 6) for _ in range(20)]
    near_duplicates = [
        replace_words(base, *positions[:n])
        for positions in edit_positions
        for n in (5, 6)
    ]
    lines = [
        *chain,
        *near_duplicates,
        *[base] * 30,
        *(replace_words(base, *rng.sample(range(40), 9)) for _ in range(15)),
    ]
    rng.shuffle(lines)
    rows = [(n, "\n".join([*lines[n::20], "", "Ok", " "])) for n in range(20)]
    high_recall_similarity = LineSimilarity(bands=8, rows_per_band=1)
    assert_rows_equal(
        dedup_lines(documents(at_scale, rows), high_recall_similarity, tile_chars=2000),
        brute_force_deduplicate(rows),
    )


def test_lsh_banding_has_high_recall_near_threshold():
    pairs = [
        (line := generate_text(n, 40), replace_words(line, 5, 20)) for n in range(600)
    ]
    borderline_pairs = [
        pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.87
    ]
    left_keys, right_keys = (
        DEFAULT_SIMILARITY.band_keys(side) for side in zip(*borderline_pairs)
    )
    assert len(borderline_pairs) > 300
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.99
    assert not (left_keys[1:] == right_keys[:-1]).any()


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.text("ab\0é\U0010ffff", min_size=1)] * 2), min_size=1),
    st.floats(0, 1),
)
def test_pairwise_and_bitset_verification_match_exact_jaccard(pairs, threshold):
    pairs = [(first, first[1:] + second) for first, second in pairs]
    similarity = LineSimilarity(min_jaccard=threshold)
    exact_scores = [jaccard(*map(shingles, pair)) for pair in pairs]
    assert list(similarity.alike_in_pairs(*zip(*pairs))) == [
        score >= threshold for score in exact_scores
    ]
    assert [
        (a & b).bit_count() / (a | b).bit_count()
        for a, b in map(similarity.bit_sets, pairs)
    ] == exact_scores


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_without_duplicate_lines_are_preserved(spark, rows):
    expected = [
        (doc_id, text or "", (text or "").count("\n") + 1, []) for doc_id, text in rows
    ]
    assert_rows_equal(
        dedup_lines(with_conflicting_columns(documents(spark, rows))), expected
    )


def test_null_ids_sort_last_and_ties_keep_one_line(spark):
    long_line = generate_text("long", 20_000)
    rows = [
        (None, f"{long_line}\nown"),
        (7, replace_words(long_line, 3)),
        (8, "tied\nthis"),
        (8, "tied\nthat"),
    ]
    deduplicated_rows = dedup_lines(documents(spark, rows)).collect()
    assert [row.text for row in deduplicated_rows if row.doc_id is None] == ["own"]
    assert sorted(
        row.removed_lines for row in deduplicated_rows if row.doc_id == 8
    ) == [[], [0]]
