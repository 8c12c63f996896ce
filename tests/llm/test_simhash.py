import random
import re
from collections import defaultdict
from itertools import combinations, pairwise

import pytest
import xxhash

from shelfcast.llm import queries
from shelfcast.llm.components import connected_components, with_component
from shelfcast.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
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
from tests.making import make_df


def reference_simhash(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= 2
        ),
    )
    ids_by_component = defaultdict(set)
    for doc_id, fingerprint in doc_fingerprints:
        ids_by_component[components[fingerprint]].add(doc_id)
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(ids_by_component[components[fingerprint]] - {None}, default=None),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    base_text = generate_text("base", 600)
    return [
        *make_edge_case_rows(),
        (None, base_text),
        (99, base_text.upper()),
        *((100 + n, replace_words(base_text, 7 * n)) for n in range(60)),
    ]


def test_groups_match_brute_force_on_sample_documents(spark, medium_dir):
    expected = brute_force_clusters(
        read_table_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(queries.simhash_groups(spark, medium_dir), expected)


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(at_scale, rows):
    expected = brute_force_clusters(rows)
    assert (
        len({fingerprint for _, fingerprint, _ in expected})
        > len({group_id for _, _, group_id in expected}) + 10
    )
    assert_rows_equal(
        near_duplicate_groups(with_conflicting_columns(documents(at_scale, rows))),
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    corpus = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(corpus)
    assert deduplicated.columns == corpus.columns
    # ID 51 is expected twice because two different texts share it.
    assert_rows_equal(
        deduplicated.select("doc_id"),
        [(51,), *{(group_id,) for _, _, group_id in brute_force_clusters(rows)}],
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(near_duplicate_groups(documents(spark, [])), [])


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 256), (1, 8), (2, 30), (3, 120)]
)
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, max_distance, max_bucket
):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64)
    unsigned = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(500)
    }
    fingerprints = sorted(value - 2**64 * (value >= 2**63) for value in unsigned)
    actual_pairs = find_near_duplicate_pairs(
        make_df(spark, "fingerprint long", zip(fingerprints)), max_distance, max_bucket
    ).collect()
    assert set(actual_pairs) == {
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    }


def test_graph_contraction_finds_components_too_large_for_one_task(at_scale):
    nodes = random.Random(0).sample(range(-500, 500), 700)
    star_edges = [(nodes[300], node) for node in nodes[300:600]]
    edges = [
        *pairwise(nodes[:300]),
        *star_edges,
        *star_edges,
        *zip(nodes[600:640], nodes[640:]),
    ]
    labels = connected_components(
        make_df(at_scale, "a long, b long", edges).repartition(4), max_task_links=40
    )
    nodes_by_component = defaultdict(set)
    for node, component in with_component(
        make_df(at_scale, "node long", zip(nodes)), labels, "node"
    ).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        reference_components(nodes, edges).values()
    )
