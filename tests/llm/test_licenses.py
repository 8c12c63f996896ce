import textwrap
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.license_templates import STANDARD_TEMPLATES
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.patience import align, longest_increasing_subsequence
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

MIT = " ".join(STANDARD_TEMPLATES[0].text.split())


def rises(pairs):
    return all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


@pytest.fixture
def scan(spark):
    return (
        lambda *texts: scan_licenses(documents(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    )


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_optimal(values):
    pairs = list(enumerate(values))
    subsequence = longest_increasing_subsequence(pairs)
    assert rises(subsequence) and set(subsequence) <= set(pairs)
    assert not any(map(rises, combinations(pairs, len(subsequence) + 1)))


@given(st.text("abcdef", max_size=15), st.text("abcdef", max_size=15))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert rises(pairs) and all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )


def test_repeated_words_are_aligned_between_anchors():
    text = "A x the y B z the w C".split()
    template = "A the B the C".split()
    assert align(text, template) == [(0, 0), (2, 1), (4, 2), (6, 3), (8, 4)]


def test_distinguishes_similar_license_templates(scan):
    results = scan(
        *(
            f"{generate_text(1, 40)}\n{template.text}\n{generate_text(2, 40)}"
            for template in STANDARD_TEMPLATES
        )
    )
    assert [row.licenses for row in results] == [
        [template.license] for template in STANDARD_TEMPLATES
    ]
    assert {notice.coverage for row in results for notice in row.notices} == {1.0}


def test_detects_notice_despite_comment_markers_case_and_small_edits(scan):
    prefix = "İİ 🌿 " + "the software of the " * 20_000 + "end.\n"
    notice = textwrap.fill(
        replace_words(MIT, 10, 30, 31, 50).upper(), subsequent_indent=" * "
    )
    ((detected,),) = (row.notices for row in scan(prefix + notice + " tail"))
    assert (detected.license, detected.start, detected.end) == (
        "MIT",
        len(prefix),
        len(prefix + notice) - 1,
    )
    assert 0.9 < detected.coverage < 1


def test_reports_every_occurrence_of_a_notice(scan):
    (row,) = scan(f"{MIT} {MIT} All rights reserved. All rights reserved.")
    assert [notice.license for notice in row.notices] == ["MIT"] * 2 + [
        "LicenseRef-All-Rights-Reserved"
    ] * 2


def test_ignores_fragmented_reordered_truncated_and_renamed_notices(scan):
    words = MIT.split()
    texts = [
        " pad pad ".join(words),
        " ".join(reversed(words)),
        " ".join(words[:40]),
        "under the Zebra License",
    ]
    assert [
        row.licenses
        for row in scan(*texts, "under the GNU General Public License, version 9")
    ] == [[]] * 5


def test_detects_licenses_in_sample_documents(spark, medium_dir):
    phrase_by_license = {
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "under the gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            [
                name
                for name, phrase in phrase_by_license.items()
                if phrase in text.lower()
            ],
        )
        for doc_id, text in rows
    ]
    assert any(names for _, names in expected)
    assert_rows_equal(queries.license_scan(spark, medium_dir).drop("notices"), expected)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_have_no_license(spark, rows):
    licenses_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(licenses_df, [(doc_id, [], []) for doc_id, _ in rows])
